"""Per-language vocabulary statistics, computed from word counts without reading the texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import ceil_div, coalesce_zero, sum_where
from tallyglot.operators.counting import measure, sum_counts, sum_book_counts
from tallyglot.operators.joins import attach
from tallyglot.operators.library import BOOK
from tallyglot.operators.ordering import (
    add_row_numbers,
    add_running_sums,
    top_k_per_group,
)
from tallyglot.runtime.scratch import materialize


def add_rates_per_million(totals: DataFrame) -> DataFrame:
    """Add each word's frequency ``per_million`` tokens of its language to materialized totals."""
    with_lang_sizes = attach(
        totals, measure(totals, ["lang"]), ["lang"], spread_by=["word"]
    )
    return with_lang_sizes.select(
        *totals.columns, (1e6 * F.col("n") / F.col("tokens")).alias("per_million")
    )


def compute_document_frequencies(book_counts: DataFrame) -> DataFrame:
    """Return ``n`` and ``n_books`` for each word, along with ``lang_tokens`` and ``lang_books``.

    ``book_counts`` should be materialized. Books without words are not counted.
    """
    lang_sizes = book_counts.groupBy("lang").agg(
        F.sum("n").alias("lang_tokens"), F.count_distinct("book_id").alias("lang_books")
    )
    return attach(
        sum_book_counts(book_counts, ["lang"]), lang_sizes, ["lang"], spread_by=["word"]
    )


def count_words_by_frequency(totals: DataFrame) -> DataFrame:
    """Return ``n_words``, the number of a language's words that occur exactly ``n`` times.

    A language of N tokens has fewer than sqrt(2N) distinct counts, so windows over them stay small.
    """
    return totals.groupBy("lang", "n").agg(F.count("*").alias("n_words"))


def compute_frequency_spectrum(totals: DataFrame) -> DataFrame:
    """Extend ``count_words_by_frequency`` with cumulative word counts and token shares."""
    cumulative_window = Window.partitionBy("lang").orderBy("n")
    class_tokens = F.col("n") * F.col("n_words")
    return count_words_by_frequency(totals).withColumns(
        {
            "words_up_to": F.sum("n_words").over(cumulative_window),
            "token_share_up_to": F.sum(class_tokens).over(cumulative_window)
            / _sum_over_language(class_tokens),
        }
    )


def vocabulary_coverage(
    totals: DataFrame, percentages: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Return the minimum number of words needed to cover each percentage of a language's tokens."""
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy(F.desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    class_tokens = F.col("n") * F.col("n_words")
    frequency_classes = count_words_by_frequency(totals).withColumns(
        {
            "words_before": coalesce_zero(F.sum("n_words").over(preceding_window)),
            "tokens_before": coalesce_zero(F.sum(class_tokens).over(preceding_window)),
            "tokens": _sum_over_language(class_tokens),
        }
    )
    remaining_tokens = ceil_div(F.col("pct") * F.col("tokens"), 100) - F.col(
        "tokens_before"
    )
    additional_words = ceil_div(remaining_tokens, F.col("n"))
    return (
        frequency_classes.withColumn("pct", F.explode(F.lit(list(percentages))))
        .filter(remaining_tokens.between(1, class_tokens))
        .select(
            "lang",
            "pct",
            (F.col("words_before") + additional_words).alias("words_needed"),
            (F.col("tokens_before") + additional_words * F.col("n")).alias(
                "tokens_covered"
            ),
            F.col("n").alias("lowest_n"),
        )
    )


def compute_vocabulary_growth(book_counts: DataFrame, books: DataFrame) -> DataFrame:
    """Return each book's ``new_words`` and its language's running totals, in ``added_at`` order.

    ``book_counts`` should be materialized.
    """
    numbered_books = add_row_numbers(
        books.select(*BOOK, "added_at"), ["lang"], ["added_at", "book_id"]
    )
    counts_with_pos = attach(
        book_counts,
        numbered_books.select("book_id", "pos"),
        ["book_id"],
        spread_by=["word"],
    )
    new_word_counts = (
        counts_with_pos.groupBy("lang", "word")
        .agg(F.min("pos").alias("pos"))
        .groupBy("lang", "pos")
        .agg(F.count("*").alias("new_words"))
    )
    increments = (
        numbered_books.join(measure(book_counts, ["book_id"]), "book_id", "left")
        .join(new_word_counts, ["lang", "pos"], "left")
        .select(*BOOK, "pos", "tokens", "new_words")
        .fillna(0)
    )
    sum_exprs = {"tokens_so_far": F.col("tokens"), "words_so_far": F.col("new_words")}
    growth = add_running_sums(materialize(increments), ["lang"], "pos", sum_exprs)
    return growth.select("book_id", "lang", "new_words", *sum_exprs)


def forecast_vocabulary(growth: DataFrame, factor: float = 10) -> DataFrame:
    """Fit Heaps' law to ``compute_vocabulary_growth`` and extrapolate to ``factor`` times the tokens.

    The law models vocabulary size as proportional to the token count raised to ``growth_exponent``.
    The estimates are null for a language with only one non-empty book.
    """
    curve = growth.filter("tokens_so_far > 0").select(
        "lang", "tokens_so_far", "words_so_far"
    )
    exponent = F.regr_slope(F.log("words_so_far"), F.log("tokens_so_far"))
    return (
        curve.distinct()
        .groupBy("lang")
        .agg(
            F.max("tokens_so_far").alias("tokens"),
            F.max("words_so_far").alias("distinct_words"),
            exponent.alias("growth_exponent"),
            (F.max("words_so_far") * factor**exponent).alias("expected_words"),
        )
    )


def compute_vocabulary_drift(
    old_totals: DataFrame, new_totals: DataFrame, k: int = 20
) -> DataFrame:
    """Measure word distribution drift between two corpora, with the top ``k`` contributing words.

    ``divergence`` is a language's Jensen-Shannon divergence, from 0 for identical distributions to
    1 for disjoint vocabularies. It is the sum of ``contribution`` over all words. Only languages
    present in both corpora are included.
    """
    old_counts = old_totals.withColumnRenamed("n", "n_old")
    new_counts = new_totals.withColumnRenamed("n", "n_new")
    combined_counts = materialize(
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy("lang", "word")
        .agg(
            coalesce_zero(F.sum("n_old")).alias("n_old"),
            coalesce_zero(F.sum("n_new")).alias("n_new"),
        )
    )
    lang_sizes = (
        combined_counts.groupBy("lang")
        .agg(F.sum("n_old").alias("old_tokens"), F.sum("n_new").alias("new_tokens"))
        .filter("old_tokens > 0 AND new_tokens > 0")
    )
    rates = [F.expr("n_old / old_tokens"), F.expr("n_new / new_tokens")]
    kl_terms = [
        F.when(p > 0, p / 2 * F.log2(2 * p / sum(rates))).otherwise(0) for p in rates
    ]
    contributions = attach(
        combined_counts, lang_sizes, ["lang"], spread_by=["word"]
    ).select(*combined_counts.columns, sum(kl_terms).alias("contribution"))
    divergences = contributions.groupBy("lang").agg(
        F.sum("contribution").alias("divergence")
    )
    top_k = top_k_per_group(
        contributions, ["lang"], [F.round("contribution", 12).desc(), F.asc("word")], k
    )
    return top_k.join(divergences, "lang").select(
        "lang", "pos", "word", "n_old", "n_new", "contribution", "divergence"
    )


def word_dispersion(book_counts: DataFrame) -> DataFrame:
    """Compute each word's ``unevenness`` across books: Gries's deviation of proportions, 0 to 1.

    It is half the absolute difference between a book's share of the word and its share of the
    language, summed over all books. The signed differences sum to zero, so summing only the
    positive ones is equivalent, and books without the word need no row. ``book_counts`` should be
    materialized.
    """
    book_sizes = measure(book_counts, BOOK)
    lang_sizes = book_counts.groupBy("lang").agg(F.sum("n").alias("lang_tokens"))
    expected_shares = attach(
        book_sizes, lang_sizes, ["lang"], spread_by=["book_id"]
    ).select("book_id", (F.col("tokens") / F.col("lang_tokens")).alias("expected"))
    word_totals = sum_counts(book_counts, ["lang"]).withColumnRenamed("n", "word_total")
    with_expected = attach(
        book_counts, expected_shares, ["book_id"], spread_by=["word"]
    )
    positive_deviation = F.greatest(
        F.col("n") / F.col("word_total") - F.col("expected"), F.lit(0.0)
    )
    return (
        attach(with_expected, word_totals, ["lang", "word"], spread_by=["book_id"])
        .groupBy("lang", "word")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_books"),
            F.sum(positive_deviation).alias("unevenness"),
        )
    )


def compute_word_length_distribution(totals: DataFrame) -> DataFrame:
    """Count tokens and distinct words per language and ``word_length`` in code points."""
    length_counts = measure(
        totals.withColumn("word_length", F.length("word")), ["lang", "word_length"]
    )
    return length_counts.withColumn(
        "token_share", F.col("tokens") / _sum_over_language(F.col("tokens"))
    )


def compute_letter_frequencies(totals: DataFrame) -> DataFrame:
    """Count each letter per language: overall, and as the first or last letter of a word."""
    letters = totals.withColumn("last", F.length("word") - 1).select(
        "lang", "n", "last", F.posexplode(F.split("word", "")).alias("place", "letter")
    )
    letter_counts = letters.groupBy("lang", "letter").agg(
        F.sum("n").alias("n"),
        sum_where(F.col("place") == 0, "n").alias("n_first"),
        sum_where(F.col("place") == F.col("last"), "n").alias("n_last"),
    )
    return letter_counts.withColumn(
        "share", F.col("n") / _sum_over_language(F.col("n"))
    )


def compute_vocabulary_overlap(totals: DataFrame) -> DataFrame:
    """Return each language pair's shared word count, Jaccard similarity and token coverage."""
    counts_by_word = totals.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("lang", "n"))).alias("uses")
    )
    # Pre-aggregate words by the set of languages that use them, so that language pairs are
    # generated once per set rather than once per word.
    with_lang_sets = counts_by_word.select(
        F.col("uses.lang").alias("set"), F.inline("uses")
    )
    overlaps = materialize(
        measure(with_lang_sets, ["set", "lang"])
        .withColumn("other", F.explode("set"))
        .groupBy("lang", "other")
        .agg(F.sum("distinct_words").alias("words"), F.sum("tokens").alias("tokens"))
    )
    lang_stats = F.struct("lang", "words", "tokens")
    following_window = Window.orderBy("lang").rowsBetween(1, Window.unboundedFollowing)
    lang_pairs = (
        overlaps.filter(F.col("lang") == F.col("other"))
        .select(
            lang_stats.alias("a"),
            F.collect_list(lang_stats).over(following_window).alias("later"),
        )
        .select("a", F.explode("later").alias("b"))
        .withColumns({"lang_a": F.col("a.lang"), "lang_b": F.col("b.lang")})
    )
    pair_keys = ["lang_a", "lang_b"]
    overlaps_a = overlaps.toDF("lang_a", "lang_b", "shared_words", "tokens_a")
    overlaps_b = overlaps.drop("words").toDF("lang_b", "lang_a", "tokens_b")
    union_size = F.col("a.words") + F.col("b.words") - F.col("shared_words")
    return (
        lang_pairs.join(overlaps_a.join(overlaps_b, pair_keys), pair_keys, "left")
        .fillna(0)
        .select(
            *pair_keys,
            "shared_words",
            (F.col("shared_words") / union_size).alias("jaccard"),
            (F.col("tokens_a") / F.col("a.tokens")).alias("token_share_a"),
            (F.col("tokens_b") / F.col("b.tokens")).alias("token_share_b"),
        )
    )


def _sum_over_language(value: Column) -> Column:
    """Sum ``value`` over a per-language window. Only for tables with few rows per language."""
    return F.sum(value).over(Window.partitionBy("lang"))
