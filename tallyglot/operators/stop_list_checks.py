"""Validate stop lists against the corpus: usage, missing entries and cross-language conflicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div, coalesce_zero, sum_where
from tallyglot.functions.text import is_token
from tallyglot.operators.counting import split_words
from tallyglot.operators.joins import attach, semi_join
from tallyglot.operators.stop_lists import pool_stop_words, remove_stop_words
from tallyglot.operators.vocabulary import compute_document_frequencies


def audit_stop_lists(totals: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the number of tokens each stop list entry removes, and its ``status``.

    An entry without ``hits`` is ``unused`` if it is a valid token, ``padded`` if it would be valid
    after trimming spaces, and ``unmatchable`` otherwise.
    """
    join_keys = ["lang", "word"]
    matched_totals = semi_join(totals, stop_words, join_keys)
    entries = (
        stop_words.select(*join_keys).distinct().join(matched_totals, join_keys, "left")
    )
    status = (
        F.when(F.col("n").isNotNull(), "used")
        .when(is_token("word"), "unused")
        .when(is_token(F.trim("word")), "padded")
        .otherwise("unmatchable")
    )
    return entries.select(
        "lang",
        F.col("word").alias("entry"),
        coalesce_zero("n").alias("hits"),
        status.alias("status"),
    )


def find_stop_word_candidates(
    book_counts: DataFrame,
    stop_words: DataFrame,
    min_books: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Find non-stop words with a high document frequency. ``book_counts`` should be materialized."""
    book_share = F.col("n_books") / F.col("lang_books")
    content_words = remove_stop_words(
        compute_document_frequencies(book_counts), stop_words
    )
    candidates = content_words.filter(
        (F.col("n_books") >= min_books) & (book_share >= min_share)
    )
    return candidates.select(
        "lang", "word", "n", "n_books", book_share.alias("book_share")
    )


def find_pooled_stop_losses(totals: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find words that are stop words only in other languages, along with those languages."""
    matched_totals = attach(
        semi_join(totals, stop_words, ["word"]), pool_stop_words(stop_words), ["word"]
    )
    conflicts = matched_totals.filter(~F.array_contains("langs", F.col("lang")))
    return conflicts.select("lang", "word", "n", F.col("langs").alias("listed_by"))


def find_misfiled_books(
    lines: DataFrame, stop_words: DataFrame, min_share: float = 0.25
) -> DataFrame:
    """Find books where another language's stop list matches more tokens than their own.

    That list must also match at least ``min_share`` of the book's tokens.
    """
    return _find_language_mismatches(lines, stop_words, ["book_id"], min_share)


def foreign_passages(
    lines: DataFrame,
    stop_words: DataFrame,
    passage_lines: int = 10,
    min_share: float = 0.25,
) -> DataFrame:
    """Like ``find_misfiled_books``, per ``passage_lines`` line numbers from ``first_line_no``."""
    first_line_no = floor_div(F.col("line_no"), passage_lines) * passage_lines
    passages = lines.withColumn("first_line_no", first_line_no)
    return _find_language_mismatches(
        passages, stop_words, ["book_id", "first_line_no"], min_share
    )


def _find_language_mismatches(
    lines: DataFrame, stop_words: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Find groups that match another language's stop list better than their own.

    Tokens are aggregated by matching stop list, so few rows per group are shuffled.
    """
    stop_word_langs = pool_stop_words(stop_words).select("word", "langs")
    tagged_tokens = attach(
        split_words(lines), stop_word_langs, ["word"], spread_by=["line_no"], how="left"
    )
    # A token on several lists explodes to one row per list; only the first counts toward ``tokens``.
    hit_counts = (
        tagged_tokens.select(
            *keys, "lang", F.posexplode_outer("langs").alias("nth", "list")
        )
        .groupBy(*keys, "lang", "list")
        .agg(
            F.count("list").alias("hits"),
            F.count_if(coalesce_zero("nth") == 0).alias("tokens"),
        )
    )
    match_stats = hit_counts.groupBy(*keys, "lang").agg(
        F.sum("tokens").alias("tokens"),
        sum_where(F.col("list") == F.col("lang"), "hits").alias("own_hits"),
        F.min(F.struct(-F.col("hits"), "list"))["list"].alias("best_lang"),
        F.max("hits").alias("best_hits"),
    )
    best_hits = F.col("best_hits")
    return match_stats.filter(
        (best_hits > F.col("own_hits")) & (best_hits >= min_share * F.col("tokens"))
    )
