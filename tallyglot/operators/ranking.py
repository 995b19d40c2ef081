"""Word rankings, sorted by descending count with ties broken by the word's code points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.operators.counting import (
    RARE_COUNT_THRESHOLD,
    count_words,
    filter_rare_words,
)
from tallyglot.operators.ordering import add_row_numbers, top_k_per_group
from tallyglot.operators.stop_lists import remove_pooled_stop_words, remove_stop_words

DEFAULT_TOP_K = 10


def frequency_sort_order() -> list[Column]:
    """Return the sort order shared by all rankings and reports."""
    return [F.desc("n"), F.asc("word")]


def sort_by_frequency(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sort counts by group and then by descending word frequency."""
    return counts.orderBy(*keys, *frequency_sort_order())


def rank_words(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``pos``, each word's zero-based rank within its group. Ties get distinct ranks."""
    return add_row_numbers(counts, keys, frequency_sort_order())


def top_words(
    counts: DataFrame, keys: Sequence[str] = (), k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent words per group; ties at the cutoff add no extra rows."""
    value_cols = [column for column in counts.columns if column not in keys]
    return top_k_per_group(counts, keys, frequency_sort_order(), k).select(
        *keys, "pos", *value_cols
    )


def top_content_words(
    totals: DataFrame, stop_words: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each language's ``k`` most frequent words that are not on its stop list."""
    return top_words(remove_stop_words(totals, stop_words), ["lang"], k)


def rare_content_words(
    totals: DataFrame, stop_words: DataFrame, threshold: int = RARE_COUNT_THRESHOLD
) -> DataFrame:
    """Return each language's non-stop words that occur fewer than ``threshold`` times."""
    return filter_rare_words(remove_stop_words(totals, stop_words), threshold)


def top_pooled_words(
    counts: DataFrame, stop_words: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent words in the corpus, excluding all languages' stop words."""
    return top_words(remove_pooled_stop_words(counts, stop_words), k=k)


def top_words_from_texts(
    texts: DataFrame, stop_words: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute ``top_content_words`` from ``lang`` and ``text`` columns, skipping null languages."""
    totals = count_words(texts.filter(F.col("lang").isNotNull()), ["lang"])
    return top_content_words(totals, stop_words, k)


def robust_top_words(
    book_counts: DataFrame, stop_words: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top words, ignoring each word's ``main_book_id``, the book that uses it most.

    A single long book can push a character's name into a language's top words. Ranking by
    ``n_elsewhere``, the count across all other books, prevents that.
    """
    main_book = F.min(F.struct(-F.col("n"), "book_id"))
    word_stats = (
        remove_stop_words(book_counts, stop_words)
        .groupBy("word", "lang")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("n") - F.max("n")).alias("n_elsewhere"),
            main_book["book_id"].alias("main_book_id"),
        )
        .filter("n_elsewhere > 0")
    )
    top_k = top_k_per_group(
        word_stats, ["lang"], [F.desc("n_elsewhere"), F.asc("word")], k
    )
    return top_k.select("lang", "pos", "word", "n", "n_elsewhere", "main_book_id")


def rank_pooled_vocabulary(totals: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Rank all words that are not on any stop list, with the language that uses each most."""
    pooled_totals = (
        remove_pooled_stop_words(totals, stop_words)
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_langs"),
            F.min(F.struct(-F.col("n"), "lang"))["lang"].alias("main_lang"),
        )
    )
    return rank_words(pooled_totals).select("word", "pos", "n", "n_langs", "main_lang")


def compare_top_words(
    totals: DataFrame,
    old_stop_words: DataFrame,
    new_stop_words: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top words under the new stop lists, with ``old_pos`` under the old ones.

    ``totals`` should be materialized.
    """
    old_top = top_content_words(totals, old_stop_words, k)
    old_ranks = old_top.select("lang", "word", F.col("pos").alias("old_pos"))
    new_top = top_content_words(totals, new_stop_words, k).join(
        old_ranks, ["lang", "word"], "left"
    )
    return new_top.select("lang", "pos", "word", "n", "old_pos")


def top_words_over_time(
    period_counts: DataFrame,
    periods: DataFrame,
    period_col: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each language's top words by cumulative count as of each of its ``periods``.

    ``period_counts`` holds the incremental counts per ``lang`` and ``period_col``. Cumulative counts
    never decrease, so a word in the top ``k`` was also there when its count last increased. Only
    the top ``k`` words updated in each period are carried forward, instead of the whole vocabulary.
    """
    cumulative_window = Window.partitionBy("word", "lang").orderBy(period_col)
    cumulative_counts = period_counts.withColumn(
        "n", F.sum("n").over(cumulative_window)
    )
    candidates = top_words(
        cumulative_counts, ["lang", period_col], k
    ).withColumnRenamed(period_col, "since")
    as_of_counts = (
        candidates.join(periods, "lang")
        .filter(F.col("since") <= F.col(period_col))
        .groupBy("lang", period_col, "word")
        .agg(F.max("n").alias("n"))
    )
    return top_words(as_of_counts, ["lang", period_col], k)
