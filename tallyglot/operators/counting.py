"""Tokenization and word counting.

Counting uses hash aggregation with map-side partial aggregation, so a task shuffles each word once
regardless of its frequency. The word is part of the shuffle key, so a very large book or language
is distributed across all tasks.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.text import tokens

RARE_COUNT_THRESHOLD = 10


def tokenize(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``token``, preserving case."""
    # Blank lines are common, and this filter is pushed down to the scan, ahead of any join.
    non_empty = texts.filter(F.col("text") != "")
    return non_empty.withColumn("token", F.explode(tokens("text"))).drop("text")


def normalize_case(tokenized: DataFrame) -> DataFrame:
    """Replace the ``token`` column with a lowercased ``word`` column."""
    return tokenized.withColumn("word", F.lower("token")).drop("token")


def split_words(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per occurrence of a lowercased ``word``."""
    return normalize_case(tokenize(texts))


def count_words(
    texts: DataFrame, keys: Sequence[str] = (), *, whole_texts: DataFrame | None = None
) -> DataFrame:
    """Count words grouped by ``keys``, or across all texts if no keys are given.

    ``whole_texts`` supplies additional groups whose entire text is in a single row. These are
    counted within their partition, without a shuffle, and each group's counts stay contiguous.
    """
    counts = split_words(texts).groupBy(*keys, "word").agg(F.count("*").alias("n"))
    return (
        counts
        if whole_texts is None
        else counts.unionByName(_count_words_per_row(whole_texts, keys))
    )


def _count_words_per_row(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def count_partition(batches):
        for batch in batches:
            word_lists = pc.split_pattern(batch["text"], " ")
            encoded = word_lists.flatten().dictionary_encode()
            packed_keys = (
                pc.list_parent_indices(word_lists).to_numpy() << 32
                | encoded.indices.to_numpy()
            )
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            offsets = np.searchsorted(
                packed_keys >> 32, np.arange(len(batch) + 1)
            ).astype(np.int32)
            columns = [encoded.dictionary.take(packed_keys & 0xFFFFFFFF), counts]
            entries = pa.StructArray.from_arrays(columns, ["word", "n"])
            entry_lists = pa.ListArray.from_arrays(offsets, entries)
            yield batch.drop_columns("text").append_column("entries", entry_lists)

    # Context-sensitive case mapping stops at spaces, so joined tokens can be lowercased together.
    normalized = texts.select(
        *keys, F.lower(F.concat_ws(" ", tokens("text"))).alias("text")
    )
    entries = (
        F.lit(None).cast("array<struct<word: string, n: bigint>>").alias("entries")
    )
    row_counts = normalized.mapInArrow(
        count_partition, texts.select(*keys, entries).schema
    )
    return row_counts.select(*keys, F.inline("entries")).filter(F.col("word") != "")


def sum_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate word counts to the grain of ``keys``, for example from books to languages."""
    return counts.groupBy(*keys, "word").agg(F.sum("n").alias("n"))


def sum_book_counts(book_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate like ``sum_counts``, adding each word's document frequency as ``n_books``."""
    return book_counts.groupBy(*keys, "word").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_books")
    )


def measure(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tokens`` and ``distinct_words`` per group from counts at the grain of ``keys``."""
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("tokens"), F.count("*").alias("distinct_words")
    )


def union_counts(*batches: DataFrame) -> DataFrame:
    """Union batches of counts, keeping duplicate rows so that ``sum_counts`` can add them."""
    return reduce(DataFrame.unionByName, batches)


def filter_rare_words(
    counts: DataFrame, threshold: int = RARE_COUNT_THRESHOLD
) -> DataFrame:
    """Keep the words that occur fewer than ``threshold`` times."""
    return counts.filter(F.col("n") < threshold)
