"""Normalize, update and apply stop lists.

Entries are lowercased but neither trimmed nor tokenized, and they must match a word exactly. An
entry such as ``can't`` therefore never matches; ``stop_list_checks`` finds such entries.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.operators.joins import broadcast_if_small, anti_join
from tallyglot.operators.ordering import top_k_per_group
from tallyglot.runtime.session import create_local_df


def create_stop_words_df(
    spark: SparkSession, stop_lists: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Create a stop words DataFrame from a mapping of language to entries."""
    entries = [
        (lang, entry) for lang, stop_list in stop_lists.items() for entry in stop_list
    ]
    return normalize_entries(
        create_local_df(spark, "lang string, entry string", entries)
    )


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Replace the raw ``entry`` column with a lowercased ``word``, dropping null entries."""
    non_null_entries = entries.filter(F.col("entry").isNotNull())
    return non_null_entries.withColumn("word", F.lower("entry")).drop("entry")


def merge_stop_words(stop_words: DataFrame) -> DataFrame:
    """Return the distinct words across all stop lists."""
    return stop_words.select("word").distinct()


def pool_stop_words(stop_words: DataFrame) -> DataFrame:
    """Return one row per stop word, with the sorted ``langs`` that list it and their count."""
    langs_by_word = stop_words.groupBy("word").agg(
        F.sort_array(F.collect_set("lang")).alias("langs")
    )
    return langs_by_word.withColumn("n_langs", F.size("langs").cast("long"))


def remove_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the words that are on their own language's stop list."""
    return anti_join(counts, stop_words, ["lang", "word"])


def remove_pooled_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the words that are on any language's stop list."""
    return anti_join(counts, merge_stop_words(stop_words), ["word"])


def mark_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add an ``is_stop`` flag for words that are on their own language's stop list."""
    stop_flags = (
        stop_words.select("lang", "word").distinct().withColumn("is_stop", F.lit(True))
    )
    flagged_counts = counts.join(
        broadcast_if_small(stop_flags), ["lang", "word"], "left"
    )
    return flagged_counts.select(
        *counts.columns, F.col("is_stop").isNotNull().alias("is_stop")
    )


def apply_stop_edits(stop_words: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge ``edits`` into the stop lists, applying only the latest edit per language and word."""
    newest_first = [F.desc("edited_at"), F.desc("edit_id")]
    latest_edits = top_k_per_group(
        normalize_entries(edits), ["lang", "word"], newest_first, 1
    )
    unchanged_words = anti_join(
        stop_words.select("lang", "word").distinct(), latest_edits, ["lang", "word"]
    )
    return unchanged_words.unionByName(
        latest_edits.filter(~F.col("removed")).select("lang", "word")
    )
