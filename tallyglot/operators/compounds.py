"""Frequency-based compound splitting (Koehn and Knight, 2003)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.operators.counting import sum_counts
from tallyglot.operators.joins import attach, anti_join
from tallyglot.runtime.scratch import materialize, release

WORD_KEY = ("lang", "word")


def split_compounds(totals: DataFrame, min_part_length: int = 3) -> DataFrame:
    """Return ``lang, word, n, parts`` for each compound in the materialized ``totals``.

    A word is a compound if it splits into two words of at least ``min_part_length`` characters
    whose counts have a product greater than its own count squared. The split with the highest
    product is chosen, with ties broken by earliest position. Parts that are themselves compounds
    are split recursively.
    """
    splits = materialize(_find_best_splits(totals, min_part_length))
    head = F.struct(F.lit(0).alias("start"), F.left("word", "cut").alias("part"))
    tail = F.struct(
        F.col("cut").alias("start"), F.substr("word", F.col("cut") + 1).alias("part")
    )
    parts = splits.select(*WORD_KEY, "n", F.inline(F.array(head, tail)))
    to_release = []
    # The self-join replaces each part with its current expansion, doubling the depth per iteration.
    compound_parts = splits.select("lang", F.col("word").alias("part"))
    while not attach(
        parts, compound_parts, ["lang", "part"], how="left_semi"
    ).isEmpty():
        subparts = parts.drop("n").toDF("lang", "part", "inner_start", "inner_part")
        expanded = parts.join(subparts, ["part", "lang"], "left").select(
            *WORD_KEY,
            "n",
            (F.col("start") + F.coalesce("inner_start", F.lit(0))).alias("start"),
            F.coalesce("inner_part", "part").alias("part"),
        )
        parts = materialize(expanded)
        release(*to_release)
        to_release = [parts]
    sorted_parts = F.sort_array(F.collect_list(F.struct("start", "part")))
    return parts.groupBy(*WORD_KEY, "n").agg(sorted_parts["part"].alias("parts"))


def redistribute_compound_counts(totals: DataFrame, compounds: DataFrame) -> DataFrame:
    """Remove compounds from ``totals`` and add each compound's count to each of its parts."""
    part_counts = compounds.select("lang", F.explode("parts").alias("word"), "n")
    return sum_counts(
        anti_join(totals, compounds, WORD_KEY).unionByName(part_counts), ["lang"]
    )


def _find_best_splits(totals: DataFrame, min_part_length: int) -> DataFrame:
    """Find each compound's best split position, returned as ``cut``, the first part's length.

    A split is considered only if both parts have a word length that occurs in the language, which
    limits the number of candidates for very long words.
    """
    word_length = F.length("word")
    eligible_parts = totals.filter(word_length >= min_part_length)
    lengths = eligible_parts.groupBy("lang").agg(
        F.collect_set(word_length).alias("lengths")
    )
    splittable = totals.withColumn("size", word_length).filter(
        F.col("size") >= 2 * min_part_length
    )
    remaining_lengths = F.transform("lengths", lambda length: F.col("size") - length)
    candidates = attach(splittable, lengths, ["lang"], spread_by=["word"]).select(
        *WORD_KEY,
        "n",
        F.explode(F.array_intersect("lengths", remaining_lengths)).alias("cut"),
    )
    part_exprs = {
        "head": F.left("word", "cut"),
        "tail": F.substr("word", F.col("cut") + 1),
    }
    for name, part_expr in part_exprs.items():
        part_counts = eligible_parts.select(*WORD_KEY, "n").toDF(
            "lang", name, f"{name}_n"
        )
        candidates = attach(
            candidates.withColumn(name, part_expr), part_counts, ["lang", name]
        )

    n, head_n = (F.col(name).cast("decimal(19)") for name in ("n", "head_n"))
    score = head_n * F.col("tail_n")
    valid_splits = candidates.filter(score > n * n).groupBy(*WORD_KEY, "n")
    return valid_splits.agg(F.min(F.struct(-score, "cut"))["cut"].alias("cut"))
