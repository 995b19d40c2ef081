"""Find words at edit distance 1: one inserted, deleted or substituted code point.

Symmetric deletion avoids pairwise comparisons. Each word generates its deletion variants (``stem``):
the word itself, and the word with the letter at each position (``gap``) deleted. Two words are one
substitution apart exactly when they share a variant with the same ``gap``, and one insertion apart
when one is a variant of the other. Grouping by variant finds all such pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.operators.counting import RARE_COUNT_THRESHOLD
from tallyglot.operators.graphs import connected_components
from tallyglot.operators.joins import attach
from tallyglot.operators.ranking import sort_by_frequency
from tallyglot.operators.stop_lists import remove_stop_words
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import get_parallelism

# Variants longer than this are hashed before the shuffle, so that a long word takes linear space.
LONG_WORD_LENGTH = 64
_NO_GAP = 0


def rare_word_corrections(
    totals: DataFrame,
    stop_words: DataFrame,
    threshold: int = RARE_COUNT_THRESHOLD,
    min_length: int = 4,
) -> DataFrame:
    """Pair each rare non-stop word with the most frequent non-rare word one edit away, if any."""
    vocabulary = _assign_frequency_ids(
        totals.filter(F.length("word") >= min_length - 1)
    )
    best_neighbors = (
        _build_single_edit_edges(vocabulary)
        .groupBy("id")
        .agg(F.min("other").alias("other"))
    )
    rare_words = vocabulary.filter(
        (F.col("n") < threshold) & (F.length("word") >= min_length)
    )
    frequent_words = vocabulary.filter(F.col("n") >= threshold).select(
        F.col("id").alias("other"),
        F.col("word").alias("suggestion"),
        F.col("n").alias("suggestion_n"),
    )
    suggestions = attach(best_neighbors, frequent_words, ["other"]).join(
        remove_stop_words(rare_words, stop_words), "id"
    )
    return suggestions.select("lang", "word", "n", "suggestion", "suggestion_n")


def spelling_families(totals: DataFrame, min_length: int = 7) -> DataFrame:
    """Cluster words connected by single edits, labeling each cluster with its most frequent word.

    Words shorter than ``min_length`` are excluded, since nearly all of them would be connected.
    """
    vocabulary = _assign_frequency_ids(totals.filter(F.length("word") >= min_length))
    components = connected_components(_build_single_edit_edges(vocabulary))
    members = materialize(components.toDF("id", "head").join(vocabulary, "id"))
    representatives = members.filter(F.col("id") == F.col("head")).select(
        "head", F.col("word").alias("head_word")
    )
    cluster_sizes = members.groupBy("head").agg(
        F.count("*").alias("family_size"), F.sum("n").alias("family_n")
    )
    clusters = attach(
        members, cluster_sizes.join(representatives, "head"), ["head"], spread_by=["id"]
    )
    return clusters.select("lang", "word", "n", "head_word", "family_size", "family_n")


def _assign_frequency_ids(totals: DataFrame) -> DataFrame:
    """Materialize totals with a unique ``id``, lower for a language's more frequent words."""
    sorted_totals = sort_by_frequency(totals, ["lang"])
    return materialize(sorted_totals.withColumn("id", F.monotonically_increasing_id()))


def _build_single_edit_edges(vocabulary: DataFrame) -> DataFrame:
    """Return ``id, other`` edges between words one edit apart, at most two per deletion variant.

    The edges form the same connected components as the full edge set, and include each word's most
    frequent neighbor whenever that neighbor is more frequent than the word itself.
    """
    gap, word = F.col("gap"), F.col("word")
    variant = F.concat(F.left(word, gap - 1), F.substr(word, gap + 1))
    variants = (
        _filter_neighbor_candidates(vocabulary)
        .repartition(get_parallelism(vocabulary.sparkSession), "id")
        .withColumn("gap", F.explode(F.sequence(F.lit(_NO_GAP), F.length(word))))
        .select("lang", "id", "gap", variant.alias("stem"))
    )
    variant_key = F.when(
        F.length("stem") > LONG_WORD_LENGTH, F.sha2("stem", 256)
    ).otherwise(F.col("stem"))
    variant_window = Window.partitionBy("stem", "lang")
    deletion_id = F.min(F.when(gap == _NO_GAP, F.col("id"))).over(variant_window)
    insertion_id = F.min(F.when(gap != _NO_GAP, F.col("id"))).over(variant_window)
    substitution_id = F.min("id").over(Window.partitionBy("stem", "lang", "gap"))
    neighbor_ids = F.array(
        substitution_id, F.when(gap == _NO_GAP, insertion_id).otherwise(deletion_id)
    )
    return (
        variants.withColumn("stem", variant_key)
        .select("id", neighbor_ids.alias("others"))
        .select("id", F.explode("others").alias("other"))
        .filter(F.col("other") != F.col("id"))
    )


def _filter_neighbor_candidates(vocabulary: DataFrame) -> DataFrame:
    """Drop long words that cannot have a neighbor, as their variants take quadratic time to build.

    A single edit leaves either the prefix or the suffix of a long word unchanged.
    """
    length = F.length("word")
    affix_length = LONG_WORD_LENGTH // 2 - 1
    affixes = F.array(
        F.left("word", F.lit(affix_length)), F.right("word", F.lit(affix_length))
    )
    long_candidates = (
        vocabulary.filter(length >= LONG_WORD_LENGTH)
        .select("*", F.posexplode(affixes).alias("side", "end"))
        .withColumn(
            "company", F.count("*").over(Window.partitionBy("lang", "side", "end"))
        )
        .filter((F.col("company") > 1) & (length > LONG_WORD_LENGTH))
        .select(*vocabulary.columns)
        .distinct()
    )
    return vocabulary.filter(length <= LONG_WORD_LENGTH).unionByName(long_candidates)
