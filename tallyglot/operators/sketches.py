"""Approximate statistics from samples and from sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import coalesce_zero
from tallyglot.operators.counting import count_words, measure, split_words
from tallyglot.operators.joins import attach
from tallyglot.operators.library import BOOK

# 2^14 HyperLogLog registers have a standard error of 0.8 percent.
VOCABULARY_SKETCH_BITS = 14

# A count-min sketch with these dimensions overestimates by more than 1/12,000 of all tokens with a
# probability below e^-6.
COUNT_SKETCH_DEPTH = 6
COUNT_SKETCH_WIDTH = 1 << 15


def build_vocabulary_sketches(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the words in each group."""
    sketch = F.hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch")
    return split_words(texts).groupBy(*keys).agg(sketch)


def estimate_vocabulary_sizes(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``distinct_words`` for each group and, with null keys, for each rollup level."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.rollup(*keys).agg(estimate.alias("distinct_words"))


def find_frequent_words(
    texts: DataFrame, stop_words: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find words that make up at least ``1 / inverse_support`` of a language's non-stop tokens.

    Each task keeps a frequent-items sketch per language. There are no false negatives, and
    ``n_estimate`` exceeds the true count by less than half of the threshold.
    """
    stop_word_keys = stop_words.select("lang", "word")
    tokens = split_words(texts.withColumn("origin", F.xxhash64("text")))
    content_tokens = attach(
        tokens, stop_word_keys, ["lang", "word"], spread_by=["origin"], how="left_anti"
    )
    heavy_hitters = F.expr(
        f"approx_top_k(word, {2 * inverse_support}, {12 * inverse_support})"
    )
    return (
        content_tokens.groupBy("lang")
        .agg(F.count("*").alias("tokens"), heavy_hitters.alias("leaders"))
        .select("lang", "tokens", F.inline("leaders").alias("word", "n_estimate"))
        .filter(F.col("n_estimate") * inverse_support >= F.col("tokens"))
        .drop("tokens")
    )


def build_count_min_sketches(texts: DataFrame) -> DataFrame:
    """Build a count-min sketch per language, with a ``lang, cell, n`` row for each non-zero cell.

    Tokens are hashed directly to cells, so the sketch size bounds each task's memory and shuffle.
    """
    cells = split_words(texts).select(
        "lang", F.explode(_hash_to_sketch_cells(F.col("word"))).alias("cell")
    )
    return cells.groupBy("lang", "cell").agg(F.count("*").alias("n"))


def estimate_counts(sketches: DataFrame, query_words: DataFrame) -> DataFrame:
    """Return ``n_estimate``, an upper bound, for each distinct ``lang, word`` in ``query_words``."""
    cells = query_words.select(
        "lang", "word", F.explode(_hash_to_sketch_cells(F.col("word"))).alias("cell")
    )
    cell_counts = cells.join(sketches, ["lang", "cell"], "left")
    return cell_counts.groupBy("lang", "word").agg(
        F.min(coalesce_zero("n")).alias("n_estimate")
    )


def estimate_book_size_quantiles(
    book_counts: DataFrame, percentages: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``tokens`` and ``distinct_words`` per book, to 0.01% rank error."""
    book_sizes = measure(book_counts, BOOK).unpivot(
        "lang", ["tokens", "distinct_words"], "measure", "size"
    )
    fractions = [percentage / 100 for percentage in percentages]
    estimates = F.percentile_approx("size", fractions, 10_000).alias("estimates")
    labeled_estimates = F.arrays_zip(F.lit(list(percentages)), "estimates")
    quantiles = book_sizes.groupBy("lang", "measure").agg(estimates)
    return quantiles.select(
        "lang", "measure", F.inline(labeled_estimates).alias("pct", "estimate")
    )


def estimate_counts_from_sample(
    lines: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate language totals from a random sample of ``1 / scale_factor`` of the lines.

    Sampling uses a hash of the line's key, so reruns and task retries select the same lines.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "book_id", "line_no") / 2.0**64 + 0.5
    sample_counts = count_words(
        lines.filter(uniform_hash <= 1 / scale_factor), ["lang"]
    )
    return sample_counts.select(
        "lang", "word", (F.col("n") * scale_factor).alias("n_estimate")
    )


def _hash_to_sketch_cells(word: Column) -> Column:
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(row), word), F.lit(COUNT_SKETCH_WIDTH)).cast("int")
            + row * COUNT_SKETCH_WIDTH
            for row in range(COUNT_SKETCH_DEPTH)
        )
    )
