"""Fit Zipf's law, under which the word of rank r has probability proportional to r ** -s."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.operators.vocabulary import count_words_by_frequency

# Ranks up to this limit are summed exactly; the tail is approximated by an integral.
EXACT_RANKS = 20_000


def fit_zipf_exponents(totals: DataFrame) -> DataFrame:
    """Estimate the maximum-likelihood ``exponent`` of each language with at least two words.

    The likelihood depends on the data only through the vocabulary size and the mean log rank per
    token. Both can be derived from the frequency classes, which avoids ranking the vocabulary.
    """
    window = Window.partitionBy("lang").orderBy(F.desc("n"))
    # The count difference from the next lower class contributes to every rank up to last_rank.
    count_diff = F.col("n") - F.lead("n", 1, 0).over(window)
    frequency_classes = count_words_by_frequency(totals).withColumns(
        {"excess": count_diff, "last_rank": F.sum("n_words").over(window)}
    )
    stats = frequency_classes.groupBy("lang").agg(
        F.sum("n_words").alias("distinct_words"),
        F.sum(F.col("n") * F.col("n_words")).alias("tokens"),
        F.sum(F.col("excess") * _log_factorial(F.col("last_rank"))).alias("log_ranks"),
        F.count("*").alias("classes"),
    )
    estimate = _solve_exponent(
        F.col("distinct_words"), F.col("log_ranks") / F.col("tokens")
    )
    exponent = F.when(F.col("classes") > 1, estimate).otherwise(0.0).alias("exponent")
    return stats.where("distinct_words >= 2").select(
        "lang", "distinct_words", "tokens", exponent
    )


def _log_factorial(count: Column) -> Column:
    x = count.cast("double")
    stirling = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    exact = F.log(F.factorial(count.cast("int")))
    return F.when(count <= 20, exact).otherwise(stirling + correction)


def _solve_exponent(vocabulary_size: Column, mean_log_rank: Column) -> Column:
    """Use bisection to find the exponent whose expected log rank equals the observed mean."""

    def solve(size: int, observed: float) -> float:
        log_ranks = np.log(np.arange(1, min(size, EXACT_RANKS) + 1))
        weights = np.ones(len(log_ranks))
        if size > EXACT_RANKS:
            start = np.log(EXACT_RANKS + 0.5)
            end = np.log(size + 0.5)
            quad_points, quad_weights = np.polynomial.legendre.leggauss(64)
            tail = start + (quad_points + 1) / 2 * (end - start)
            log_ranks = np.concatenate([log_ranks, tail])
            weights = np.concatenate(
                [weights, quad_weights / 2 * (end - start) * np.exp(tail)]
            )
        low, high = 0.0, 64.0
        for _ in range(64):
            mid = (low + high) / 2
            expected = np.average(log_ranks, weights=weights * np.exp(-mid * log_ranks))
            low, high = (mid, high) if expected > observed else (low, mid)
        return high

    @F.pandas_udf("double")
    def solve_udf(sizes: pd.Series, observed_means: pd.Series) -> pd.Series:
        return pd.Series(map(solve, sizes, observed_means), dtype="float64")

    return solve_udf(vocabulary_size, mean_log_rank)
