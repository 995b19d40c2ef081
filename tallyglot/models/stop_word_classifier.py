"""A logistic regression stop-word classifier using term frequency, document frequency and length."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.operators.counting import RARE_COUNT_THRESHOLD
from tallyglot.operators.joins import attach
from tallyglot.operators.stop_lists import mark_stop_words
from tallyglot.operators.vocabulary import compute_document_frequencies
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import create_local_df
from tallyglot.sources.tables import read_output_table, write_table

FEATURES = ("log_rate", "book_share", "length")
TERMS = ("intercept", *FEATURES)
MAX_ITERATIONS = 100

_MODEL_SCHEMA = ", ".join(f"{term} double" for term in TERMS)


def build_word_features(
    book_counts_df: DataFrame,
    stop_words_df: DataFrame,
    min_count: int = RARE_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the ``is_stop`` label and ``FEATURES`` of words seen at least ``min_count`` times."""
    frequent_df = compute_document_frequencies(book_counts_df).filter(
        F.col("n") >= min_count
    )
    return mark_stop_words(frequent_df, stop_words_df).select(
        "lang",
        "word",
        "is_stop",
        F.log(F.col("n") / F.col("lang_tokens")).alias("log_rate"),
        (F.col("n_books") / F.col("lang_books")).alias("book_share"),
        F.length("word").cast("double").alias("length"),
    )


@dataclass(frozen=True)
class StopWordModel:
    """One coefficient for each of ``TERMS``, or ``None`` if the training data lacked a class."""

    coefficients: tuple[float, ...] | None

    @classmethod
    def fit(cls, features_df: DataFrame, penalty: float = 1.0) -> "StopWordModel":
        """Fit on materialized ``build_word_features`` output, using only languages with stop words.

        The fit minimizes the summed log loss plus ``penalty`` times half the squared weights. With
        so few features, Newton's method converges in about ten passes over the table.
        """
        labeled_langs_df = features_df.filter("is_stop").select("lang").distinct()
        training_df = attach(
            features_df, labeled_langs_df, ["lang"], spread_by=["word"], how="left_semi"
        )
        training_df = materialize(training_df.select("is_stop", *FEATURES))
        positives, negatives = training_df.agg(
            F.count_if("is_stop"), F.count_if(~F.col("is_stop"))
        ).first()
        if not positives or not negatives:
            return cls(None)

        ridge = np.diag([0.0] + [penalty] * len(FEATURES))
        coefficients = np.array([np.log(positives / negatives)] + [0.0] * len(FEATURES))
        step, best_loss = np.zeros(len(TERMS)), np.inf
        for _ in range(MAX_ITERATIONS):
            candidate = coefficients - step
            loss, gradient, hessian = _compute_loss_and_derivatives(
                training_df, candidate
            )
            loss += candidate @ ridge @ candidate / 2
            if loss > best_loss * (1 + 1e-10):
                step /= 2
                continue
            coefficients, best_loss = candidate, loss
            step = np.linalg.solve(hessian + ridge, gradient + ridge @ candidate)
            if np.abs(step).max() < 1e-6:
                return cls(tuple((coefficients - step).tolist()))
        raise ArithmeticError(
            f"the stop-word model did not converge in {MAX_ITERATIONS} passes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StopWordModel":
        """Load a model written by ``save``."""
        row = read_output_table(spark, path, _MODEL_SCHEMA).first()
        return cls(None if row.intercept is None else tuple(row))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients as a single-row table."""
        values = self.coefficients or [None] * len(TERMS)
        write_table(create_local_df(spark, _MODEL_SCHEMA, [values]), path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``lang, word, is_stop`` with the predicted stop-word ``probability``."""
        probability = F.lit(None).cast("double")
        if self.coefficients:
            probability = _sigmoid(_margin(self.coefficients))
        return features_df.select(
            "lang", "word", "is_stop", probability.alias("probability")
        )


def _feature_columns() -> list[Column]:
    return [F.lit(1.0), *map(F.col, FEATURES)]


def _margin(coefficients) -> Column:
    return sum(
        float(weight) * value for weight, value in zip(coefficients, _feature_columns())
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _compute_loss_and_derivatives(
    training_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, its gradient and its Hessian in a single aggregation."""
    margin = F.col("margin")
    p = F.col("p")
    label = F.col("is_stop").cast("double")
    scored_df = training_df.withColumn("margin", _margin(coefficients)).withColumn(
        "p", _sigmoid(margin)
    )
    loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    feature_cols = _feature_columns()
    error = p - label
    variance = p * (1 - p)
    gradient = [error * x for x in feature_cols]
    hessian = [variance * x_i * x_j for x_i in feature_cols for x_j in feature_cols]
    sums = np.array(scored_df.agg(*map(F.sum, [loss, *gradient, *hessian])).first())
    size = len(feature_cols)
    return sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)
