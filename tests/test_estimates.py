"""Test that approximate results stay within their error bounds relative to exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglot.operators import sketches
from tallyglot.operators.stop_lists import create_stop_words_df
from tests.support import plain
from tests.support.frames import collect_sorted_rows

VECTORS_SCHEMA = "lang string, item bigint, feature bigint, weight double"


def assert_frequent_words(estimates, exact_counts):
    total_tokens = sum(exact_counts.values())
    assert {
        word for word, n in exact_counts.items() if 1000 * n >= total_tokens
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert (
            2000 * exact_counts[word]
            >= total_tokens
            >= 2000 * abs(estimate - exact_counts[word])
        )


def assert_neighbor_quality(neighbors, vectors, k, min_quality):
    item_index = {item: i for i, item in enumerate(vectors)}
    matrix = plain.build_normalized_matrix(list(vectors.values()))
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    assert len({(item, neighbor) for item, neighbor, _ in neighbors}) == len(neighbors)
    assert max(Counter(item for item, *_ in neighbors).values(), default=0) <= k
    for item, neighbor, cosine in neighbors:
        assert (
            0 < cosine == pytest.approx(cosines[item_index[item], item_index[neighbor]])
        )
    assert (
        sum(cosine for *_, cosine in neighbors)
        >= min_quality * np.sort(cosines)[:, -k:].sum()
    )


def test_finds_frequent_words_in_high_cardinality_input(spark):
    word_id = F.when(F.col("id") < 30_000, F.floor(F.sqrt("id"))).otherwise(F.col("id"))
    word = F.translate(word_id.cast("string"), "0123456789", "abcdefghij")
    texts_df = (
        spark.range(300_000, numPartitions=3)
        .select(F.lit("x"), word)
        .toDF("lang", "text")
    )
    rows = collect_sorted_rows(
        sketches.find_frequent_words(texts_df, create_stop_words_df(spark, {}))
    )
    exact_counts = Counter(texts_df.toArrow()["text"].to_pylist())
    assert rows
    assert_frequent_words({word: estimate for _, word, estimate in rows}, exact_counts)
