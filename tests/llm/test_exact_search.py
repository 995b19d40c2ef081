"""Test branch-and-bound search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tallyglot.llm import exact_search
from tallyglot.llm.exact_search import quantize, top_inner_products
from tallyglot.runtime.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support.frames import collect_sorted_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, "vec_id bigint, vector array<bigint>", rows)
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        others = [(i, vector) for i, vector in candidates if i != query_id]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        )[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("spread", [2, 100, 200_000_000])
def test_matches_brute_force_across_multiple_blocks(shuffling_spark, spread):
    rng = np.random.default_rng(spread)
    centers = rng.integers(-spread, spread, (8, 70))
    matrix = centers[rng.integers(8, size=900)] + rng.integers(-1, 2, (900, 70))
    matrix[::3], matrix[1::50] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    input_dfs = create_vectors_df(shuffling_spark, rows[:25]), create_vectors_df(
        shuffling_spark, rows
    )
    result = top_inner_products(*input_dfs, query_block=10, candidate_block=400)
    assert collect_sorted_rows(result) == brute_force_top_k(rows[:25], rows, 5)


def test_prunes_most_candidates_before_last_dimensions():
    rng = np.random.default_rng(1)
    candidates = rng.integers(-99, 99, (64, 10)).repeat(100, 1) + rng.integers(
        -2, 3, (64, 1000)
    )
    norms = exact_search._suffix_norms(candidates)
    query = candidates[:, 0]
    # Candidates from other clusters would rank first if their last block were ever read.
    inflated_candidates = candidates.astype(float)
    inflated_candidates[48:, 100:] = 1e6 * query[48:, None]
    indices, scores = exact_search._branch_and_bound(
        query, norms[:, 0], inflated_candidates, norms, 5
    )
    assert (
        scores.tolist() == sorted(query @ candidates, reverse=True)[:5]
        and indices.max() < 100
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [4]),
        (3, []),
        (4, [-1] * 100_000),
        (5, [4]),
        (5, [4]),
    ]
    df = create_vectors_df(spark, [*valid_rows, (6, None), (7, [1, None]), (None, [9])])
    assert collect_sorted_rows(top_inner_products(df, df, k=9)) == brute_force_top_k(
        valid_rows[:5], valid_rows, 9
    )
    assert top_inner_products(df.limit(0), df).isEmpty()
    assert top_inner_products(df, df.limit(0)).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001, 1e-9], [math.nan], [1.0, -math.inf], [1.0, None], None]
    df = create_local_df(spark, "no int, embedding array<float>", enumerate(vectors))
    actual = [
        row[1]
        for row in collect_sorted_rows(df.select("no", quantize("embedding", 256)))
    ]
    assert actual == [[255, -1, 0], None, None, None, None]
