"""Test that TextRank shuffles the graph's edges only once."""

import pytest

from tallyglot.operators.graphs import compute_textrank
from tallyglot.runtime.session import create_local_df
from tests.support.frames import collect_sorted_rows


def test_iteration_does_not_explode_edges(spark):
    rows = [("x", "a", "b", 3), ("x", "a", "c", 1), ("y", "a", "b", 1)]
    edges_df = create_local_df(
        spark, "lang string, word string, other string, weight bigint", rows
    )
    scores_df = compute_textrank(edges_df, iterations=1, damping=0.5)
    assert [row[2] for row in collect_sorted_rows(scores_df)] == pytest.approx(
        [1.5, 0.875, 0.625, 1, 1]
    )
    assert "Generate" not in scores_df._jdf.queryExecution().executedPlan().toString()
