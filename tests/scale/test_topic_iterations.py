"""Test that topic model iterations reuse a matrix that is partitioned into blocks only once."""

import numpy as np
import pytest

from tallyglot.models.topics import fit_topics
from tallyglot.operators.matrices import SparseMatrix
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import create_local_df
from tests.support.frames import BOOK_COUNTS_SCHEMA, collect_sorted_rows


def test_matrix_product_is_correct_for_rows_spanning_blocks(spark):
    rng = np.random.default_rng(0)
    matrices = rng.random((2, 3, 40))
    factors = rng.random((2, 40, 2))
    entries = [
        ("xy"[lang_idx], *coords, value)
        for (lang_idx, *coords), value in np.ndenumerate(matrices)
    ]
    vectors = [
        ("xy"[lang_idx], vector_id, factors[lang_idx, vector_id].tolist())
        for lang_idx, vector_id in np.ndindex(2, 40)
    ]
    entries = create_local_df(
        spark, "lang string, row long, column long, value double", entries
    )
    vectors = materialize(
        create_local_df(spark, "lang string, id long, v array<double>", vectors)
    )
    actual = [
        row[2]
        for row in collect_sorted_rows(SparseMatrix(entries, 25).times(vectors, "v", 2))
    ]
    assert np.array(actual) == pytest.approx((matrices @ factors).reshape(-1, 2))


def test_iteration_does_not_join_matrix_entries(spark, written_plans):
    rows = [
        ("x", book_id, word, 1)
        for book_id in range(9)
        for word in (f"only{book_id}", f"half{book_id % 2}")
    ]
    with pytest.warns(UserWarning, match="not converged"):
        fit_topics(
            create_local_df(spark, BOOK_COUNTS_SCHEMA, rows), k=2, max_iterations=1
        )
    update_plans = [plan for plan in written_plans if "inverse#" in plan]
    assert len(update_plans) == 2 and not any("value#" in plan for plan in update_plans)
