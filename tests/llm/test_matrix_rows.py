"""Compare the optimized matrix row operations with their plain NumPy equivalents."""

import numpy as np
import pytest

from tallyglot.llm.matrix_rows import (
    MatrixBuffer,
    RowAccumulator,
    add_to_rows,
    aligned_zeros,
    padded_product,
    product,
)

ROW_INDEX_CASES = {
    "none": np.arange(0),
    "distinct": np.arange(300)[::-1],
    "equal": np.full(4096, 7),
    "skewed": np.random.default_rng(0).zipf(1.2, 5000) % 300,
}


@pytest.mark.parametrize("columns", [1, 16, 33, 300])
@pytest.mark.parametrize("rows", ROW_INDEX_CASES.values(), ids=ROW_INDEX_CASES)
def test_row_accumulator_matches_sequential_addition(rows, columns):
    vectors = np.random.default_rng(1).standard_normal((len(rows), columns), np.float32)
    expected = np.zeros((300, columns), np.float32)
    for i in rows.argsort():
        expected[rows[i]] += vectors[i]
    accumulator = RowAccumulator(rows)
    assert sorted(accumulator.distinct) == sorted(set(rows))
    assert np.array_equal(
        accumulator.add_up(vectors[accumulator.places]), expected[accumulator.distinct]
    )


@pytest.mark.parametrize("rows", [np.array([4, 0, 2]), np.arange(0), slice(None)])
def test_add_to_rows_updates_only_selected_rows(rows):
    matrix = np.ones((5, 3), np.float32)
    expected = np.ones((5, 3), np.float32)
    deltas = np.arange(15, dtype=np.float16).reshape(5, 3)[rows]
    expected[rows] += deltas
    add_to_rows(matrix, rows, deltas)
    assert np.array_equal(matrix, expected)


@pytest.mark.parametrize("height", [0, 5, 256, 700, 1024])
def test_blocked_product_matches_matmul(height):
    rng = np.random.default_rng(2)
    tall = rng.normal(size=(7, height)).T
    small = rng.normal(size=(3, 7)).T
    assert product(tall, small) == pytest.approx(tall @ small)


def test_aligned_zeros_are_cache_line_aligned():
    for size in (1, 17, 100_000):
        zeros = aligned_zeros(size, np.float32)
        assert (len(zeros), zeros.ctypes.data % 64, zeros.any()) == (size, 0, False)


@pytest.mark.parametrize("count", [2**15 - 1, 2**15, 2**17])
def test_row_accumulator_handles_long_runs_of_one_index(count):
    accumulator = RowAccumulator(np.append(np.full(count - 1, 9), 2))
    assert accumulator.distinct.tolist() == [9, 2]
    assert accumulator.add_up(np.ones((count, 1))).tolist() == [[count - 1], [1]]


def test_add_to_rows_applies_all_updates_in_large_batch():
    matrix = np.zeros((5000, 33))
    rows = np.random.default_rng(3).permutation(5000)
    add_to_rows(matrix, rows, np.tile(rows[:, None], 33))
    assert (matrix == np.arange(5000)[:, None]).all()


def test_buffer_is_reusable_across_products_of_different_heights():
    rng = np.random.default_rng(4)
    buffer = MatrixBuffer(np.float64)
    for height in (256, 5, 1024, 700, 512):
        tall = rng.normal(size=(height, 7))
        small = rng.normal(size=(3, 7))
        assert product(tall, small.T, buffer, 2) == pytest.approx(tall @ small[:2].T)
        padded = padded_product(small, tall, buffer)
        assert padded[:, :height] == pytest.approx(small @ tall.T)
        assert not padded[:, height:].any()
