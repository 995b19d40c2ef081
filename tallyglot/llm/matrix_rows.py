"""Optimized row operations for tall, narrow matrices, where the standard NumPy forms are slow."""

from functools import cache

import numpy as np

_CACHE_LINE_BYTES = 64
# Matrices whose height is a multiple of _EVEN_HEIGHT are multiplied in _ROWS_PER_PRODUCT blocks.
_EVEN_HEIGHT, _ROWS_PER_PRODUCT = 256, 64
_CELLS_PER_CHUNK = 1 << 15
# Below this many elements, adding element by element is cheaper than another NumPy call.
_CELLS_PER_PASS = 384


class RowAccumulator:
    """Sums vectors grouped by their index in ``rows``, using one pass per repeat of an index.

    ``places`` lists the position of one occurrence of each ``distinct`` row, then a second one for
    the rows that have it, and so on. Rows are ordered by descending frequency, so each pass adds
    to a prefix of the sums.
    """

    def __init__(self, rows: np.ndarray):
        order = rows.argsort()
        sorted_rows = rows.take(order)
        is_boundary = np.empty(len(rows) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=is_boundary[1:-1])
        # Pack each run's negated length and start offset into one integer, which sorts much faster.
        bits = len(rows).bit_length()
        boundaries = is_boundary.nonzero()[0].astype(
            np.int32 if bits < 16 else np.int64
        )
        runs = (boundaries[:-1] - boundaries[1:]) << bits | boundaries[:-1]
        runs.sort()
        run_starts = runs & (1 << bits) - 1
        passes = np.arange(
            1, -(int(runs[0]) >> bits) if len(runs) else 0, dtype=runs.dtype
        )
        widths = runs.searchsorted(-passes << bits)
        targets = np.arange(len(rows) - len(runs)) - (widths.cumsum() - widths).repeat(
            widths
        )
        duplicate_positions = run_starts.take(targets) + passes.repeat(widths)
        self._widths = widths.tolist()
        self._targets = targets
        self.distinct = sorted_rows.take(run_starts).astype(np.intp, copy=False)
        self.places = order.take(np.concatenate([run_starts, duplicate_positions]))

    def add_up(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sum per distinct row. Overwrites ``vectors``, given in ``places`` order."""
        # Reset the dtype, as an unpickled one sends NumPy's ``add.at`` down its slow path.
        vectors, n_cols = (
            np.ascontiguousarray(vectors).view(vectors.dtype.type),
            vectors.shape[1],
        )
        sums = vectors[: len(self.distinct)]
        duplicates = vectors[len(self.distinct) :]
        offset = 0
        for width in self._widths:
            if width * n_cols < _CELLS_PER_PASS:
                idx = (
                    np.arange(width * n_cols)
                    .reshape(width, -1)
                    .take(self._targets[offset:], 0)
                )
                np.add.at(sums.reshape(-1), idx.ravel(), duplicates[offset:].ravel())
                break
            prefix = sums[:width]
            prefix += duplicates[offset : offset + width]
            offset += width
        return sums


class MatrixBuffer:
    """A buffer for one matrix at a time, reused across steps so that it stays in the CPU cache."""

    def __init__(self, dtype: np.dtype):
        self._cells = np.empty(0, dtype)

    def matrix(self, height: int, width: int) -> np.ndarray:
        """Return an uninitialized, cache-line-aligned matrix, invalidating the previous one."""
        if len(self._cells) < height * width:
            self._cells = aligned_zeros(height * width, self._cells.dtype)
        return self._cells[: height * width].reshape(height, width)

    def gather(self, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Copy ``matrix[rows]`` into the buffer and return it. ``rows`` must be in bounds."""
        # Use "wrap" because in its default mode ``take`` writes to a temporary copy first.
        return matrix.take(rows, 0, self.matrix(len(rows), matrix.shape[1]), "wrap")


def aligned_zeros(size: int, dtype: type) -> np.ndarray:
    """Return a cache-line-aligned zero array, so that cache-line-sized rows never span two."""
    padded = np.zeros(size + _CACHE_LINE_BYTES, dtype)
    return padded[-padded.ctypes.data % _CACHE_LINE_BYTES // padded.itemsize :][:size]


def add_to_rows(
    matrix: np.ndarray, rows: np.ndarray | slice, deltas: np.ndarray
) -> None:
    """Compute ``matrix[rows] += deltas`` for distinct ``rows``, copying each row as one element."""
    if isinstance(rows, slice):
        matrix[rows] += deltas
        return
    row_view = matrix.view(_void_dtype(matrix.shape[1] * matrix.itemsize))
    chunk_size = _CELLS_PER_CHUNK // matrix.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk_rows = rows[start : start + chunk_size]
        updated = matrix.take(chunk_rows, axis=0)
        updated += deltas[start : start + chunk_size]
        row_view.put(chunk_rows, updated.view(row_view.dtype))


def product(
    tall: np.ndarray,
    small: np.ndarray,
    buffer: MatrixBuffer | None = None,
    n_cols: int | None = None,
) -> np.ndarray:
    """Return ``tall @ small``, or its first ``n_cols`` columns, possibly as a view of ``buffer``.

    The product is computed in blocks small enough for BLAS to multiply without copying them first.
    """
    if len(tall) % _EVEN_HEIGHT:
        return (tall @ small)[:, :n_cols]
    (height, depth), width = tall.shape, n_cols or small.shape[1]
    workspace = (buffer or MatrixBuffer(np.result_type(tall, small))).matrix(
        height + depth, width
    )
    result = workspace[:height]
    factor = workspace[height:]
    factor[:] = small[:, :width]
    blocks = tall.reshape(-1, _ROWS_PER_PRODUCT, depth)
    np.matmul(blocks, factor, out=result.reshape(-1, _ROWS_PER_PRODUCT, width))
    return result


def padded_product(
    small: np.ndarray, tall: np.ndarray, buffer: MatrixBuffer
) -> np.ndarray:
    """Return ``small @ tall.T``, possibly as a view of ``buffer`` padded with zero columns.

    Without padding, rows with a power-of-two-aligned stride would map to the same few cache sets.
    """
    height, depth = tall.shape
    if height % _EVEN_HEIGHT:
        return small @ tall.T
    workspace = buffer.matrix(
        depth + len(small), height + _CACHE_LINE_BYTES // tall.itemsize
    )
    workspace[:depth, :height], workspace[depth:, height:] = tall.T, 0
    blocks = (
        workspace[:, :height]
        .reshape(len(workspace), -1, _ROWS_PER_PRODUCT)
        .swapaxes(0, 1)
    )
    np.matmul(small, blocks[:, :depth], out=blocks[:, depth:])
    return workspace[depth:]


@cache
def _void_dtype(size: int) -> np.dtype:
    return np.dtype((np.void, size))
