"""Exact top-k inner-product search by branch and bound over columns (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each task processes one
query block and one candidate block. It stores the candidates by dimension and accumulates scores
one block of dimensions at a time. The contribution of the remaining dimensions is bounded by the
product of the two vectors' suffix norms, so candidates that cannot reach the k-th best score are
pruned early.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.operators.ordering import top_k_per_group

DIMENSION_BLOCK = 16
# Doubles represent all integers up to this limit exactly; larger scores use Python integers.
_MAX_EXACT_DOUBLE = 2.0**52
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    query_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ranks start at 1, and ties go to the
    smaller ``vec_id``. A query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded.
    Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the smallest
    vector. Scores are clamped to the ``bigint`` range.
    """
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k, exclude_own_id)

    tile_keys = ["query_block", "candidate_block"]
    query_groups = _replicate_to_tiles(
        queries, tile_keys, n_query_blocks, n_candidate_blocks
    ).groupBy(*tile_keys)
    candidate_groups = _replicate_to_tiles(
        candidates, tile_keys[::-1], n_candidate_blocks, n_query_blocks
    ).groupBy(*tile_keys)
    tile_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    ranked = top_k_per_group(tile_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    rank = (F.col("pos") + 1).cast("int").alias("rank")
    return ranked.select("query_id", rank, "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _replicate_to_tiles(
    vectors: DataFrame, block_cols: list[str], n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash each vector to a block and replicate it once for every block of the other input."""
    block_col, other_block_col = block_cols
    return vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
            other_block_col
        ),
        "vec_id",
        "vector",
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    candidate_matrix = _to_column_matrix(candidates["vector"])
    query_matrix = _to_column_matrix(queries["vector"])
    # Dimensions missing from either side contribute nothing. Process high-magnitude dimensions
    # first to tighten the bounds early.
    n_dims = min(len(candidate_matrix), len(query_matrix))
    dim_weights = np.linalg.norm(candidate_matrix[:n_dims], axis=1) * np.linalg.norm(
        query_matrix[:n_dims], axis=1
    )
    dim_order = np.argsort(-dim_weights)
    candidate_matrix = candidate_matrix[dim_order]
    query_matrix = query_matrix[dim_order]

    candidate_norms = _suffix_norms(candidate_matrix)
    query_norms = _suffix_norms(query_matrix)
    score_bound = candidate_norms[0].max(initial=0) * query_norms[0].max(initial=0)
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE else object
    candidate_matrix = candidate_matrix.astype(dtype)
    query_matrix = query_matrix.T.astype(dtype, order="C")

    results = []
    for query_id, query, norms in zip(query_ids, query_matrix, query_norms.T):
        n_self_matches = (
            np.count_nonzero(candidate_ids == query_id) if exclude_own_id else 0
        )
        top_k = _branch_and_bound(
            query, norms, candidate_matrix, candidate_norms, k + n_self_matches
        )
        results += [
            (
                query_id,
                candidate_ids[index],
                min(max(int(score), _INT64_INFO.min), _INT64_INFO.max),
            )
            for index, score in zip(*top_k)
            if not (n_self_matches and candidate_ids[index] == query_id)
        ][:k]
    rows = np.array(results, np.int64).reshape(-1, 3)
    return pa.table(list(rows.T), ["query_id", "vec_id", "score"])


def _to_column_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per dimension and one column per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix.T)


def _suffix_norms(matrix: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``b`` holds each vector's norm from dimension block ``b`` onward.

    Norms are inflated slightly so that they remain upper bounds despite floating-point error.
    """
    squares = np.square(matrix, dtype=np.float64)
    block_sums = np.add.reduceat(squares, np.arange(0, len(matrix), DIMENSION_BLOCK))
    return np.sqrt(np.cumsum(block_sums[::-1], axis=0)[::-1]) * (1 + 1e-9)


def _branch_and_bound(
    query: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and scores of the top ``k`` candidates; lower indices win ties."""
    indices = np.arange(candidates.shape[1])
    active, threshold = slice(None), -math.inf
    partial_scores = query[:DIMENSION_BLOCK] @ candidates[:DIMENSION_BLOCK]
    for block in range(1, len(candidate_norms)):
        start = block * DIMENSION_BLOCK
        if len(indices) > k:
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            current_top_k = np.argpartition(partial_scores, -k)[-k:]
            full_scores = (
                partial_scores[current_top_k]
                + query[start:] @ candidates[start:, indices[current_top_k]]
            )
            threshold = max(threshold, full_scores.min())
            keep_mask = (
                query_norms[block] * candidate_norms[block, active]
                >= threshold - partial_scores
            )
            # Prune only when few candidates remain; until then, a gather is slower than a scan.
            if 4 * np.count_nonzero(keep_mask) <= candidates.shape[1]:
                partial_scores = partial_scores[keep_mask]
                indices = indices[keep_mask]
                active = indices
        dimensions = slice(start, start + DIMENSION_BLOCK)
        partial_scores = (
            partial_scores + query[dimensions] @ candidates[dimensions, active]
        )
    top_k = np.argsort(-partial_scores, kind="stable")[:k]
    return indices[top_k], partial_scores[top_k]
