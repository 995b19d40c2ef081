"""Task-local stage of the Jaccard metric join, for a region that fits in memory.

The region is recursively partitioned by pivots, using the same rules as ``metric_join``. Partitions
that cannot be split further are compared by brute force. Pairs are never emitted from the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIVOTS = 8
# Distance from every set to a virtual last pivot. Its cell holds the sets that are far from all
# real pivots, which would otherwise be replicated into every window.
OUTER_PIVOT_DISTANCE = 0.6
# Accept a split only if at most this fraction of the region's comparisons remains.
USEFUL_SPLIT = 0.8
# Each recursion level uses one bit of the ``apart`` bitmask.
MAX_LEVELS = 60
ROUNDING = 1e-9

_LEAF_SETS = 32
_SHINGLES_PER_PRODUCT = 4096


def window_width(percent: int) -> float:
    """Return the triangle-inequality bound on a set's extra distance to a similar set's pivot."""
    return 2 * (1 - percent / 100) + ROUNDING


def join_region(region: pa.Table, percent: int) -> pa.Table:
    """Return ``node, root, n_links`` per linked set, with one root per connected component."""
    shingle_lists = region["shingles"].combine_chunks()
    sets = np.split(
        shingle_lists.flatten().to_numpy(),
        np.cumsum(shingle_lists.value_lengths().to_numpy())[:-1],
    )
    nodes, copies, apart = (
        region[name].to_numpy() for name in ("node", "copies", "apart")
    )
    pairs = _iter_similar_pairs(
        sets, np.arange(len(sets)), apart, region["level"][0].as_py(), percent
    )
    left, right = np.concatenate(list(pairs), axis=1)

    n_links = np.zeros(len(sets), np.int64)
    root = np.arange(len(sets))
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _iter_similar_pairs(
    sets: list[np.ndarray],
    members: np.ndarray,
    apart: np.ndarray,
    level: int,
    percent: int,
) -> Iterator[np.ndarray]:
    """Yield each similar pair of ``members`` with disjoint ``apart`` bitmasks exactly once."""
    member_sets = [sets[member] for member in members]
    count = len(members)
    if count > _LEAF_SETS and level < MAX_LEVELS:
        intersection, union = _overlaps(
            member_sets, np.random.default_rng(level).permutation(count)[:PIVOTS]
        )
        distances = np.vstack(
            [1 - intersection / union, np.full(count, OUTER_PIVOT_DISTANCE)]
        )
        cells = np.arange(PIVOTS + 1)
        nearest_cell = distances.argmin(axis=0)
        in_window = distances - distances.min(axis=0) <= window_width(percent)
        membership = in_window & (cells[:, None] >= nearest_cell)
        if np.square(membership.sum(axis=1)).sum() <= USEFUL_SPLIT * count**2:
            for cell in np.unique(nearest_cell):
                replica_bits = apart | (nearest_cell != cell).astype(np.int64) << level
                in_cell = membership[cell]
                yield from _iter_similar_pairs(
                    sets, members[in_cell], replica_bits[in_cell], level + 1, percent
                )
            return
    intersection, union = _overlaps(member_sets, np.arange(count))
    is_match = (100 * intersection >= percent * union) & (apart[:, None] & apart == 0)
    yield members[np.array(np.nonzero(np.triu(is_match, 1)))]


def _overlaps(
    sets: list[np.ndarray], chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of each ``chosen`` set with every set."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection = np.zeros((len(chosen), len(sets)), np.int64)
    for block_start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            columns, [block_start, block_start + _SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - block_start + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - block_start] = 1
        intersection += (incidence[chosen] @ incidence.T).astype(np.int64)
    intersection[np.arange(len(chosen)), chosen] = sizes[chosen]
    return intersection, sizes[chosen, None] + sizes - intersection
