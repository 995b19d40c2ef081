"""Audit replicas of WARC files with Merkle trees (Merkle, 1987).

Records that start in the same offset range are hashed, in order, into a leaf. Progressively wider
ranges are hashed into inner nodes, up to one root per file. File roots are hashed into a fixed
number of buckets, and the buckets into the root of the whole replica. A comparison starts at the
replica roots and descends only into nodes that differ, so only the records of differing leaves are
shuffled and joined.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.operators.joins import attach
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import create_local_df

# Bytes covered by a node at each level below the file root. Each width must divide the next.
NODE_BYTES = (64 << 10, 4 << 20, 256 << 20)
_WHOLE_FILE = 1 << 62
# Number of file buckets. Bounds the fan-out of the replica root regardless of the file count.
FILE_GROUPS = 4096
FINDINGS = "file string, offset long, length long, record_id string, url string, problem string"


class MerkleTrees(NamedTuple):
    """The Merkle trees of one replica.

    ``levels`` holds the records, followed by ``file, offset, sha256`` for the nodes of each level.
    ``groups`` holds the id and digest of each file bucket.
    """

    levels: list[DataFrame]
    widths: tuple[int, ...]
    groups: frozenset[tuple[int, str]]

    @property
    def replica_root(self) -> str:
        """A single hex digest of all file names and contents, for sites to exchange or store."""
        child_digests = "".join(digest for _, digest in sorted(self.groups))
        return hashlib.sha256(child_digests.encode()).hexdigest()

    @property
    def roots(self) -> DataFrame:
        """The root digest of each file, as ``file, sha256`` rows."""
        return self.levels[-1].select("file", "sha256")


def build_merkle_trees(
    records: DataFrame, node_bytes: Sequence[int] = NODE_BYTES
) -> MerkleTrees:
    """Build Merkle trees from ``read_warc`` rows, dropping any with a null file, offset or digest."""
    if any(
        parent_width % width for width, parent_width in zip(node_bytes, node_bytes[1:])
    ):
        raise ValueError("each width must divide the next")
    metadata = records.select(
        "file", "offset", "length", "sha256", "readable", "record_id", "url"
    )
    levels = [materialize(metadata.dropna(subset=["file", "offset", "sha256"]))]
    child_digests = F.sort_array(
        F.collect_set(F.struct("offset", F.hex("sha256").alias("sha256")))
    )
    for width in (*node_bytes, _WHOLE_FILE):
        grouped = levels[-1].groupBy("file", _range_start(width).alias("start"))
        nodes = grouped.agg(
            F.unhex(F.sha2(F.to_json(child_digests), 256)).alias("sha256")
        )
        levels.append(materialize(nodes.withColumnRenamed("start", "offset")))
    file_digests = F.sort_array(
        F.collect_list(F.struct("file", F.hex("sha256").alias("sha256")))
    )
    buckets = (
        levels[-1].groupBy(_file_bucket()).agg(F.sha2(F.to_json(file_digests), 256))
    )
    return MerkleTrees(
        levels, (*node_bytes, _WHOLE_FILE), frozenset(map(tuple, buckets.collect()))
    )


def locate_corruption(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return ``file, offset, length, record_id, url, problem`` for each difference in ``replica``.

    An original record is ``changed`` or ``unreadable`` if different content is at its offset,
    ``missing`` if nothing replaced it, and ``moved`` if it is intact at another offset. Records
    found only in the replica are ``extra``. Identical replicas, including empty ones, produce no
    rows. Duplicate rows count once.
    """
    if original.widths != replica.widths:
        raise ValueError("the trees were built with different node widths")
    if original.replica_root == replica.replica_root:
        return create_local_df(original.roots.sparkSession, FINDINGS, [])
    in_mismatched_bucket = _file_bucket().isin(
        sorted({bucket for bucket, _ in original.groups ^ replica.groups})
    )
    candidate_dfs = [
        trees.levels[-1].filter(in_mismatched_bucket) for trees in (original, replica)
    ]
    for level in reversed(range(len(original.widths))):
        nodes = _differing(*candidate_dfs).select(
            "file", F.col("offset").alias("parent")
        )
        mismatched_nodes, parent_offset = materialize(nodes), _range_start(
            original.widths[level]
        )
        child_dfs = [
            trees.levels[level].withColumn("parent", parent_offset)
            for trees in (original, replica)
        ]
        candidate_dfs = [
            attach(df, mismatched_nodes, ["file", "parent"], how="left_semi")
            for df in child_dfs
        ]
    return _classify_differences(materialize(_differing(*candidate_dfs)))


def _file_bucket() -> Column:
    return F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS))


def _range_start(width: int) -> Column:
    return F.col("offset") - F.pmod("offset", F.lit(width))


def _differing(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``file, offset, expected, found`` where the digests differ or one side is missing."""
    sides = [
        df.select("file", "offset", F.struct("*").alias(name))
        for name, df in (("expected", expected), ("found", found))
    ]
    digests_match = F.col("expected.sha256").eqNullSafe(F.col("found.sha256"))
    return sides[0].join(sides[1], ["file", "offset"], "full").filter(~digests_match)


def _classify_differences(mismatches: DataFrame) -> DataFrame:
    flagged = mismatches
    for side, other_side in (("expected", "found"), ("found", "expected")):
        other_digests = mismatches.select(
            "file", f"{other_side}.sha256", F.lit(True).alias(f"{side}_moved")
        )
        keyed = flagged.withColumn("sha256", F.col(f"{side}.sha256"))
        flagged = keyed.join(other_digests.distinct(), ["file", "sha256"], "left")

    only_in_replica = F.col("found").isNotNull() & F.isnull("found_moved")
    only_in_original = F.col("expected").isNotNull() & F.isnull("expected_moved")
    original_problem = (
        F.when(F.col("expected_moved"), "moved")
        .when(only_in_original & ~only_in_replica, "missing")
        .when(only_in_original & F.col("found.readable"), "changed")
        .when(only_in_original, "unreadable")
    )
    replica_problem = F.when(only_in_replica & ~only_in_original, "extra")
    findings = F.array(
        F.struct(F.col("expected").alias("record"), original_problem.alias("problem")),
        F.struct(F.col("found").alias("record"), replica_problem.alias("problem")),
    )
    return (
        flagged.select("file", "offset", F.inline(findings))
        .filter(F.col("problem").isNotNull())
        .select(
            "file",
            "offset",
            "record.length",
            "record.record_id",
            "record.url",
            "problem",
        )
        .distinct()
    )
