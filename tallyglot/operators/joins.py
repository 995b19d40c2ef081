"""Join helpers with size-checked broadcasting and salting for skewed keys."""

from collections.abc import Sequence
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import get_parallelism

# Any key outside the top 1000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def reverse_sort_keys(keys: Sequence[str]) -> list[str]:
    """Reverse keys such as ``lang, word`` for an operation that sorts by them.

    Spark compares rows by a prefix of the first key and falls back to a full comparison only on a
    tie, so a low-cardinality leading key makes sorting slow.
    """
    return list(reversed(keys))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is close for materialized data but inflated for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the threshold; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` have a match in ``right``."""
    matched = left.join(
        broadcast_if_small(right.select(*keys)), reverse_sort_keys(keys), "left_semi"
    )
    return matched.select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` have no match in ``right``."""
    unmatched = left.join(
        broadcast_if_small(right.select(*keys)), reverse_sort_keys(keys), "left_anti"
    )
    return unmatched.select(*left.columns)


def attach(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join a large fact table to a ``lookup`` table that has one row per key.

    If the lookup is estimated to be too large to broadcast, it is materialized to get an accurate
    size. If it is still too large, both sides are shuffled, and adaptive query execution splits
    skewed partitions.

    Pass ``spread_by`` when ``facts`` may be skewed on the join key, such as a language, author or
    book. It names columns that vary within a key and are used to derive the salt. A scan of the
    key columns detects hot keys, whose rows are then salted across all tasks, so that neither this
    join nor a later aggregation sends a hot key to a single task. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = reverse_sort_keys(keys)
    if fits_broadcast(lookup) or fits_broadcast(lookup := materialize(lookup)):
        return facts.join(F.broadcast(lookup), keys, how)

    salt_count = _get_salt_count_expr(facts, keys) if spread_by else None
    if salt_count is None:
        return facts.join(lookup, keys, how)
    return _salted_join(
        _add_salt(facts, spread_by, salt_count), lookup, keys, salt_count, how
    )


class RepeatedJoin:
    """A variant of ``attach`` for joining the same materialized ``facts`` to successive lookups.

    The first time a lookup is too large to broadcast, the facts are salted, repartitioned, sorted
    and persisted to disk, so subsequent joins shuffle only the lookup. Lost cache partitions are
    recomputed. Use it as a context manager to unpersist the cache on exit.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str], spread_by: Sequence[str]):
        self._facts = facts
        self._keys = reverse_sort_keys(keys)
        self._spread_by = spread_by
        self._arranged = self._salts = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()

    def attach(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to ``lookup``, which must have one row per key."""
        if fits_broadcast(lookup) or fits_broadcast(lookup := materialize(lookup)):
            return self._facts.join(F.broadcast(lookup), self._keys, how)
        if self._arranged is None:
            salt_count = _get_salt_count_expr(self._facts, self._keys)
            partition_cols = [*self._keys, "_salt"]
            self._salts = F.lit(1).cast("long") if salt_count is None else salt_count
            self._arranged = (
                _add_salt(self._facts, self._spread_by, self._salts)
                .repartition(get_parallelism(lookup.sparkSession), *partition_cols)
                .sortWithinPartitions(*partition_cols)
                .persist(StorageLevel.DISK_ONLY)
            )
            # Spark uses a cache's partitioning and sort order only after the cache is populated.
            self._arranged.count()
        return _salted_join(self._arranged, lookup, self._keys, self._salts, how)


def symmetrize_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit each row as is and with ``first_col`` and ``second_col`` swapped, in a single scan."""
    forward = F.struct(first_col, second_col)
    backward = F.struct(
        F.col(second_col).alias(first_col), F.col(first_col).alias(second_col)
    )
    other_cols = [
        column for column in pairs.columns if column not in (first_col, second_col)
    ]
    return pairs.select(*other_cols, F.inline(F.array(forward, backward)))


def _get_salt_count_expr(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or ``None`` if no key is hot."""
    num_tasks = get_parallelism(facts.sparkSession)
    dtypes = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    hot_hashes = _find_heavy_hitters(facts, key_hash, 1 / (2 * num_tasks))
    return (
        F.when(key_hash.isin(hot_hashes), num_tasks).otherwise(1).cast("long")
        if hot_hashes
        else None
    )


def _add_salt(
    facts: DataFrame, spread_by: Sequence[str], salt_count: Column
) -> DataFrame:
    return facts.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), salt_count))


def _salted_join(
    salted_facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_count: Column,
    how: str,
) -> DataFrame:
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_heavy_hitters(df: DataFrame, value: Column, min_fraction: float) -> list[int]:
    """Find values in more than ``min_fraction`` of the rows, using a fixed-size top-k sketch."""
    sketch = F.expr(f"approx_top_k(value, {MAX_HOT_KEYS})")
    total, top_items = df.select(value.alias("value")).agg(F.count("*"), sketch).first()
    return [item for item, count in top_items if count > min_fraction * total]
