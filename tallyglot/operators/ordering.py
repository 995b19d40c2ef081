"""Top-k, row numbers and running sums for groups too large for a single task.

A plain window would sort a whole language or book in a single task. These operators split each
group into bounded runs, process each run independently, and then offset it by the preceding runs.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div, coalesce_zero
from tallyglot.operators.joins import attach, reverse_sort_keys, fits_broadcast
from tallyglot.runtime.scratch import materialize

BLOCK_ROWS = 8192


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a zero-based ``pos``.

    For a small ``k``, each task keeps only its local top ``k`` rows per group before the shuffle.
    Spark skips that optimization for a large ``k``, so this falls back to ``add_row_numbers``.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return add_row_numbers(rows, keys, order).filter(F.col("pos") < k)
    if not keys:
        rows = rows.orderBy(*order).limit(k)
    row_number = F.row_number().over(
        Window.partitionBy(*reverse_sort_keys(keys)).orderBy(*order)
    )
    top_rows = rows.withColumn("pos", row_number).filter(F.col("pos") <= k)
    return top_rows.withColumn("pos", (F.col("pos") - 1).cast("long"))


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``pos``, a consecutive zero-based row number within each group, sorted by ``order``.

    ``order`` must uniquely identify each row of a group. Range partitioning then produces runs of
    roughly equal size, regardless of skew in the groups or values.
    """
    return add_presorted_row_numbers(
        _range_partition_and_sort(rows, keys, order), keys, F.spark_partition_id()
    )


@contextmanager
def numbered_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> Iterator[DataFrame]:
    """Like ``add_row_numbers``, but the partitions are also ordered while the context is open."""
    tagged_rows = _add_run_and_row_ids(
        _range_partition_and_sort(rows, keys, order), keys, F.spark_partition_id()
    )
    tagged_rows.persist(StorageLevel.DISK_ONLY)
    try:
        offsets = materialize(_compute_run_offsets(tagged_rows, keys))
        numbered_rows = _apply_run_offsets(tagged_rows, offsets)
        if not fits_broadcast(offsets):
            numbered_rows = numbered_rows.repartitionByRange(*keys, "pos")
        yield numbered_rows.sortWithinPartitions(*keys, "pos")
    finally:
        tagged_rows.unpersist()


def add_presorted_row_numbers(
    rows: DataFrame, keys: Sequence[str], run_id: Column
) -> DataFrame:
    """Add ``pos`` to rows that are already sorted, without shuffling them.

    Rows with the same group and ``run_id`` must be contiguous within one partition. The runs of a
    group are numbered in ascending order of ``run_id``.
    """
    tagged_rows = materialize(_add_run_and_row_ids(rows, keys, run_id))
    return _apply_run_offsets(tagged_rows, _compute_run_offsets(tagged_rows, keys))


def _range_partition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: Sequence
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)


def _add_run_and_row_ids(
    rows: DataFrame, keys: Sequence[str], run_id: Column
) -> DataFrame:
    return rows.select(
        "*",
        F.struct(*keys, run_id.alias("place")).alias("_run"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _compute_run_offsets(tagged_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    run_stats = tagged_rows.groupBy("_run").agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*(f"_run.{key}" for key in keys)).orderBy(
        "_run.place"
    )
    offset = F.sum("size").over(group_window) - F.col("size") - F.col("first")
    return run_stats.select("_run", offset.alias("_shift"))


def _apply_run_offsets(tagged_rows: DataFrame, offsets: DataFrame) -> DataFrame:
    with_offsets = attach(tagged_rows, offsets, ["_run"], spread_by=["_row"])
    return with_offsets.select(
        *tagged_rows.columns[:-2], (F.col("_row") + F.col("_shift")).alias("pos")
    )


def add_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sum_exprs: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the named running sums of non-negative values, up to and including each row.

    ``position_col`` is an integer column that is unique within a group and may have gaps; neither
    it nor the keys may be null. No task sorts more than ``block_rows`` rows of one group together.
    """
    block_keys = [*reverse_sort_keys(keys), "_block"]
    # The explicit filter and repartition let both uses of ``partial_sums`` share one shuffle.
    keys_not_null = reduce(
        and_, (F.col(name).isNotNull() for name in (*keys, position_col))
    )
    block_window = Window.partitionBy(*block_keys).orderBy(position_col)
    partial_sums = (
        rows.filter(keys_not_null)
        .withColumn("_block", coalesce_zero(floor_div(F.col(position_col), block_rows)))
        .repartition(*block_keys)
        .withColumns(
            {name: F.sum(value).over(block_window) for name, value in sum_exprs.items()}
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        partial_sums.groupBy(*block_keys)
        .agg(*(F.max(name).alias(name) for name in sum_exprs))
        .select(
            *block_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}")
                for name in sum_exprs
            ),
        )
        .dropna()
    )
    return partial_sums.join(block_offsets, block_keys, "left").select(
        *rows.columns,
        *((F.col(name) + coalesce_zero(f"_{name}")).alias(name) for name in sum_exprs),
    )
