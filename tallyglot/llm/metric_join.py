"""Exact similarity join in the Jaccard distance metric space (based on Jacox and Samet, 2008).

Pivots partition a region into Voronoi cells. Each set is assigned to the cell of its nearest pivot
and replicated to every later cell whose triangle-inequality window contains it. The cells become
regions and are split recursively: by Spark while they exceed a task's capacity, then locally within
the task.

A replica has that level's bit set in the ``apart`` bitmask, and two sets that share a bit are not
compared. Each pair is therefore handled by exactly one region, so links can be counted locally
without emitting any pairs.

Pivots cannot split sets that are all roughly equidistant. In such a region, the sets within half
the distance threshold of one pivot form a *core*, whose members are all linked without comparison.
The remaining sets are compared with the whole region in block pairs of bounded size.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import ceil_div, sum_where
from tallyglot.llm import region_join
from tallyglot.llm.region_join import (
    MAX_LEVELS,
    PIVOTS,
    ROUNDING,
    USEFUL_SPLIT,
    join_region,
)
from tallyglot.operators.joins import attach
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import get_parallelism

# Maximum shingles per task. Each set is weighted as at least the square root of this value, which
# also bounds the number of sets, and therefore pairs, per task.
REGION_CAPACITY = 1 << 20

_MEMBER_COLUMNS = ["region", "level", "node", "copies", "weight", "apart", "shingles"]


def join_regions(
    sets: DataFrame, percent: int, capacity: int = REGION_CAPACITY
) -> DataFrame:
    """Link ``region, node, copies, shingles`` rows with a Jaccard similarity of ``percent`` or more.

    Returns ``node, root, n_links`` rows. A node's ``n_links`` values sum to the total ``copies`` of
    its neighbors, and the node-to-root edges have the same connected components as the links.
    """
    weight = F.greatest(F.size("shingles"), F.lit(int(capacity**0.5)))
    members = sets.withColumns(
        {
            "weight": F.least(weight, F.lit(capacity // 2)),
            "apart": F.lit(0).cast("long"),
        }
    )
    leaf_regions, core_links = [], []
    for level in range(MAX_LEVELS):
        members = materialize(
            members.withColumn("level", F.lit(level)).select(*_MEMBER_COLUMNS)
        )
        region_loads = members.groupBy("region").agg(F.sum("weight").alias("load"))
        overloaded = materialize(region_loads.filter(F.col("load") > capacity))
        leaf_regions.append(_join_on_region(members, overloaded, "left_anti"))
        if overloaded.isEmpty():
            break

        with_distances = materialize(
            _with_pivot_distances(_join_on_region(members, overloaded))
        )
        cells = _cells(with_distances, percent)
        plans = materialize(_plan_splits(cells, percent, level + 1 < MAX_LEVELS))
        unsplit = _join_on_region(with_distances, plans.filter(~F.col("split")))
        unsplit = unsplit.withColumn(
            "in_core", _is_in_core(F.col("core.cell"), percent)
        )
        leaf_regions.append(_build_block_pairs(unsplit, capacity // 2))
        core_links.append(_core_links(unsplit))
        if plans.filter("split").isEmpty():
            break
        replica_bit = F.when(
            F.col("cell") != F.col("home"), F.lit(1 << level)
        ).otherwise(0)
        members = _join_on_region(
            cells.filter("present"), plans.filter("split"), "left_semi"
        ).withColumns(
            {
                "region": F.xxhash64("region", "cell"),
                "apart": F.col("apart").bitwiseOR(replica_bit),
            }
        )

    def join_group(region: pa.Table) -> pa.Table:
        return join_region(region, percent)

    regions = reduce(
        DataFrame.union, (df.select(*_MEMBER_COLUMNS) for df in leaf_regions)
    )
    grouped = regions.repartition(get_parallelism(sets.sparkSession), "region").groupBy(
        "region"
    )
    region_links = grouped.applyInArrow(
        join_group, "node long, root long, n_links long"
    )
    return reduce(DataFrame.union, core_links, region_links)


def _join_on_region(
    members: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    return attach(members, lookup, ["region"], spread_by=["node"], how=how)


def _with_pivot_distances(members: DataFrame) -> DataFrame:
    """Sample each region's pivots by hash, and add each member's ``distances`` to them.

    An extra consensus pivot holds the shingles found in a majority of the sampled pivots. For
    edited copies of a text, this recovers the original, which is only half as far from each copy
    as the copies are from each other.
    """

    def majority_shingles(pooled: Column) -> Column:
        half = (F.size("pivots") / 2).cast("int")
        return F.array_distinct(
            F.filter(pooled, lambda s, i: F.get(pooled, i + half) == s)
        )

    sample_hash = F.xxhash64("region", "node")
    consensus = F.transform(
        F.array(F.sort_array(F.flatten("pivots"))), majority_shingles
    )
    pivots = (
        members.groupBy("region", F.pmod(sample_hash, F.lit(PIVOTS)))
        .agg(F.min_by("shingles", sample_hash).alias("pivot"))
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("pivot")).alias("pivots"))
        .withColumn("pivots", F.concat("pivots", consensus))
    )

    def distance_to(pivot: Column) -> Column:
        return 2 - (F.size("shingles") + F.size(pivot)) / F.size(
            F.array_union("shingles", pivot)
        )

    distances = F.array_append(
        F.transform("pivots", distance_to), region_join.OUTER_PIVOT_DISTANCE
    )
    return (
        _join_on_region(members, pivots)
        .withColumn("distances", distances)
        .drop("pivots")
    )


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Return one row per member and ``cell``.

    ``present`` is true for the member's ``home`` cell and for later cells whose window contains it.
    """
    min_distance = F.array_min("distances")
    in_window = F.col("distance") - min_distance <= region_join.window_width(percent)
    return (
        members.withColumn("home", F.array_position("distances", min_distance) - 1)
        .select("*", F.posexplode("distances").alias("cell", "distance"))
        .withColumn("present", in_window & (F.col("cell") >= F.col("home")))
    )


def _is_in_core(cell: Column, percent: int) -> Column:
    radius = (1 - percent / 100) / 2 - ROUNDING
    return (F.col("apart") == 0) & (F.get("distances", cell) <= radius)


def _plan_splits(cells: DataFrame, percent: int, can_split: bool) -> DataFrame:
    """Decide whether to ``split`` each region into cells, and find its highest-load ``core``."""
    in_core = _is_in_core(F.col("cell"), percent)
    core = F.struct(
        sum_where(in_core, "weight").alias("load"),
        "cell",
        sum_where(in_core, "copies").alias("copies"),
        F.min(F.when(in_core, F.col("node"))).alias("root"),
    )
    load_fraction = sum_where(F.col("present"), "weight") / F.max("load")
    is_useful_split = F.sum(F.col("share") ** 2) <= USEFUL_SPLIT
    return (
        cells.groupBy("region", "cell")
        .agg(load_fraction.alias("share"), core.alias("core"))
        .groupBy("region")
        .agg(
            (is_useful_split & F.lit(can_split)).alias("split"),
            F.max("core").alias("core"),
        )
    )


def _core_links(members: DataFrame) -> DataFrame:
    other_copies = F.col("core.copies") - F.col("copies")
    return members.filter("in_core").select(
        "node", "core.root", other_copies.alias("n_links")
    )


def _build_block_pairs(members: DataFrame, block_load: int) -> DataFrame:
    """Hash members into blocks and create one region per block pair, skipping core-core pairs."""
    n_core_blocks = ceil_div(F.col("core.load"), block_load)
    n_outer_blocks = ceil_div(F.col("load") - F.col("core.load"), block_load)
    node_hash = F.xxhash64("node")
    in_core = F.col("in_core")
    core_block = F.when(in_core, n_outer_blocks + F.pmod(node_hash, n_core_blocks))
    n_partners = F.when(in_core, n_outer_blocks).otherwise(
        n_outer_blocks + n_core_blocks
    )
    block, partner = F.col("block"), F.col("partner")
    block_pair_id = F.xxhash64(
        "region", F.least(block, partner), F.greatest(block, partner)
    )
    side_bit = F.when(block < partner, 1 << MAX_LEVELS).when(
        block > partner, 2 << MAX_LEVELS
    )
    return (
        members.filter(n_outer_blocks > 0)
        .withColumn("block", core_block.otherwise(F.pmod(node_hash, n_outer_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("apart", F.col("apart").bitwiseOR(side_bit.otherwise(0)))
        .withColumn("region", block_pair_id)
    )
