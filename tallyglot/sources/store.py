"""Merge-on-read Parquet tables with incremental updates and atomic multi-table commits.

Plain Parquet has no ``MERGE``, so each update is written as a new *layer* folder containing only
the changed rows. On read, newer layers supersede older ones by key. A small manifest, published
last, lists the active layers. If a job fails midway, the previous manifest stays current, so
readers never see a partial update. A store supports one writer at a time.

Compaction is tiered: layers are merged with others of the same tier, and only in the partitions
that an update touched. Each row is therefore rewritten a logarithmic number of times, and a table's
base layer is never rewritten.
"""

import json
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglot.operators.joins import broadcast_if_small
from tallyglot.runtime import filesystem
from tallyglot.runtime.filesystem import OwnedFolder, escape_glob
from tallyglot.runtime.scratch import scratch_scope
from tallyglot.runtime.session import create_local_df

# Number of layers in one tier that triggers compaction into a single layer of the next tier.
LAYERS_PER_MERGE = 8
# Superseded layers are retained for this many updates so that in-flight reads can finish.
RETAINED_VERSIONS = 8
# Number of hash buckets a clustered table is sorted by, which bounds the size of a read's filter.
SHELVES = 1 << 16
_BASE_TIER = 99


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted by ``keys``; a table without keys is append-only.

    ``partition_by`` is a date column to partition on, and ``cluster_by`` lists the columns to
    cluster rows by within files. If the table has keys, both must be among them.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names


class Snapshot:
    """A single version of the tables under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, version: int, layers: dict[str, list[str]]
    ):
        self.spark = spark
        self.path = path
        self.version = version
        self.layers = layers

    def folders(self, name: str) -> list[str]:
        """Return the layer folders of a table or report, oldest first; empty if never written."""
        return [f"{self.path}/{name}/{layer}" for layer in self.layers.get(name, [])]

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``table``, or an empty DataFrame if it has never been written.

        If ``near`` is given, prune the partitions and hash buckets that do not occur in it. The
        result may still contain non-matching rows.
        """
        layers, predicate = self.layers.get(table.name, []), F.lit(True)
        if layers and near is not None and table.partition_by:
            dates = _collect_distinct(near, F.col(table.partition_by).cast("string"))
            layers = [layer for layer in layers if _get_partition_value(layer) in dates]
        if layers and near is not None and table.cluster_by:
            buckets = _collect_distinct(near, _shelf(table).cast("string")) or {"NULL"}
            predicate = F.expr(f"_shelf IN ({', '.join(buckets)})")
        if not layers:
            return create_local_df(self.spark, table.schema, [])
        return (
            self._latest(table, layers, predicate)
            .filter("_live")
            .select(*table.columns)
        )

    def _latest(self, table: Table, layers: list[str], predicate: Column) -> DataFrame:
        """Return the rows and tombstones in ``layers`` that no newer layer supersedes."""

        def scan(layer_names: list[str]) -> DataFrame:
            schema = f"{table.schema}, _live boolean, _replaces boolean, _shelf int, layer string"
            root = f"{self.path}/{table.name}"
            folders = [escape_glob(f"{root}/{name}") for name in layer_names]
            return (
                self.spark.read.schema(schema)
                .option("basePath", root)
                .parquet(*folders)
            )

        rows = scan(layers).filter(predicate).alias("rows")
        if not table.keys or len(layers) == 1:
            return rows
        newer_keys = (
            scan(layers[1:])
            .filter(predicate & F.col("_replaces"))
            .select(*table.keys, "layer")
        )
        join_condition = [
            F.col(f"rows.{key}") == F.col(f"later.{key}") for key in table.keys
        ]
        join_condition.append(F.col("rows.layer") < F.col("later.layer"))
        return rows.join(
            broadcast_if_small(newer_keys).alias("later"), join_condition, "left_anti"
        )


class Update(Snapshot):
    """The uncommitted next version of a store. Reads include its own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.path, base.version + 1, dict(base.layers))
        self.written: list[OwnedFolder] = []

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(table, _add_merge_flags(table, rows, live=True, replaces=False))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.layers[table.name] = []
        self._write(
            table, _add_merge_flags(table, rows, live=True, replaces=False), _BASE_TIER
        )

    def upsert(
        self, table: Table, rows: DataFrame, keep_if: Column | bool = True
    ) -> None:
        """Insert or replace one row per key. A row that fails ``keep_if`` deletes its key."""
        self._write(table, _add_merge_flags(table, rows, live=keep_if, replaces=True))

    def replace_groups(self, table: Table, groups: DataFrame, rows: DataFrame) -> None:
        """Delete all rows whose keys appear in ``groups``, then insert ``rows``."""
        tombstones = groups.select(
            *table.keys, F.lit(False).alias("_live"), F.lit(True).alias("_replaces")
        )
        inserts = _add_merge_flags(table, rows, live=True, replaces=False)
        self._write(table, inserts.unionByName(tombstones, allowMissingColumns=True))

    def replace_folder(self, name: str) -> str:
        """Return a new output path whose files replace those published as ``name`` on commit."""
        folder = self._new_layer(name, _BASE_TIER)
        self.layers[name] = [folder.name]
        return folder.path

    def _new_layer(self, name: str, tier: int) -> OwnedFolder:
        prefix = f"layer={self.version:010d}.{len(self.written):03d}.tier{tier}"
        self.written.append(OwnedFolder(self.spark, f"{self.path}/{name}", prefix))
        return self.written[-1]

    def _write(self, table: Table, flagged_rows: DataFrame, tier: int = 0) -> None:
        folder = self._new_layer(table.name, tier)
        _build_table_writer(table, flagged_rows).parquet(folder.path)
        new_layers = [folder.name]
        if table.partition_by:
            names = filesystem.list_names(self.spark, folder.path)
            new_layers = [f"{folder.name}/{name}" for name in names if "=" in name]
        layers = self.layers[table.name] = [
            *self.layers.get(table.name, []),
            *new_layers,
        ]

        if layers_to_compact := _select_layers_to_compact(layers, tier):
            self.layers[table.name] = sorted(set(layers) - set(layers_to_compact))
            compacted = self._latest(table, layers_to_compact, F.lit(True))
            self._write(
                table, compacted.select(*table.columns, "_live", "_replaces"), tier + 1
            )


class Store(Snapshot):
    """The latest committed tables under ``path``. ``batch_id`` is the last applied micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = {"version": 0, "batch_id": -1, "layers": {}}
        names = filesystem.list_names(spark, f"{path}/_versions")
        if manifest_names := [name for name in names if name.endswith(".json")]:
            manifest_path = f"{path}/_versions/{manifest_names[-1]}"
            manifest = json.loads(filesystem.read_small_file(spark, manifest_path))
        if not all(
            ".tier" in layer for layer in _get_layer_folders(manifest["layers"])
        ):
            raise ValueError(
                f"{path} has an older layout; build the store again in a new folder"
            )
        super().__init__(spark, path, manifest["version"], manifest["layers"])
        self.batch_id: int = manifest["batch_id"]
        self._own_folders: list[OwnedFolder] = []
        self._recent_layers: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    @contextmanager
    def update(self, batch_id: int | None = None) -> Iterator[Update]:
        """Commit all writes in the ``with`` block atomically, unless it raises."""
        update = Update(self)
        with scratch_scope(self.spark):
            yield update
        if update.written:
            self._publish(update, self.batch_id if batch_id is None else batch_id)
            self._delete_own_superseded_layers(update)

    def unused_folders(self) -> list[str]:
        """Return the layer folders that the latest committed version does not reference.

        A ``Store`` only deletes layers that it wrote itself. The returned folders are left over
        from earlier runs or retained for in-flight reads, and are safe to delete while no job is
        using the store.
        """
        in_use = _get_layer_folders(self.layers)
        return [
            f"{self.path}/{name}/{layer}"
            for name in self.layers
            for layer in filesystem.list_names(self.spark, f"{self.path}/{name}")
            if layer.startswith("layer=") and layer not in in_use
        ]

    def _publish(self, update: Update, batch_id: int) -> None:
        manifest = {
            "version": update.version,
            "batch_id": batch_id,
            "layers": update.layers,
        }
        manifest_path = f"{self.path}/_versions/{update.version:010d}.json"
        filesystem.publish_small_file(
            self.spark, manifest_path, json.dumps(manifest, indent=2)
        )
        self.version, self.batch_id, self.layers = (
            update.version,
            batch_id,
            update.layers,
        )

    def _delete_own_superseded_layers(self, update: Update) -> None:
        self._recent_layers.append(_get_layer_folders(self.layers))
        in_use = set().union(*self._recent_layers)
        owned_folders = self._own_folders + update.written
        self._own_folders = [
            folder for folder in owned_folders if folder.name in in_use
        ]
        for folder in owned_folders:
            if folder.name not in in_use:
                folder.delete()


def _get_layer_folders(layers: dict[str, list[str]]) -> set[str]:
    return {layer.partition("/")[0] for names in layers.values() for layer in names}


def _get_partition_value(layer: str) -> str:
    return layer.partition("/")[2].partition("=")[2]


def _select_layers_to_compact(layers: list[str], tier: int) -> list[str]:
    """Return the ``tier`` layers of partitions due for compaction. These are always the newest."""
    by_partition = defaultdict(list)
    for layer in layers:
        if f".tier{tier}-" in layer:
            by_partition[_get_partition_value(layer)].append(layer)
    eligible_groups = (
        group for group in by_partition.values() if len(group) >= LAYERS_PER_MERGE
    )
    return sorted(layer for group in eligible_groups for layer in group)


def _shelf(table: Table) -> Column:
    schema = StructType.fromDDL(table.schema)
    cluster_hash = F.xxhash64(
        *(F.col(name).cast(schema[name].dataType) for name in table.cluster_by)
    )
    return F.pmod(cluster_hash, F.lit(SHELVES)).cast("int")


def _collect_distinct(rows: DataFrame, value: Column) -> set[str]:
    return {row[0] for row in rows.select(value).distinct().collect()}


def _build_table_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    if table.cluster_by:
        sort_cols = ["_shelf", *table.columns]
        rows = rows.withColumn("_shelf", _shelf(table))
        rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    elif table.partition_by:
        rows = rows.hint("rebalance", table.partition_by)
    return rows.write.partitionBy(table.partition_by or [])


def _add_merge_flags(
    table: Table, rows: DataFrame, live: Column | bool, replaces: bool
) -> DataFrame:
    flags = [F.lit(live).alias("_live"), F.lit(replaces).alias("_replaces")]
    return rows.select(*table.columns, *flags)
