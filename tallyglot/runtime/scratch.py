"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

They are written as Parquet tables: such a table survives the loss of any executor, cuts the
lineage, and has a known size on which Spark can base its choice of join.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyglot.runtime.filesystem import OwnedFolder, to_arrow_uri, escape_glob
from tallyglot.runtime.session import with_shuffle_cleanup

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope_folder: ContextVar[OwnedFolder | None] = ContextVar("scope_folder", default=None)
_materialized: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyglot-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = OwnedFolder(spark, root, "tallyglot")
        folder.delete_on_exit()
        _application_folders[key] = folder
    return _application_folders[key]


def _new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    parent = _scope_folder.get() or _get_application_folder(spark)
    return OwnedFolder(spark, parent.path, prefix)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    return _new_scratch_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long runs."""
    folder = OwnedFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.delete()


def materialize(df: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table once and return a DataFrame that reads from that table.

    With ``free_shuffles``, upstream shuffle files are deleted once the write completes.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    folder = _new_scratch_folder(spark, "table")
    (with_shuffle_cleanup(df) if free_shuffles else df).write.parquet(folder.path)
    table = spark.read.schema(df.schema).parquet(escape_glob(folder.path))
    _materialized[table] = folder
    return table


def get_materialized_uri(table: DataFrame) -> str:
    """Return the Arrow URI of the Parquet files backing a table returned by ``materialize``."""
    return to_arrow_uri(table.sparkSession, _materialized[table].path)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _materialized.pop(table).delete()
