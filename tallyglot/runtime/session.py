"""Helpers for creating and configuring Spark sessions and building small local DataFrames."""

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("tallyglot")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master).config(map=_get_local_mode_settings(master))
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding values already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with ``settings`` applied, for work that outlives the current call."""
    with _settings_lock:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a session that deletes its shuffle files after each action.

    By default, shuffle files stay on executor disks until garbage collection runs on the driver.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, _SHUFFLE_CLEANUP_SETTINGS).table(
            f"{database}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads to improve core utilization."""

    def run_step(step: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_step), step
            )
            for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost is not reflected in its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_batched_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing tasks. By default Spark starts one task per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        )
    }


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _get_local_mode_settings(master: str) -> dict[str, str]:
    """Return defaults tuned for a ``local`` master, since Spark's own defaults target clusters."""
    local_match = re.fullmatch(r"local(?:\[(?:(\d+)|\*).*\])?", master)
    if not local_match:
        return {}
    # Hadoop spawns a process for every local file it creates; vfork reduces that overhead.
    vfork_option = (
        " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
    )
    return {
        "spark.sql.shuffle.partitions": local_match[1] or str(os.cpu_count()),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC{vfork_option}",
    }
