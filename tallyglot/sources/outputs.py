"""Helpers shared by all writers of output folders."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tallyglot.runtime.filesystem import list_names

LONG_NAMES_FOLDER = "_long_names"
_SPARK_OUTPUT_PATTERN = re.compile(
    rf"part-|\w+=|_SUCCESS|_temporary|_started_|_committed_|\.spark-|{LONG_NAMES_FOLDER}"
)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous output at ``path``, including partial output.

    Raises ``FileExistsError`` if the folder contains anything other than Spark output, so that a
    mistyped path cannot delete unrelated files.
    """
    for name in list_names(df.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.match(name) and not name.endswith(".crc"):
            raise FileExistsError(
                f"will not replace {path}: {name!r} is not an earlier result"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def restore_empty_keys(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Restore empty strings in partition columns, which Spark reads back as nulls."""
    return df.fillna("", list(partition_columns)) if partition_columns else df
