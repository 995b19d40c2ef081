"""Read input tables and write output tables in Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyglot.operators.joins import estimate_size_bytes
from tallyglot.runtime.filesystem import escape_glob
from tallyglot.sources.outputs import safe_overwrite_writer, restore_empty_keys

SCHEMAS = {
    "languages": "lang string",
    "stop_words": "lang string, entry string",
    "stop_edits": "edit_id bigint, lang string, entry string, removed boolean, edited_at timestamp",
    "corpus_files": "file_path string, modified_at timestamp, raw_bytes binary",
    "books": "book_id bigint, lang string, title string, author string, added_at timestamp",
    "book_lines": "book_id bigint, line_no bigint, text string",
    "book_changes": (
        "change_id bigint, book_id bigint, changed_at timestamp, removed boolean, "
        "lang string, text string"
    ),
    "line_feed": (
        "line_id bigint, upload_id bigint, lang string, text string, "
        "written_at timestamp, received_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string",
}

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def repartition_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a table too small for one split per core. Tiny and large tables are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_REPARTITION_BYTES < estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_cores, *keys)
    return df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back.

    The ``partition_by`` columns must not contain nulls.
    """
    safe_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return read_output_table(df.sparkSession, path, df.schema, partition_by).select(
        *df.columns
    )


def read_output_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table written by ``write_table``, even if it is empty."""
    return restore_empty_keys(
        spark.read.schema(schema).parquet(escape_glob(path)), partition_by
    )
