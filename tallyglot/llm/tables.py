"""Input tables for the training-data queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.runtime.filesystem import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. It may have more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
