"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables.
Its output is written to the shared scratch directory and read back as the next stage's ``docs``.

The stages default to small Arrow batches unless the session already configures a batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.llm.decontamination import remove_contamination
from tallyglot.llm.near_duplicates import remove_near_duplicates
from tallyglot.llm.packing import pack_documents
from tallyglot.llm.tables import read_table
from tallyglot.llm.toxicity import fit_toxicity, is_held_out, remove_toxic
from tallyglot.llm.words import SMALL_BATCH_CONF
from tallyglot.runtime.filesystem import escape_glob
from tallyglot.runtime.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    _set_small_batch_defaults(spark)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return remove_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Repeated rows are reduced to one. All null and empty texts are kept.
    """
    return remove_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that mostly consist of them.

    ``n_chars`` is updated to match. Null and empty texts are unchanged.
    """
    _set_small_batch_defaults(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return remove_contamination(docs, benchmark, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids.

    A null or empty text is encoded as a single separator token.
    """
    _set_small_batch_defaults(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


def _set_small_batch_defaults(spark: SparkSession) -> None:
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Extra columns pass through all but the last stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs
