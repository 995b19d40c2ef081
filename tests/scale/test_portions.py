"""Test that the amount of text per task is independent of the input splits."""

from pyspark.sql import functions as F

from tallyglot.operators import library


def test_large_single_book_split_is_repartitioned_by_size(spark, monkeypatch):
    monkeypatch.setattr(library, "TEXT_BYTES_PER_PORTION", 100_000)
    ids_df = spark.range(400_000, numPartitions=1)
    lines_df = ids_df.selectExpr(
        "1L AS book_id", "id AS line_no", "'some words' AS text"
    )
    by_partition = library.repartition_lines(lines_df).groupBy(F.spark_partition_id())
    partition_sizes = [
        row[1] for row in by_partition.agg(F.sum(F.length("text"))).collect()
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 250_000
