"""Partition book lines, join them to the book catalog and compute corpus totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div, coalesce_zero
from tallyglot.operators.counting import measure, sum_counts
from tallyglot.operators.joins import attach

BOOK = ("lang", "book_id")
TEXT_BYTES_PER_PORTION = 8 << 20
_LINES_PER_RUN = 1024


def estimate_text_partitions(lines: DataFrame) -> int:
    """Estimate how many partitions ``lines`` needs for each one's words to fit in task memory."""
    total_bytes = lines.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, -(-total_bytes // TEXT_BYTES_PER_PORTION))


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition by book and chunk of consecutive lines, regardless of the input file splits.

    The number of partitions comes from ``estimate_text_partitions``.
    """
    chunk_id = floor_div(F.col("line_no"), _LINES_PER_RUN)
    return lines.repartition(estimate_text_partitions(lines), "book_id", chunk_id)


def join_book_catalog(
    book_lines: DataFrame, books: DataFrame, *columns: str
) -> DataFrame:
    """Inner join lines to the book catalog, adding ``lang`` and the given catalog ``columns``."""
    catalog = books.select("book_id", "lang", *columns)
    return attach(book_lines, catalog, ["book_id"], spread_by=["line_no"])


def find_orphan_lines(book_lines: DataFrame, books: DataFrame) -> DataFrame:
    """Return the lines whose book is not in the catalog."""
    book_ids = books.select("book_id")
    return attach(
        book_lines, book_ids, ["book_id"], spread_by=["line_no"], how="left_anti"
    )


def compute_corpus_totals(lines: DataFrame, book_counts: DataFrame) -> DataFrame:
    """Count lines, tokens and distinct words at the ``book``, ``language`` and ``corpus`` grains.

    ``book_counts`` are the materialized word counts of ``lines``, so the text is not read again.
    """
    per_book = (
        lines.groupBy(*BOOK)
        .agg(F.count("*").alias("n_lines"))
        .unionByName(measure(book_counts, BOOK), allowMissingColumns=True)
    )
    # Line and token counts are additive across grains, but distinct word counts are not.
    additive_totals = per_book.rollup(*BOOK).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("tokens").alias("tokens"),
        F.when(F.grouping("book_id") == 0, F.sum("distinct_words")).alias(
            "distinct_words"
        ),
    )
    totals = sum_counts(book_counts, ["lang"])
    per_language = totals.groupBy("lang").agg(F.count("*").alias("distinct_words"))
    overall = totals.agg(F.count_distinct("word").alias("distinct_words"))
    grain = (
        F.when(F.col("book_id").isNotNull(), "book")
        .when(F.col("lang").isNotNull(), "language")
        .otherwise("corpus")
    )
    metrics = ["n_lines", "tokens", "distinct_words"]
    return (
        additive_totals.unionByName(per_language, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .groupBy(*BOOK)
        .agg(*(coalesce_zero(F.sum(metric)).alias(metric) for metric in metrics))
        .select(grain.alias("grain"), *BOOK, *metrics)
    )
