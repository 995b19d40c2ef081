"""Queries that format, write and merge the library's text reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.functions.calendar import utc_year
from tallyglot.functions.report_lines import format_frequency_line, format_ranked_line
from tallyglot.jobs import batch_reports
from tallyglot.operators.counting import count_words
from tallyglot.operators.library import BOOK
from tallyglot.operators.ranking import rank_words, top_content_words
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.sources import reports


def format_frequency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each language's word counts as ``word : count`` lines."""
    return (
        Dataset(spark, data_dir)
        .totals()
        .select("lang", format_frequency_line().alias("line"))
    )


FORMAT_FREQUENCY_LINES_SQL = (
    f"{sql.LIBRARY_CTES} SELECT lang, {sql.FREQUENCY_LINE_EXPR} AS line FROM totals"
)


def format_ranked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each language's ranked vocabulary as ``#pos: word (count)`` lines."""
    ranked = rank_words(Dataset(spark, data_dir).totals(), ["lang"])
    return ranked.select("lang", format_ranked_line().alias("line"))


FORMAT_RANKED_LINES_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, {sql.RANKED_LINE_EXPR} AS line FROM {sql.ranked("totals", "lang")}
"""


def write_frequency_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sorted frequency report per language and return its numbered lines."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/language_frequency"
    reports.write_frequency_report(data.totals(), path, ["lang"])
    return reports.read_numbered_report(spark, path, "lang string")


WRITE_FREQUENCY_REPORT_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, pos, {sql.FREQUENCY_LINE_EXPR} AS line FROM {sql.ranked("totals", "lang")}
"""


def write_ranked_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each language's top 10 words to a single file and return the numbered lines."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/language_top"
    ranked = top_content_words(data.totals(), data.stop_words())
    reports.write_ranked_report(ranked, path, ["lang"], single_file=True)
    return reports.read_ranked_report(spark, path, "lang string")


WRITE_RANKED_REPORT_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, pos, {sql.RANKED_LINE_EXPR} AS line FROM {sql.ranked("content", "lang")} WHERE pos < 10
"""


def book_frequency_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sorted frequency file per book and return the numbered lines of all files."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/book_frequency"
    reports.write_frequency_report(data.book_counts(), path, BOOK, single_file=True)
    partition_schema = "lang string, book_id bigint"
    lines = reports.read_numbered_report(
        spark, path, partition_schema, single_file=True
    )
    return lines.select("book_id", "pos", "lang", "line")


BOOK_FREQUENCY_REPORTS_SQL = f"""{sql.LIBRARY_CTES}
SELECT book_id, pos, lang, {sql.FREQUENCY_LINE_EXPR} AS line FROM {sql.ranked("book_counts", "book_id")}
"""


def corpus_frequency_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a frequency report for the whole library, as sorted part files or a single file."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/corpus_frequency"
    reports.write_frequency_report(
        count_words(data.all_lines()), path, single_file=single_file
    )
    return reports.read_numbered_report(spark, path)


CORPUS_FREQUENCY_REPORT_SQL = f"""{sql.LIBRARY_CTES},
overall AS (SELECT word, count(*) AS n FROM all_tokens GROUP BY word)
SELECT pos, {sql.FREQUENCY_LINE_EXPR} AS line FROM {sql.ranked("overall")}
"""


def merge_batch_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports for each yearly batch of books, then merge them into per-language totals."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/batch_frequency"
    texts = data.lines("added_at").withColumn("batch", utc_year("added_at"))
    batch_reports.write_batch_reports(texts, path)
    return batch_reports.merge_batch_reports(spark, path)


MERGE_BATCH_COUNTS_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, word, count(*) AS n,
    count(DISTINCT year(make_timestamp(epoch_us(added_at)))) AS batches
FROM tokens GROUP BY ALL
"""
