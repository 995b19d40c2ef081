"""Write per-batch frequency reports and merge them without rereading the source texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.report_lines import parse_frequency_line
from tallyglot.operators.counting import count_words
from tallyglot.sources.reports import read_report, write_frequency_report


def write_batch_reports(
    texts: DataFrame, path: str, *, keep_others: bool = False
) -> None:
    """Write a frequency report per ``batch`` and ``lang`` of ``texts``.

    With ``keep_others``, existing reports of other batches at ``path`` are preserved.
    """
    keys = ["batch", "lang"]
    write_frequency_report(
        count_words(texts, keys), path, keys, keep_others=keep_others
    )


def merge_batch_reports(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate the reports into language totals, with the number of ``batches`` per word.

    A line that is not ``word : count`` fails the job, since skipping it would corrupt a total.
    """
    lines = read_report(spark, path, "batch string, lang string")
    counts = lines.select("lang", *parse_frequency_line(F.col("line")))
    return counts.groupBy("lang", "word").agg(
        F.sum("n").alias("n"), F.count("*").alias("batches")
    )
