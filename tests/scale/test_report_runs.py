"""Test that per-book reports are written and read back on executors."""

from tallyglot.jobs.folder_reports import Corpus
from tallyglot.jobs.resumable_reports import ReportRun
from tallyglot.runtime.session import create_local_df
from tallyglot.sources.reports import read_numbered_report, write_frequency_report
from tests.support.frames import TOTALS_SCHEMA, collect_sorted_rows, write_files


def test_summary_does_not_list_book_reports_on_driver(spark, tmp_path):
    write_files(tmp_path, {"in/en/a.txt": "b a b", "stop/en.txt": ""})
    run = ReportRun(
        spark, Corpus(f"{tmp_path}/in", f"{tmp_path}/stop", ["en"]), f"{tmp_path}/out"
    )
    run.write(["book"])
    assert collect_sorted_rows(run.summary()) == [("book", "en/a.txt", 2, 3, "b")]
    assert not any("file_name=" in path for path in run.summary().inputFiles())


def test_single_file_partition_directory_names_match_spark(spark, tmp_path):
    partition_values = ["", "007", "a/b=c%20", "x+y z", "я'[{^}]:?\\*#\"\t"]
    counts_df = create_local_df(
        spark, TOTALS_SCHEMA, [(value, "a", 1) for value in partition_values]
    )
    write_frequency_report(counts_df, f"{tmp_path}/one", ["lang"], single_file=True)
    write_frequency_report(counts_df, f"{tmp_path}/parts", ["lang"])
    single_file_names, spark_names = (
        {path.name for path in (tmp_path / name).iterdir()} for name in ("one", "parts")
    )
    assert single_file_names == spark_names
    lines_df = read_numbered_report(
        spark, f"{tmp_path}/one", "lang string", single_file=True
    )
    assert collect_sorted_rows(lines_df) == [
        (value, 0, "a : 1") for value in partition_values
    ]


def test_long_report_preserves_order_across_batches(spark, tmp_path):
    counts_df = spark.range(90_000).selectExpr(
        "'en' AS lang", "'word' AS word", "90000 - id AS n"
    )
    write_frequency_report(counts_df, str(tmp_path), ["lang"], single_file=True)
    lines_df = read_numbered_report(
        spark, str(tmp_path), "lang string", single_file=True
    )
    assert (
        lines_df.count()
        == lines_df.filter("line = concat('word : ', 90000 - pos)").count()
        == 90_000
    )
