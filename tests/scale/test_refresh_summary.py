"""Test that the refresh summary is read on executors."""

from tallyglot.jobs.refresh_reports import refresh_book_reports, read_refresh_summary
from tests.support.frames import collect_sorted_rows, write_files


def test_summary_does_not_list_refreshed_reports_on_driver(spark, tmp_path):
    write_files(tmp_path, {"in/en/a.txt": "b a b"})
    refresh_book_reports(spark, f"{tmp_path}/in", f"{tmp_path}/out", ["en"])
    summary_df = read_refresh_summary(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(summary_df) == [("en/a.txt", "added", 2, "b : 2")]
    assert not any("file_name=" in path for path in summary_df.inputFiles())
