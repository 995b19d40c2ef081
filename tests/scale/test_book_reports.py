"""Test that line numbers in per-book frequency reports are assigned on read."""

from tallyglot.plans.reports import book_frequency_reports
from tests.support.frames import collect_sorted_rows


def test_lines_are_numbered_without_materialization(
    spark, awkward_dir, tmp_path, written_plans
):
    def run_reports():
        rows = collect_sorted_rows(
            book_frequency_reports(spark, awkward_dir, str(tmp_path))
        )
        return rows, {path: path.read_bytes() for path in tmp_path.rglob("part-*")}

    rows, files = run_reports()
    assert rows and len(rows) == sum(content.count(b"\n") for content in files.values())
    assert run_reports() == (rows, files)
    assert not any("FileScan text" in plan for plan in written_plans)
