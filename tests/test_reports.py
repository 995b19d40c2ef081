"""Test that text reports and file trees round-trip without loss."""

from datetime import UTC, datetime

import pytest

from tallyglot.jobs.batch_reports import merge_batch_reports, write_batch_reports
from tallyglot.runtime.session import create_local_df
from tallyglot.sources.file_trees import list_language_folders, unpack_files
from tallyglot.sources.reports import read_numbered_report, write_frequency_report
from tests.support import plain
from tests.support.frames import (
    TOTALS_SCHEMA,
    read_report_lines,
    collect_sorted_rows,
    write_files,
)

WORD_COUNTS = {f"word{i}": i % 17 + 1 for i in range(3000)}
EXPECTED_LINES = [f"{word} : {n}" for word, n in plain.sort_by_frequency(WORD_COUNTS)]
LANGUAGES = ["", "007", "a/b=c%20", "en"]


@pytest.mark.parametrize("single_file", [False, True])
def test_reports_preserve_order_across_part_files_and_splits(
    shuffling_spark, tmp_path, single_file
):
    rows = [(lang, word, n) for lang in LANGUAGES for word, n in WORD_COUNTS.items()]
    counts_df = create_local_df(shuffling_spark, TOTALS_SCHEMA, rows)
    write_frequency_report(counts_df, str(tmp_path), ["lang"], single_file=single_file)
    assert (len(list(tmp_path.rglob("part-*"))) == len(LANGUAGES)) == single_file
    assert all(
        read_report_lines(partition_dir) == EXPECTED_LINES
        for partition_dir in tmp_path.glob("lang=*")
    )

    small_split_spark = shuffling_spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    numbered_df = read_numbered_report(small_split_spark, str(tmp_path), "lang string")
    assert collect_sorted_rows(numbered_df) == [
        (lang, *line) for lang in LANGUAGES for line in enumerate(EXPECTED_LINES)
    ]


def test_merge_combines_separately_written_batches(spark, tmp_path):
    schema = "batch int, lang string, text string"
    path = str(tmp_path)
    write_batch_reports(create_local_df(spark, schema, [(2022, "en", "a a b")]), path)
    write_batch_reports(
        create_local_df(spark, schema, [(2023, "en", "a a")]), path, keep_others=True
    )
    assert collect_sorted_rows(merge_batch_reports(spark, path)) == [
        ("en", "a", 4, 2),
        ("en", "b", 1, 1),
    ]


def test_merge_fails_on_malformed_report(spark, tmp_path):
    # Synthetic report with a deliberately truncated last line.
    write_files(tmp_path, {"batch=2022/lang=en/part-00000.txt": "a : 2\nb :"})
    with pytest.raises(Exception, match="report line is not"):
        merge_batch_reports(spark, str(tmp_path)).count()


def test_unpack_preserves_bytes_and_mtimes_and_prevents_path_traversal(spark, tmp_path):
    modified_at = datetime(2023, 5, 6, 7, 8, 9, 123456, tzinfo=UTC)
    contents = {
        "en/a.gz": b"\xff\x00",
        "en/empty": b"",
        "en/null": None,
        "../escape": b"x",
    }
    rows = [(path, modified_at, content) for path, content in contents.items()]
    files_df = create_local_df(
        spark, "file_path string, modified_at timestamp, raw_bytes binary", rows
    )
    unpack_files(files_df, f"{tmp_path}/tree")

    written_files = {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written_files == {"a.gz": b"\xff\x00", "empty": b""}
    listing_df = list_language_folders(spark, f"{tmp_path}/tree", ["en", "absent"])
    assert collect_sorted_rows(listing_df) == [
        ("en", "a.gz", 2, modified_at),
        ("en", "empty", 0, modified_at),
    ]
