"""Test that folders are watched without holding the full book listing on the driver."""

import time

import pytest

from tallyglot.jobs.stored_counts import TOTALS
from tallyglot.sources.store import Store
from tallyglot.streaming.book_counts import track_folder_counts
from tests.support.frames import collect_sorted_rows, write_files


def test_checkpoint_does_not_store_book_paths(spark, tmp_path):
    write_files(tmp_path, {f"in/en/novel{i}.txt": "cat cat" for i in range(50)})
    track_folder_counts(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", ["en"]
    ).awaitTermination()
    assert collect_sorted_rows(Store(spark, f"{tmp_path}/out").read(TOTALS)) == [
        ("en", "cat", 100, 50)
    ]
    checkpoint_files = [
        path for path in (tmp_path / "out/_checkpoint").rglob("*") if path.is_file()
    ]
    assert checkpoint_files and not any(
        b"novel" in path.read_bytes() for path in checkpoint_files
    )


def test_running_stream_ingests_new_books(spark, tmp_path):
    write_files(tmp_path, {"in/en/a.txt": "cat", "b.txt": "cat cat"})
    query = track_folder_counts(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", ["en"], "1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "b.txt").rename(tmp_path / "in/en/b.txt")
        deadline = time.monotonic() + 60
        while (
            Store(spark, f"{tmp_path}/out").batch_id < 1 and time.monotonic() < deadline
        ):
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert collect_sorted_rows(Store(spark, f"{tmp_path}/out").read(TOTALS)) == [
        ("en", "cat", 3, 2)
    ]


def test_rejects_checkpointed_store_without_arrivals_log(spark, tmp_path):
    (tmp_path / "out/_checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="arrivals"):
        track_folder_counts(spark, str(tmp_path), f"{tmp_path}/out")
