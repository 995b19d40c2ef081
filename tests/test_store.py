"""Test the versioned table store, the word count store built on it, and scratch storage."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyglot.jobs import stored_counts
from tallyglot.jobs.stored_counts import WordCountStore
from tallyglot.runtime.scratch import materialize, new_scratch_path, scratch_scope
from tallyglot.runtime.session import create_local_df
from tallyglot.sources import store as store_module
from tallyglot.sources.store import Store, Table, Update
from tallyglot.sources.tables import SCHEMAS
from tests.support.frames import LINES_SCHEMA, collect_sorted_rows

PAIRS = Table("pairs", "key string, value bigint", keys=("key",))


def pairs(spark, *rows):
    return create_local_df(spark, PAIRS.schema, rows)


def create_book_change_df(spark, change_id, day, text):
    row = (change_id, 1, datetime(2025, 1, day, tzinfo=UTC), text is None, "en", text)
    return create_local_df(spark, SCHEMAS["book_changes"], [row])


@pytest.fixture
def library(spark, tmp_path):
    count_store = WordCountStore(spark, str(tmp_path))
    count_store.initialize(
        create_local_df(
            spark, LINES_SCHEMA, [("en", 1, 1, "old both"), ("en", 2, 1, "both")]
        )
    )
    return count_store


def test_later_updates_replace_and_delete_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(PAIRS)) == []
    with store.update() as update:
        update.replace(
            PAIRS, pairs(spark, ("a", 1), ("b", 1), ("c", 1), ("c", 2), ("d", 1))
        )
    with store.update() as update:
        update.upsert(
            PAIRS, pairs(spark, ("a", 2), ("b", 0)), keep_if=F.col("value") > 0
        )
        update.replace_groups(
            PAIRS, pairs(spark, ("c", 0)), pairs(spark, ("c", 3), ("c", 4))
        )
    reopened_store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_store.read(PAIRS)) == [
        ("a", 2),
        ("c", 3),
        ("c", 4),
        ("d", 1),
    ]


def test_concurrent_writer_cannot_commit_same_version(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.update() as update:
        update.append(PAIRS, pairs(spark, ("first", 1)))
    with pytest.raises(FileExistsError), second_writer.update() as update:
        update.append(PAIRS, pairs(spark, ("second", 1)))
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(PAIRS)) == [
        ("first", 1)
    ]


def test_compaction_deletes_only_layers_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "LAYERS_PER_MERGE", 2)
    monkeypatch.setattr(store_module, "RETAINED_VERSIONS", 1)
    with Store(spark, str(tmp_path)).update() as update:
        update.upsert(PAIRS, pairs(spark, ("kept", 1)))
    previous_run_dirs = update.folders(PAIRS.name)

    store = Store(spark, str(tmp_path))
    for value in range(1, 4):
        with store.update() as update:
            update.upsert(PAIRS, pairs(spark, ("moving", value)))
    assert collect_sorted_rows(store.read(PAIRS)) == [("kept", 1), ("moving", 3)]
    dirs_on_disk = sorted(map(str, (tmp_path / PAIRS.name).iterdir()))
    assert dirs_on_disk == previous_run_dirs + store.folders(PAIRS.name)
    assert len(dirs_on_disk) == 2
    assert store.unused_folders() == previous_run_dirs


def test_compaction_preserves_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "LAYERS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    with store.update() as update:
        update.replace(PAIRS, pairs(spark, ("a", 1), ("b", 1), ("c", 1)))
        (base_layer_dir,) = update.folders(PAIRS.name)
        update.upsert(PAIRS, pairs(spark, ("a", 0), ("b", 0)), keep_if=False)
        update.replace_groups(
            PAIRS, pairs(spark, ("b", 0)), pairs(spark, ("b", 2), ("b", 3))
        )
    assert store.folders(PAIRS.name)[:-1] == [base_layer_dir]
    assert collect_sorted_rows(store.read(PAIRS)) == [("b", 2), ("b", 3), ("c", 1)]


def test_unchanged_partitions_are_not_read_or_rewritten_across_restarts(
    spark, tmp_path
):
    days_table = Table(
        "days", "day date, value bigint", keys=("day",), partition_by="day"
    )
    old_day = date(2025, 1, 1)
    new_day = date(2025, 1, 2)
    for value in range(34):
        updates_df = create_local_df(
            spark, days_table.schema, [(new_day if value else old_day, value)]
        )
        with Store(spark, str(tmp_path)).update() as update:
            update.upsert(days_table, updates_df)

    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(days_table)) == [(old_day, 0), (new_day, 33)]
    assert len(list(tmp_path.rglob(f"day={old_day}"))) == 1
    assert len(store.folders(days_table.name)) < store_module.LAYERS_PER_MERGE
    assert not any(
        str(old_day) in file
        for file in store.read(days_table, near=updates_df).inputFiles()
    )


def test_key_lookup_uses_data_skipping_on_clustered_table(spark, tmp_path):
    books_table = Table(
        "books", "book bigint, value bigint", keys=("book",), cluster_by=("book",)
    )
    store = Store(spark, str(tmp_path))
    with store.update() as update:
        update.replace(
            books_table,
            spark.range(1_000_000).selectExpr("id % 5000 AS book", "id AS value"),
        )
    pruned_df = store.read(books_table, near=spark.sql("SELECT 7 AS book"))
    assert sum(row.book == 7 for row in pruned_df.collect()) == 200
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_duplicate_and_stale_changes_are_ignored(spark, library):
    library.apply(create_book_change_df(spark, 1, 20, "new both both"))
    version = library.store.version
    library.apply(create_book_change_df(spark, 1, 20, "new both both"))
    library.apply(create_book_change_df(spark, 2, 10, None))
    library.initialize(create_local_df(spark, LINES_SCHEMA, []))

    assert library.store.version == version
    assert collect_sorted_rows(library.totals()) == [
        ("en", "both", 3, 2),
        ("en", "new", 1, 1),
    ]
    assert collect_sorted_rows(library.moved_totals()) == [
        ("en", "both", 2, 3, 1),
        ("en", "new", 0, 1, 1),
        ("en", "old", 1, 0, -1),
    ]


def test_failed_update_leaves_all_tables_unchanged(
    spark, library, tmp_path, monkeypatch
):
    original_upsert = Update.upsert

    def crash_on_last_table(update, table, *args, **kwargs):
        if table is stored_counts.APPLIED_CHANGES:
            raise RuntimeError("executor lost")
        original_upsert(update, table, *args, **kwargs)

    rows_before = collect_sorted_rows(library.book_counts()), collect_sorted_rows(
        library.totals()
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="executor lost"
    ):
        patch.setattr(Update, "upsert", crash_on_last_table)
        library.apply(create_book_change_df(spark, 1, 20, None))
    reopened_store = WordCountStore(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reopened_store.book_counts()),
        collect_sorted_rows(reopened_store.totals()),
    ) == rows_before

    reopened_store.apply(create_book_change_df(spark, 1, 20, None))
    assert collect_sorted_rows(reopened_store.book_counts()) == [(2, "both", "en", 1)]
    assert collect_sorted_rows(reopened_store.totals()) == [("en", "both", 1, 1)]


def test_merge_fails_on_negative_total(spark, library):
    with library.store.update() as update:
        update.replace(stored_counts.TOTALS, library.totals().filter("word != 'old'"))
    with pytest.raises(Exception, match="the total of old in en would be negative"):
        library.apply(create_book_change_df(spark, 1, 20, None))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.is_file() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "table")
