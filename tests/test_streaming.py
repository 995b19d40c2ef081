"""Test streaming jobs with duplicates, late data and crashes. All feed lines are synthetic."""

from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyglot.jobs.stored_counts import WordCountStore
from tallyglot.operators.stop_lists import create_stop_words_df
from tallyglot.plans.streams import stream_word_counts
from tallyglot.runtime import filesystem
from tallyglot.runtime.session import create_local_df
from tallyglot.sources.store import Store
from tallyglot.sources.tables import SCHEMAS
from tallyglot.streaming import feed_counts, trends, uploads
from tallyglot.streaming.book_counts import track_book_changes
from tallyglot.streaming.replay import replay
from tests.support.frames import LINES_SCHEMA, collect_sorted_rows

HOUR, DAY = 60, 24 * 60


def timestamp_at_minute(minute):
    return (
        None
        if minute is None
        else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)
    )


def line(line_id, text, written=0, delay=0, lang="en"):
    return (
        line_id,
        1,
        lang,
        text,
        timestamp_at_minute(written),
        timestamp_at_minute((written or 0) + delay),
    )


class StreamHarness:
    """Manage the file source directory and the output store of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = f"{folder}/inbox"
        self.path = f"{folder}/store"

    def deliver(self, *lines):
        lines_df = create_local_df(self.spark, SCHEMAS["line_feed"], lines)
        lines_df.coalesce(1).write.mode("append").parquet(self.inbox)
        return self.spark.readStream.schema(lines_df.schema).parquet(self.inbox)

    def table(self, table):
        return Store(self.spark, self.path).read(table)


@contextmanager
def power_cut(monkeypatch):
    """Fail the enclosed streaming query after it writes a micro-batch but before it commits it."""
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            filesystem,
            "publish_small_file",
            Mock(side_effect=RuntimeError("power cut")),
        )
        yield


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_counted_exactly_once_after_crash_before_or_after_commit(
    feed, monkeypatch, published
):
    original_publish = filesystem.publish_small_file

    def crash_on_publish(*args):
        if published:
            original_publish(*args)
        raise RuntimeError("power cut")

    def run_job(*lines):
        feed_counts.track_word_counts(
            feed.deliver(*lines), feed.path
        ).awaitTermination()

    run_job(line(1, "a b"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(filesystem, "publish_small_file", crash_on_publish)
        run_job(line(2, "a"))
    run_job(line(1, "a b"), line(2, "a"), line(3, "a"))
    assert collect_sorted_rows(feed.table(feed_counts.WORD_COUNTS)) == [
        ("en", "a", 3),
        ("en", "b", 1),
    ]


def no_words(stream_df):
    return create_stop_words_df(stream_df.sparkSession, {})


@pytest.mark.parametrize(
    ("track", "table", "expected"),
    [
        pytest.param(
            lambda stream_df, path: feed_counts.track_top_words(
                stream_df, no_words(stream_df), path
            ),
            None,
            [("en", 0, "#0: a (3)")],
            id="top words",
        ),
        pytest.param(
            lambda stream_df, path: feed_counts.track_new_words(
                stream_df, no_words(stream_df), path
            ),
            feed_counts.NEW_WORDS,
            [("en", "a", 3, timestamp_at_minute(1))],
            id="new words",
        ),
        pytest.param(
            feed_counts.track_daily_counts,
            feed_counts.DAILY_COUNTS,
            [(date(2025, 3, 1), "en", "a", 3)],
            id="daily counts",
        ),
        pytest.param(
            lambda stream_df, path: trends.track_trending_words(
                stream_df, no_words(stream_df), path
            ),
            trends.TRENDS,
            [
                ("en", timestamp_at_minute(-hours * HOUR), 0, "a", 3, 0)
                for hours in (18, 12, 6, 0)
            ],
            id="trends",
        ),
        pytest.param(
            uploads.track_upload_sessions,
            uploads.SESSIONS,
            [(1, timestamp_at_minute(1), timestamp_at_minute(3), 3, 3, 1)],
            id="sessions",
        ),
    ],
)
def test_job_recovers_from_crash_and_ignores_duplicates(
    feed, monkeypatch, track, table, expected
):
    def run_job(*written):
        track(
            feed.deliver(*(line(minute, "a", minute) for minute in written)), feed.path
        ).awaitTermination()

    run_job(3)
    with power_cut(monkeypatch):
        run_job(2)
    run_job(3, 2, 1)
    result_df = (
        feed.table(table)
        if table
        else feed_counts.read_top_words(feed.spark, feed.path)
    )
    assert collect_sorted_rows(result_df) == expected


def test_book_changes_job_recovers_from_crash_and_ignores_duplicates(feed, monkeypatch):
    def run_job(*change_ids):
        rows = [
            (i, i % 2, timestamp_at_minute(i), False, "en", "a " * i)
            for i in change_ids
        ]
        changes_df = create_local_df(feed.spark, SCHEMAS["book_changes"], rows)
        start_query = partial(track_book_changes, path=feed.path)
        replay(changes_df, "change_id", feed.inbox, start_query, count=1)

    initial_lines_df = create_local_df(feed.spark, LINES_SCHEMA, [("en", 1, 1, "old")])
    WordCountStore(feed.spark, feed.path).initialize(initial_lines_df)
    run_job(3)
    with power_cut(monkeypatch):
        run_job(2)
    run_job(3, 2, 1)
    assert collect_sorted_rows(WordCountStore(feed.spark, feed.path).totals()) == [
        ("en", "a", 5, 2)
    ]


def test_top_words_reflect_updated_stop_words(feed):
    def run_job(line_id, text, stop_words_by_lang):
        stream_df = feed.deliver(line(line_id, text))
        stop_words_df = create_stop_words_df(feed.spark, stop_words_by_lang)
        feed_counts.track_top_words(
            stream_df, stop_words_df, feed.path, k=1
        ).awaitTermination()
        return feed_counts.read_top_words(feed.spark, feed.path).first().line

    assert run_job(1, "the the the cat cat", {}) == "#0: the (3)"
    assert run_job(2, "dog", {"en": ["the"]}) == "#0: cat (2)"


def test_new_words_job_keeps_no_per_word_state(feed):
    vocabulary_df = create_stop_words_df(feed.spark, {"en": ["a", "b"]})
    query = feed_counts.track_new_words(
        feed.deliver(line(1, "a b c")), vocabulary_df, feed.path
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    assert collect_sorted_rows(feed.table(feed_counts.NEW_WORDS)) == [
        ("en", "c", 1, timestamp_at_minute(0))
    ]


def test_word_added_to_vocabulary_is_removed_from_new_words(feed):
    def run_job(known_words, *lines):
        vocabulary_df = create_stop_words_df(feed.spark, known_words)
        feed_counts.track_new_words(
            feed.deliver(*lines), vocabulary_df, feed.path
        ).awaitTermination()
        return collect_sorted_rows(
            feed.table(feed_counts.NEW_WORDS).select("word", "n")
        )

    assert run_job({"en": ["a"]}, line(1, "a b c d")) == [("b", 1), ("c", 1), ("d", 1)]
    assert run_job({"en": ["b", "c"], "de": ["d"]}, line(2, "a b d")) == [
        ("a", 1),
        ("d", 2),
    ]


def test_replay_into_same_directory_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        stream_word_counts(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(stream_word_counts(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )


def test_running_query_rejects_lines_with_null_language_exactly_once(feed):
    stream_df = feed.deliver(line(1, "a", lang=None), line(2, "b"))
    query = feed_counts.track_lines_without_language(
        stream_df, feed.path, interval="0 seconds"
    )
    try:
        query.processAllAvailable()
        feed.deliver(line(1, "a", lang=None), line(3, "c", lang=None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        feed.table(feed_counts.REJECTED_LINES).select("line_id")
    ) == [(1,), (3,)]


def test_uses_rocksdb_state_store_without_changing_session_conf(feed):
    query = feed_counts.track_word_counts(feed.deliver(line(1, "a")), feed.path)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert (
        feed.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_word_entering_top_k_in_later_batch_has_cumulative_count(feed):
    stop_words_df = create_stop_words_df(feed.spark, {"en": ["The"]})

    def run_job(*lines):
        stream_df = feed.deliver(*lines)
        feed_counts.track_top_words(
            stream_df, stop_words_df, feed.path, k=1
        ).awaitTermination()
        return collect_sorted_rows(feed_counts.read_top_words(feed.spark, feed.path))

    first_report = run_job(
        line(1, "the the the the a a a b b"), line(2, "x", lang="de")
    )
    assert first_report == [("de", 0, "#0: x (1)"), ("en", 0, "#0: a (3)")]
    assert run_job(line(3, "b b")) == [("de", 0, "#0: x (1)"), ("en", 0, "#0: b (4)")]


def test_daily_counts_determine_lateness_by_line_delay_not_arrival_order(
    feed, tmp_path
):
    late_line = line(3, "late", delay=HOUR + 1)
    for lines in (
        [line(1, "a", written=9 * DAY), line(2, "a", delay=HOUR), late_line],
        [late_line, line(4, "a", delay=-5), line(5, "undated", written=None)],
    ):
        feed_counts.track_daily_counts(
            feed.deliver(*lines), feed.path
        ).awaitTermination()

    assert collect_sorted_rows(feed.table(feed_counts.DAILY_COUNTS)) == [
        (date(2025, 3, 1), "en", "a", 2),
        (date(2025, 3, 10), "en", "a", 1),
    ]
    rejected_df = feed.table(feed_counts.REJECTED_LINES).select("line_id", "reason")
    assert collect_sorted_rows(rejected_df) == [(3, "late"), (5, "no_time")]
    assert list(tmp_path.rglob("utc_day=2025-03-10"))


def test_late_lines_update_next_day_trends(feed):
    def run_and_get_second_day_trends(*lines):
        empty_stop_words_df = create_stop_words_df(feed.spark, {})
        query = trends.track_trending_words(
            feed.deliver(*lines), empty_stop_words_df, feed.path
        )
        query.awaitTermination()
        return [
            row[2:]
            for row in collect_sorted_rows(feed.table(trends.TRENDS))
            if row[1] == timestamp_at_minute(DAY)
        ]

    assert run_and_get_second_day_trends(line(1, "up up up", written=DAY)) == [
        (0, "up", 3, 0)
    ]
    assert (
        run_and_get_second_day_trends(line(2, "up up up", written=0, delay=5 * DAY))
        == []
    )


def test_late_line_merges_two_sessions_and_replaces_both(feed):
    def run_job(*lines):
        uploads.track_upload_sessions(
            feed.deliver(*lines), feed.path
        ).awaitTermination()
        return [row[1:] for row in collect_sorted_rows(feed.table(uploads.SESSIONS))]

    separate_session = (timestamp_at_minute(DAY), timestamp_at_minute(DAY), 1, 0, 0)
    initial_sessions = run_job(
        line(1, "a b", written=-5), line(2, "b c", written=15), line(3, "", DAY)
    )
    assert initial_sessions == [
        (timestamp_at_minute(-5), timestamp_at_minute(-5), 1, 2, 2),
        (timestamp_at_minute(15), timestamp_at_minute(15), 1, 2, 2),
        separate_session,
    ]
    merged_sessions = run_job(
        line(4, "c d", written=5, delay=3 * DAY), line(5, None, written=-6)
    )
    assert merged_sessions == [
        (timestamp_at_minute(-6), timestamp_at_minute(15), 4, 6, 4),
        separate_session,
    ]
