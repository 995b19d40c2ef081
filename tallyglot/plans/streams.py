"""Queries that replay a stored table through a streaming job and return the job's final state.

Rows are replayed unchanged in several batches, and the job is stopped and resumed between batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglot.jobs.stored_counts import TOTALS
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.sources.file_trees import unpack_files
from tallyglot.sources.store import Store
from tallyglot.streaming import feed_counts, trends, uploads
from tallyglot.streaming.book_counts import track_folder_counts
from tallyglot.streaming.replay import split_into_batches, replay


def stream_folder_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update word counts per language incrementally as files arrive in a watched directory."""
    data = Dataset(spark, data_dir, output_dir)
    input_dir = f"{data.output}/watched"
    path = f"{data.output}/folder_counts"
    for batch_df in split_into_batches(data.table("corpus_files"), "modified_at"):
        unpack_files(batch_df, input_dir)
        track_folder_counts(spark, input_dir, path, data.languages).awaitTermination()
    return Store(spark, path).read(TOTALS)


STREAM_FOLDER_COUNTS_SQL = f"""{sql.FOLDER_CTES}
SELECT lang, word, count(*) AS n, count(DISTINCT file_path) AS n_books FROM tokens GROUP BY ALL
"""


def stream_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running word counts per language, quarantining feed lines with no language."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/word_counts"
    rejects_path = f"{data.output}/rejects"
    _replay_feed(
        data,
        lambda feed: feed_counts.track_word_counts(feed, path),
        lambda feed: feed_counts.track_lines_without_language(feed, rejects_path),
    )
    return Store(spark, path).read(feed_counts.WORD_COUNTS)


STREAM_WORD_COUNTS_SQL = f"{sql.FEED_CTES} SELECT * FROM totals"


def stream_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines of each language's top-ten report, which is republished after each batch."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/top_words"
    _replay_feed(
        data, lambda feed: feed_counts.track_top_words(feed, data.stop_words(), path)
    )
    return feed_counts.read_top_words(spark, path)


STREAM_TOP_WORDS_SQL = f"""{sql.FEED_CTES}
SELECT lang, pos, {sql.RANKED_LINE_EXPR} AS line FROM {sql.ranked("content", "lang")} WHERE pos < 10
"""


def stream_daily_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words per language and event date, excluding lines that arrive over an hour late."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/daily_counts"
    _replay_feed(data, lambda feed: feed_counts.track_daily_counts(feed, path))
    return Store(spark, path).read(feed_counts.DAILY_COUNTS)


STREAM_DAILY_WORD_COUNTS_SQL = f"""{sql.FEED_CTES}
SELECT make_timestamp(epoch_us(written_at))::DATE AS utc_day, lang, word, count(*) AS n
FROM tokens WHERE epoch_us(received_at) - epoch_us(written_at) <= 3600e6 GROUP BY ALL
"""


def stream_trending_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five words by count growth per language and 24-hour sliding window."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/trends"
    _replay_feed(
        data, lambda feed: trends.track_trending_words(feed, data.stop_words(), path)
    )
    return Store(spark, path).read(trends.TRENDS)


STREAM_TRENDING_WORDS_SQL = f"""{sql.FEED_CTES},
windows AS (
    SELECT lang, word, window_start, count(*) AS n
    FROM (
        SELECT lang, word, time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(written_at)))
            - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM tokens ANTI JOIN stops USING (lang, word) WHERE written_at IS NOT NULL
    )
    GROUP BY ALL
),
rising AS (
    SELECT lang, window_start, word, n, coalesce(earlier, 0) AS n_before
    FROM windows LEFT JOIN (
        SELECT lang, word, window_start + INTERVAL 24 HOUR AS window_start, n AS earlier
        FROM windows
    ) USING (lang, word, window_start)
    WHERE n >= 3 AND n > n_before
)
SELECT lang, window_start, pos, word, n, n_before
FROM {sql.ranked("rising", "lang, window_start", "n / (n_before + 1) DESC, word")} WHERE pos < 5
"""


def stream_new_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find feed words missing from the library in their language, with their first event time."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/new_words"
    known_words = data.stored_totals()
    _replay_feed(
        data, lambda feed: feed_counts.track_new_words(feed, known_words, path)
    )
    return Store(spark, path).read(feed_counts.NEW_WORDS)


STREAM_NEW_WORDS_SQL = f"""{sql.FEED_CTES}
SELECT lang, word, count(*) AS n, make_timestamp(epoch_us(min(written_at))) AS first_written_at
FROM tokens ANTI JOIN {sql.tokenize_subquery("book_lines JOIN books USING (book_id)")} USING (lang, word)
GROUP BY lang, word
"""


def stream_upload_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count lines and words per upload session; a gap of over ten minutes ends a session."""
    data = Dataset(spark, data_dir, output_dir)
    path = f"{data.output}/sessions"
    _replay_feed(data, lambda feed: uploads.track_upload_sessions(feed, path))
    return Store(spark, path).read(uploads.SESSIONS)


STREAM_UPLOAD_SUMMARIES_SQL = f"""{sql.FEED_CTES},
pauses AS (
    SELECT line_id, upload_id, epoch_us(written_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY upload_id ORDER BY micros) AS pause
    FROM feed WHERE written_at IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY upload_id ORDER BY micros) AS nth
    FROM pauses
)
SELECT upload_id, make_timestamp(min(micros)) AS started_at,
    make_timestamp(max(micros)) AS ended_at, count(DISTINCT line_id) AS n_lines,
    count(word) AS tokens, count(DISTINCT word) AS distinct_words
FROM sessions LEFT JOIN all_tokens USING (line_id, upload_id) GROUP BY upload_id, nth
"""


def _replay_feed(data: Dataset, *jobs: Callable[[DataFrame], StreamingQuery]) -> None:
    replay(data.table("line_feed"), "received_at", f"{data.output}/feed_inbox", *jobs)
