"""Sessionize each upload's lines by inactivity gap and summarize the sessions.

Spark's ``session_window`` requires a watermark and would drop late lines, which must be counted
here and may even merge two sessions. Instead, lines are pre-aggregated into time buckets (*cells*)
as wide as the gap. A cell never spans two sessions, so sessions can be rebuilt from cells, and even
the busiest upload has only a few cells per hour.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglot.functions.arithmetic import coalesce_zero
from tallyglot.functions.calendar import micros, period_index, period_start, utc_date
from tallyglot.operators.counting import count_words, measure, sum_counts
from tallyglot.operators.joins import attach, semi_join
from tallyglot.runtime.scratch import materialize
from tallyglot.sources.store import Table, Update
from tallyglot.streaming.feed_counts import deduplicate_lines
from tallyglot.streaming.sinks import merge_into_store

CELL_KEYS = ("upload_id", "cell")
SESSION_KEYS = ("upload_id", "started_at")

CELLS = Table(
    "cells",
    "upload_id bigint, cell bigint, first_at timestamp, last_at timestamp, n_lines bigint",
    cluster_by=("upload_id",),
)
CELL_WORDS = Table(
    "cell_words",
    "utc_day date, upload_id bigint, cell bigint, word string, n bigint",
    partition_by="utc_day",
)
SESSIONS = Table(
    "sessions",
    "upload_id bigint, started_at timestamp, ended_at timestamp, "
    "n_lines bigint, tokens bigint, distinct_words bigint",
    keys=SESSION_KEYS,
)


def track_upload_sessions(
    feed: DataFrame,
    path: str,
    pause: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``SESSIONS``, including open ones. A gap longer than ``pause`` starts a new session.

    A batch rewrites only the sessions that its lines fall into, and deletes those they supersede.
    """
    partition_column = {"utc_day": utc_date(period_start(F.col("cell"), pause))}

    def merge_batch(update: Update, batch: DataFrame) -> None:
        lines = materialize(batch.withColumn("cell", period_index("written_at", pause)))
        new_cells = lines.groupBy(*CELL_KEYS).agg(
            F.min("written_at").alias("first_at"),
            F.max("written_at").alias("last_at"),
            F.count("*").alias("n_lines"),
        )
        upload_ids = lines.select("upload_id").distinct()
        stored_cells = semi_join(
            update.read(CELLS, near=upload_ids), upload_ids, ["upload_id"]
        )
        cells = materialize(_get_changed_session_cells(stored_cells, new_cells, pause))
        update.append(CELLS, cells.filter("is_new"))
        update.append(
            CELL_WORDS, count_words(lines, CELL_KEYS).withColumns(partition_column)
        )

        cell_words = update.read(CELL_WORDS, near=cells.withColumns(partition_column))
        # Every superseded session started at the ``first_at`` of one of these stored cells.
        superseded = cells.filter("NOT is_new").withColumn(
            "started_at", F.col("first_at")
        )
        update.replace_groups(SESSIONS, superseded, _summarize(cells, cell_words))

    timestamped_lines = deduplicate_lines(feed.filter(F.col("written_at").isNotNull()))
    return merge_into_store(timestamped_lines, path, merge_batch, interval)


def _get_changed_session_cells(
    stored_cells: DataFrame, new_cells: DataFrame, pause: timedelta
) -> DataFrame:
    """Return the cells, with ``started_at``, of every session that contains a new cell."""
    cells = stored_cells.withColumn("is_new", F.lit(False)).unionByName(
        new_cells.withColumn("is_new", F.lit(True))
    )
    upload_window = Window.partitionBy("upload_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        upload_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
    session_start = F.when(
        gap_micros.isNull() | (gap_micros > micros(pause)), F.col("first_at")
    )
    return (
        cells.withColumn("opening", session_start)
        .withColumn("started_at", F.max("opening").over(upload_window))
        .withColumn(
            "changed", F.bool_or("is_new").over(Window.partitionBy(*SESSION_KEYS))
        )
        .filter("changed")
        .drop("opening", "changed")
    )


def _summarize(cells: DataFrame, cell_words: DataFrame) -> DataFrame:
    sessions = cells.groupBy(*SESSION_KEYS).agg(
        F.max("last_at").alias("ended_at"), F.sum("n_lines").alias("n_lines")
    )
    cell_to_session = cells.select(*CELL_KEYS, "started_at").distinct()
    session_words = attach(cell_words, cell_to_session, CELL_KEYS, spread_by=["word"])
    word_stats = measure(sum_counts(session_words, SESSION_KEYS), SESSION_KEYS)
    filled_metrics = {
        metric: coalesce_zero(metric) for metric in ("tokens", "distinct_words")
    }
    return sessions.join(word_stats, list(SESSION_KEYS), "left").withColumns(
        filled_metrics
    )
