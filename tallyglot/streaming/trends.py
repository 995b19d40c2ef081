"""Detect trending words in a feed over sliding event-time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglot.functions.arithmetic import sum_where
from tallyglot.functions.calendar import period_index, period_start, utc_date
from tallyglot.operators.counting import count_words
from tallyglot.operators.joins import semi_join
from tallyglot.operators.ordering import top_k_per_group
from tallyglot.operators.stop_lists import remove_stop_words
from tallyglot.runtime.scratch import materialize
from tallyglot.sources.store import Table, Update
from tallyglot.streaming.feed_counts import get_valid_lines
from tallyglot.streaming.sinks import merge_into_store

# Windows are one day long and slide by six hours. A window's ID is the index of its first slot.
SLOT_DURATION = timedelta(hours=6)
SLOTS_PER_WINDOW = 4

SLOT_COUNTS = Table(
    "slot_counts",
    "utc_day date, slot bigint, lang string, word string, n bigint",
    partition_by="utc_day",
)
TRENDS = Table(
    "trends",
    "lang string, window_start timestamp, pos bigint, word string, n bigint, n_before bigint",
    keys=("lang", "window_start"),
)


def track_trending_words(
    feed: DataFrame,
    stop_words: DataFrame,
    path: str,
    k: int = 5,
    min_count: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``TRENDS``: the top ``k`` words per language and window by day-over-day growth.

    Counts are stored per slot. A batch re-ranks only the windows whose own or preceding day
    contains one of its lines, so late data corrects old windows no matter how late it arrives.
    """

    def merge_batch(update: Update, lines: DataFrame) -> None:
        lines_with_slot = lines.withColumn(
            "slot", period_index("written_at", SLOT_DURATION)
        )
        batch_counts = materialize(
            remove_stop_words(
                count_words(lines_with_slot, ["slot", "lang"]), stop_words
            )
        )
        update.append(
            SLOT_COUNTS,
            batch_counts.withColumn("utc_day", _slot_to_utc_date(F.col("slot"))),
        )

        updated_slots = batch_counts.select("lang", "slot").distinct()
        affected_windows = materialize(
            updated_slots.select("lang", _explode_comparison_windows()).distinct()
        )
        window = F.col("window")
        comparison_slots = F.sequence(
            window - SLOTS_PER_WINDOW, window + SLOTS_PER_WINDOW - 1
        )
        days = affected_windows.select(
            F.explode(F.transform(comparison_slots, _slot_to_utc_date)).alias("utc_day")
        )
        slot_counts = update.read(SLOT_COUNTS, near=days)

        start_column = {"window_start": period_start(window, SLOT_DURATION)}
        trends = _rank_trending_words(slot_counts, affected_windows, k, min_count)
        update.replace_groups(
            TRENDS,
            affected_windows.withColumns(start_column),
            trends.withColumns(start_column),
        )

    timestamped_lines = get_valid_lines(feed.filter(F.col("written_at").isNotNull()))
    return merge_into_store(timestamped_lines, path, merge_batch, interval)


def _rank_trending_words(
    slot_counts: DataFrame, windows: DataFrame, k: int, min_count: int
) -> DataFrame:
    exploded_counts = slot_counts.select(
        "lang", "word", "slot", "n", _explode_comparison_windows()
    )
    in_window = F.col("slot") >= F.col("window")
    n, n_before = F.col("n"), F.col("n_before")
    trending = (
        semi_join(exploded_counts, windows, ["lang", "window"])
        .groupBy("lang", "window", "word")
        .agg(
            sum_where(in_window, "n").alias("n"),
            sum_where(~in_window, "n").alias("n_before"),
        )
        .filter((n >= min_count) & (n > n_before))
    )
    return top_k_per_group(
        trending, ["lang", "window"], [(n / (n_before + 1)).desc(), F.asc("word")], k
    )


def _explode_comparison_windows() -> Column:
    slot = F.col("slot")
    windows = F.sequence(slot - SLOTS_PER_WINDOW + 1, slot + SLOTS_PER_WINDOW)
    return F.explode(windows).alias("window")


def _slot_to_utc_date(slot: Column) -> Column:
    return utc_date(period_start(slot, SLOT_DURATION))
