"""Streaming word counts over a feed of lines.

The feed schema is ``line_id, upload_id, lang, text, written_at, received_at``. A line may be
redelivered at any later time and must be counted only once, so deduplication uses no watermark.
Each ``track_*`` function starts a query that maintains a store at ``path``; see
``merge_into_store`` for ``interval``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglot.functions.calendar import micros, utc_date
from tallyglot.functions.report_lines import parse_ranked_line
from tallyglot.jobs.stored_counts import add_to_totals
from tallyglot.operators.counting import count_words, split_words
from tallyglot.operators.joins import semi_join, anti_join
from tallyglot.operators.ranking import DEFAULT_TOP_K, top_content_words
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import create_local_df
from tallyglot.sources import reports
from tallyglot.sources.store import Store, Table, Update
from tallyglot.sources.tables import SCHEMAS
from tallyglot.streaming.sinks import merge_into_store

WORD_KEYS = ("lang", "word")
WORD_COUNTS = Table("totals", "lang string, word string, n bigint", keys=WORD_KEYS)
NEW_WORDS = Table(
    "new_words", f"{WORD_COUNTS.schema}, first_written_at timestamp", keys=WORD_KEYS
)
DAILY_COUNTS = Table(
    "daily_counts",
    f"utc_day date, {WORD_COUNTS.schema}",
    keys=("utc_day", *WORD_KEYS),
    partition_by="utc_day",
)
REJECTED_LINES = Table("rejected_lines", f"{SCHEMAS['line_feed']}, reason string")
TOP_REPORT_NAME = "ranked"
TOP_SETTINGS = Table("ranked_with", "k bigint, stop_lists bigint")


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``, no matter how late a duplicate arrives."""
    return feed.dropDuplicates(["line_id"])


def get_valid_lines(feed: DataFrame) -> DataFrame:
    """Return the deduplicated lines with a non-null language."""
    return deduplicate_lines(feed.filter(F.col("lang").isNotNull()))


def track_word_counts(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WORD_COUNTS``. Each batch upserts only the totals that changed."""

    def merge_batch(update: Update, updated_counts: DataFrame) -> None:
        update.upsert(WORD_COUNTS, updated_counts)

    return merge_into_store(
        count_words(get_valid_lines(feed), ["lang"]), path, merge_batch, interval
    )


def track_lines_without_language(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append lines with a null language to ``REJECTED_LINES``."""

    def merge_batch(update: Update, lines: DataFrame) -> None:
        update.append(REJECTED_LINES, lines.withColumn("reason", F.lit("no_language")))

    null_lang_lines = deduplicate_lines(feed.filter(F.col("lang").isNull()))
    return merge_into_store(null_lang_lines, path, merge_batch, interval)


def track_top_words(
    feed: DataFrame,
    stop_words: DataFrame,
    path: str,
    k: int = DEFAULT_TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the top ``k`` words per language as a ranked report after every batch.

    Totals never decrease, so only the previous top words and the words updated by the batch need
    to be ranked. After a restart with a different ``k`` or different stop lists, the first batch
    recomputes the ranking from all stored ``WORD_COUNTS``.
    """
    stop_words = materialize(stop_words.select(*WORD_KEYS).distinct())
    settings = (k, stop_words.agg(F.bit_xor(F.xxhash64(*WORD_KEYS))).first()[0])

    def merge_batch(update: Update, updated_counts: DataFrame) -> None:
        candidates = materialize(updated_counts)
        update.upsert(WORD_COUNTS, candidates)
        if update.read(TOP_SETTINGS).first() == settings:
            lines = reports.read_report(
                update.spark, *update.folders(TOP_REPORT_NAME), "lang string"
            )
            previous_top = lines.select("lang", *parse_ranked_line(F.col("line")))
            candidates = (
                candidates.union(previous_top)
                .groupBy(*WORD_KEYS)
                .agg(F.max("n").alias("n"))
            )
        else:
            candidates = update.read(WORD_COUNTS)
            update.replace(
                TOP_SETTINGS,
                create_local_df(update.spark, TOP_SETTINGS.schema, [settings]),
            )
        report_dir = update.replace_folder(TOP_REPORT_NAME)
        ranked = top_content_words(candidates, stop_words, k)
        reports.write_ranked_report(ranked, report_dir, ["lang"], single_file=True)

    return merge_into_store(
        count_words(get_valid_lines(feed), ["lang"]), path, merge_batch, interval
    )


def read_top_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest reports published by ``track_top_words`` as ``lang, pos, line``."""
    report_dirs = Store(spark, path).folders(TOP_REPORT_NAME)
    if not report_dirs:
        raise FileNotFoundError(f"no report has been published in {path} yet")
    return reports.read_ranked_report(spark, report_dirs[0], "lang string")


def track_new_words(
    feed: DataFrame, known_words: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``NEW_WORDS``, the feed words missing from the stored ``lang, word`` vocabulary.

    No words are kept in streaming state. Known words are filtered out of each batch, and the rest
    are merged into the stored table.

    On restart, words added to the vocabulary are deleted from the table. Words removed from the
    vocabulary are counted from that point on.
    """
    _delete_known_words(Store(feed.sparkSession, path), known_words)
    first_written_at = F.min("first_written_at").alias("first_written_at")

    def merge_batch(update: Update, lines: DataFrame) -> None:
        tokens = split_words(lines.withColumnRenamed("written_at", "first_written_at"))
        batch_counts = materialize(
            tokens.groupBy(*WORD_KEYS).agg(F.count("*").alias("n"), first_written_at)
        )
        # Filter the large vocabulary to the batch's words first, which needs no shuffle.
        known_in_batch = materialize(
            semi_join(known_words.select(*WORD_KEYS), batch_counts, WORD_KEYS)
        )
        stored_counts = semi_join(update.read(NEW_WORDS), batch_counts, WORD_KEYS)
        combined = anti_join(batch_counts, known_in_batch, WORD_KEYS).unionByName(
            stored_counts
        )
        update.upsert(
            NEW_WORDS,
            combined.groupBy(*WORD_KEYS).agg(F.sum("n").alias("n"), first_written_at),
        )

    return merge_into_store(get_valid_lines(feed), path, merge_batch, interval)


def _delete_known_words(store: Store, known_words: DataFrame) -> None:
    if not store.folders(NEW_WORDS.name):
        return
    with store.update() as update:
        stored_words = update.read(NEW_WORDS)
        newly_known = materialize(
            semi_join(known_words.select(*WORD_KEYS), stored_words, WORD_KEYS)
        )
        if not newly_known.isEmpty():
            update.upsert(
                NEW_WORDS,
                semi_join(stored_words, newly_known, WORD_KEYS),
                keep_if=False,
            )


def track_daily_counts(
    feed: DataFrame,
    path: str,
    max_delay: timedelta = timedelta(hours=1),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_COUNTS`` by UTC event date, and ``REJECTED_LINES`` with rejection reasons.

    A line is late if ``received_at - written_at`` exceeds ``max_delay``. Unlike a watermark, this
    does not depend on arrival order. Each batch reads only the date partitions it affects.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("written_at")
    rejection_reason = (
        F.when(F.col("lang").isNull(), "no_language")
        .when(F.col("written_at").isNull(), "no_time")
        .when(delay > micros(max_delay), "late")
    )

    def merge_batch(update: Update, batch: DataFrame) -> None:
        lines = materialize(batch.withColumn("reason", rejection_reason))
        update.append(REJECTED_LINES, lines.filter("reason IS NOT NULL"))
        valid_lines = lines.filter("reason IS NULL").withColumn(
            "utc_day", utc_date("written_at")
        )
        batch_counts = materialize(count_words(valid_lines, ["utc_day", "lang"]))
        stored_counts = update.read(DAILY_COUNTS, near=batch_counts)
        update.upsert(
            DAILY_COUNTS, add_to_totals(stored_counts, batch_counts, DAILY_COUNTS.keys)
        )

    return merge_into_store(deduplicate_lines(feed), path, merge_batch, interval)
