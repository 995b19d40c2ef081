"""Streaming per-language totals for whole books, fed by new files or a change stream."""

from collections.abc import Callable, Sequence
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglot.jobs.stored_counts import TOTALS, add_to_totals, merge_changes
from tallyglot.operators.counting import count_words, sum_book_counts
from tallyglot.operators.files import select_documents
from tallyglot.runtime.filesystem import exists
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import clone_session
from tallyglot.sources import folders
from tallyglot.sources.file_trees import read_listed_files
from tallyglot.sources.folders import DEFAULT_LANGUAGES, FILE, FILES_PER_BATCH
from tallyglot.sources.store import Update
from tallyglot.streaming.sinks import merge_into_store


def track_folder_counts(
    spark: SparkSession,
    books_dir: str,
    path: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain ``TOTALS`` in the store at ``path`` as books arrive in the language folders.

    Discovered files are logged in the ``arrivals`` table next to the totals.
    """
    log_path = f"{path}/arrivals"
    if exists(spark, f"{path}/_checkpoint") and not exists(spark, log_path):
        raise ValueError(
            f"{path} has no table of arrivals; build the store again in a new folder"
        )

    def merge_batch(update: Update, files: DataFrame) -> None:
        texts = read_listed_files(
            materialize(select_documents(files, languages)), books_dir
        )
        # A file never spans micro-batches, so per-word book counts are additive.
        batch_totals = materialize(sum_book_counts(count_words(texts, FILE), ["lang"]))
        update.upsert(
            TOTALS, add_to_totals(update.read(TOTALS), batch_totals, TOTALS.keys)
        )

    # Totals that are small on disk can still take hundreds of megabytes as a broadcast table.
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    source_args = (session, books_dir, log_path, languages, files_per_batch)
    query = merge_into_store(
        folders.read_corpus_stream(*source_args), path, merge_batch, interval
    )
    if interval:
        _run_periodically(
            spark, query, interval, lambda: folders.log_new_files(*source_args)
        )
    return query


def _run_periodically(
    spark: SparkSession,
    query: StreamingQuery,
    interval: str,
    callback: Callable[[], None],
) -> None:
    """Run ``callback`` every ``interval`` while the query is active. A failure stops the query."""
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    interval_seconds = max(
        spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0], 1
    )

    def run_loop() -> None:
        try:
            while not query.awaitTermination(interval_seconds):
                callback()
        finally:
            query.stop()

    Thread(target=run_loop, daemon=True).start()


def track_book_changes(
    changes: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Apply a change stream, in any order, to the initialized ``WordCountStore`` at ``path``."""
    return merge_into_store(changes, path, merge_changes, interval)
