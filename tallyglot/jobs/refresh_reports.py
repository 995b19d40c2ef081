"""Incrementally refresh per-book frequency reports as the source files change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import coalesce_zero
from tallyglot.jobs.folder_reports import FREQUENCY
from tallyglot.operators.counting import count_words
from tallyglot.operators.files import select_documents
from tallyglot.operators.joins import anti_join
from tallyglot.runtime import filesystem
from tallyglot.runtime.scratch import materialize, scratch_scope
from tallyglot.sources import reports
from tallyglot.sources.file_trees import list_language_folders, read_listed_files
from tallyglot.sources.folders import DEFAULT_LANGUAGES, FILE, require_folder
from tallyglot.sources.store import Store, Table

_FILE_SCHEMA = "lang string, file_name string"
FILE_RECORD = Table(
    "files",
    f"{_FILE_SCHEMA}, size_bytes bigint, modified_at timestamp, status string, changed boolean",
)
FILE_COUNTS = Table(
    "counts", f"{_FILE_SCHEMA}, word string, n bigint", keys=FILE, cluster_by=FILE
)


def refresh_book_reports(
    spark: SparkSession,
    books_dir: str,
    output_dir: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    *,
    leave_empty: bool = False,
) -> None:
    """Update ``<output_dir>/frequency``, reading only new and modified books.

    ``<output_dir>/state`` records the size, modification time and word counts of every reported
    file. Usually only the reports of the books just read are written.

    The job never deletes paths derived from its data. If a report is stale, or the previous run
    was interrupted while writing, the directory is therefore rebuilt from the stored counts. With
    ``leave_empty``, stale reports are truncated to empty files instead of triggering a rebuild.
    """
    require_folder(spark, books_dir)
    store = Store(spark, f"{output_dir}/state")
    path = f"{output_dir}/{FREQUENCY}"
    reports_complete = filesystem.exists(spark, _report_marker_path(store))
    with scratch_scope(spark):
        listing = select_documents(
            list_language_folders(spark, books_dir, languages), languages
        )
        manifest = materialize(_detect_file_changes(listing, store.read(FILE_RECORD)))
        changed_files = manifest.filter("changed")
        files_to_read = changed_files.filter(F.col("status") != "dropped")
        new_counts = materialize(
            count_words(read_listed_files(files_to_read, books_dir), FILE)
        )
        files_without_words = anti_join(
            changed_files.select(*FILE), new_counts.select(*FILE).distinct(), FILE
        )
        reported_files = (
            store.read(FILE_COUNTS, near=files_without_words).select(*FILE).distinct()
        )
        stale_files = materialize(
            files_without_words.join(reported_files, list(FILE), "left_semi")
        )
        with store.update() as update:
            update.replace(FILE_RECORD, manifest)
            update.replace_groups(FILE_COUNTS, changed_files, new_counts)

        has_stale_files = not stale_files.isEmpty()
        in_place = reports_complete and (leave_empty or not has_stale_files)
        counts = new_counts if in_place else store.read(FILE_COUNTS)
        reports.write_frequency_report(
            counts, path, FILE, single_file=True, keep_others=in_place
        )
        if in_place and has_stale_files:
            reports.truncate_book_reports(stale_files, path)
    filesystem.publish_small_file(spark, _report_marker_path(store), "")


def read_refresh_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each book's status in the last refresh, with its report's line count and first line.

    The status is ``added``, ``kept`` or ``dropped``.
    """
    path = f"{output_dir}/{FREQUENCY}"
    lines = reports.read_numbered_report(spark, path, _FILE_SCHEMA, single_file=True)
    # Group by the first line so that this aggregation is purely numeric and needs no sort.
    report_stats = (
        lines.groupBy(
            *FILE, F.when(F.col("pos") == 0, F.col("line")).alias("first_line")
        )
        .count()
        .groupBy(*FILE)
        .agg(F.sum("count").alias("n_lines"), F.max("first_line").alias("first_line"))
    )
    manifest = Store(spark, f"{output_dir}/state").read(FILE_RECORD)
    return manifest.join(
        reports.restore_full_file_names(report_stats, path), list(FILE), "left"
    ).select(
        F.concat_ws("/", *FILE).alias("file_path"),
        "status",
        coalesce_zero("n_lines").alias("n_lines"),
        "first_line",
    )


def _report_marker_path(store: Store) -> str:
    return f"{store.path}/_reported/{store.version:010d}"


def _detect_file_changes(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    version = F.struct("size_bytes", "modified_at")
    known_files = manifest.filter(F.col("status") != "dropped").select(
        *FILE, version.alias("known")
    )
    status = (
        F.when(F.col("known").isNull(), "added")
        .when(F.col("size_bytes").isNull(), "dropped")
        .otherwise("kept")
    )
    joined = listing.join(known_files, list(FILE), "full")
    is_changed = ~version.eqNullSafe(F.col("known"))
    return joined.withColumns({"status": status, "changed": is_changed}).drop("known")
