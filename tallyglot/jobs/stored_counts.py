"""Incrementally maintain stored word counts as books are inserted, updated and deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import sum_where
from tallyglot.operators.counting import count_words, sum_book_counts
from tallyglot.operators.joins import attach, semi_join
from tallyglot.operators.library import BOOK
from tallyglot.operators.ordering import top_k_per_group
from tallyglot.runtime.scratch import materialize
from tallyglot.sources.store import Store, Table, Update

BOOK_COUNTS = Table(
    "book_counts",
    "book_id bigint, word string, lang string, n bigint",
    keys=("book_id",),
    cluster_by=("book_id",),
)
TOTALS = Table(
    "totals",
    "lang string, word string, n bigint, n_books bigint",
    keys=("lang", "word"),
)
APPLIED_CHANGES = Table(
    "applied",
    "book_id bigint, changed_at timestamp, change_id bigint",
    keys=("book_id",),
    cluster_by=("book_id",),
)
TOTALS_UPDATES = Table(
    "moves", f"{TOTALS.schema}, n_before bigint, n_books_before bigint"
)


class WordCountStore:
    """Store at ``path`` for per-book counts, optional language totals and applied changes.

    A change record is ``change_id, book_id, changed_at, removed, lang, text``. Only the latest
    change per book applies, ordered by ``changed_at`` and then ``change_id``. The store tracks it
    even after a delete, so merges are idempotent and changes may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def initialize(self, lines: DataFrame, *, with_totals: bool = True) -> None:
        """Load the initial word counts, unless the store is already initialized."""
        if self.store.version:
            return
        with self.store.update() as update:
            update.replace(BOOK_COUNTS, materialize(count_words(lines, BOOK)))
            if with_totals:
                update.replace(
                    TOTALS, sum_book_counts(update.read(BOOK_COUNTS), ["lang"])
                )

    def apply(self, changes: DataFrame) -> None:
        """Merge ``changes`` into all tables atomically, recounting only the affected books."""
        with self.store.update() as update:
            merge_changes(update, changes)

    def book_counts(self) -> DataFrame:
        """Return the current per-book counts as ``book_id, word, lang, n``."""
        return self.store.read(BOOK_COUNTS)

    def totals(self) -> DataFrame:
        """Return the current language totals as ``lang, word, n, n_books``."""
        return self.store.read(TOTALS)

    def moved_totals(self) -> DataFrame:
        """Return ``n_before``, ``n_after`` and ``delta`` for totals changed by the last merge."""
        delta = F.col("n") - F.col("n_before")
        changed_totals = self.store.read(TOTALS_UPDATES).filter(delta != 0)
        return changed_totals.select(
            "lang",
            "word",
            "n_before",
            F.col("n").alias("n_after"),
            delta.alias("delta"),
        )


def merge_changes(update: Update, changes: DataFrame) -> None:
    """Apply the latest change per book if it is newer than the last one applied."""
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    latest_changes = materialize(top_k_per_group(changes, ["book_id"], newest_first, 1))
    version = F.struct("changed_at", "change_id")
    applied_versions = update.read(APPLIED_CHANGES, near=latest_changes).select(
        "book_id", version.alias("seen")
    )
    is_newer = F.col("seen").isNull() | (version > F.col("seen"))
    new_changes = materialize(
        latest_changes.join(applied_versions, "book_id", "left").filter(is_newer)
    )
    if new_changes.isEmpty():
        return

    changed_books = new_changes.select("book_id")
    new_counts = materialize(count_words(new_changes.filter(~F.col("removed")), BOOK))
    if update.folders(TOTALS.name):
        stored_counts = update.read(BOOK_COUNTS, near=changed_books)
        old_counts = attach(
            stored_counts,
            changed_books,
            ["book_id"],
            spread_by=["word"],
            how="left_semi",
        )
        _upsert_totals(update, new_counts, old_counts)
    update.replace_groups(BOOK_COUNTS, changed_books, new_counts)
    update.upsert(APPLIED_CHANGES, new_changes)


def add_to_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the materialized ``increments`` to ``totals`` and return only the affected rows.

    Every non-key column is summed, and its previous value is kept as ``<name>_before``.
    """
    metrics = [column for column in totals.columns if column not in keys]
    affected_totals = semi_join(totals, increments, keys).withColumn(
        "stored", F.lit(True)
    )
    combined = affected_totals.unionByName(
        increments.withColumn("stored", F.lit(False))
    )
    return combined.groupBy(*keys).agg(
        *(F.sum(metric).alias(metric) for metric in metrics),
        *(
            sum_where(F.col("stored"), metric).alias(f"{metric}_before")
            for metric in metrics
        ),
    )


def _upsert_totals(
    update: Update, new_counts: DataFrame, old_counts: DataFrame
) -> None:
    signed_counts = new_counts.withColumn("sign", F.lit(1)).unionByName(
        old_counts.withColumn("sign", F.lit(-1))
    )
    increments = signed_counts.groupBy(*TOTALS.keys).agg(
        F.sum(F.col("sign") * F.col("n")).alias("n"), F.sum("sign").alias("n_books")
    )
    increments = materialize(increments.filter("n != 0 OR n_books != 0"))
    updated_totals = add_to_totals(update.read(TOTALS), increments, TOTALS.keys)
    error_message = F.format_string(
        "the total of %s in %s would be negative", "word", "lang"
    )
    validated_count = F.when(
        F.least("n", "n_books") < 0, F.raise_error(error_message)
    ).otherwise(F.col("n"))
    update.replace(TOTALS_UPDATES, updated_totals.withColumn("n", validated_count))
    update.upsert(TOTALS, update.read(TOTALS_UPDATES), keep_if=F.col("n") > 0)
