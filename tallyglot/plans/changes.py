"""Queries that apply book inserts, updates and deletes to stored counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.jobs.stored_counts import WordCountStore
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.streaming.book_counts import track_book_changes
from tallyglot.streaming.replay import replay

_CHANGED_LIBRARY_CTES = f"""{sql.LIBRARY_CTES},
latest AS (
    SELECT * FROM book_changes
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed AS (
    SELECT book_id, word, lang FROM tokens ANTI JOIN latest USING (book_id)
    UNION ALL
    SELECT book_id, word, lang FROM {sql.tokenize_subquery("latest")} WHERE NOT removed
)"""


def upsert_book_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the per-book counts, merge the book changes into them, and return the stored table."""
    dataset = Dataset(spark, data_dir, output_dir)
    store = WordCountStore(spark, f"{dataset.output}/book_counts_store")
    store.initialize(dataset.lines(), with_totals=False)
    store.apply(dataset.table("book_changes"))
    return store.book_counts()


UPSERT_BOOK_COUNTS_SQL = (
    f"{_CHANGED_LIBRARY_CTES} SELECT *, count(*) AS n FROM changed GROUP BY ALL"
)


def language_count_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the language totals, update them from the changed books, and return the deltas."""
    dataset = Dataset(spark, data_dir, output_dir)
    store = WordCountStore(spark, f"{dataset.output}/totals_store")
    store.initialize(dataset.lines())
    store.apply(dataset.table("book_changes"))
    return store.moved_totals()


LANGUAGE_COUNT_DELTAS_SQL = f"""{_CHANGED_LIBRARY_CTES}
SELECT lang, word, coalesce(totals.n, 0) AS n_before, coalesce(recounted.n, 0) AS n_after,
    n_after - n_before AS delta
FROM totals
FULL JOIN (SELECT lang, word, count(*) AS n FROM changed GROUP BY ALL) recounted USING (lang, word)
WHERE delta <> 0
"""


def stream_book_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the language totals from a stream of out-of-order book changes."""
    dataset = Dataset(spark, data_dir, output_dir)
    store_path = f"{dataset.output}/totals_store"
    WordCountStore(spark, store_path).initialize(dataset.lines())
    changes = dataset.table("book_changes")
    source_dir = f"{dataset.output}/changes_inbox"
    replay(
        changes,
        "change_id",
        source_dir,
        lambda stream: track_book_changes(stream, store_path),
    )
    return WordCountStore(spark, store_path).totals()


STREAM_BOOK_CHANGES_SQL = f"""{_CHANGED_LIBRARY_CTES}
SELECT lang, word, count(*) AS n, count(DISTINCT book_id) AS n_books FROM changed GROUP BY ALL
"""
