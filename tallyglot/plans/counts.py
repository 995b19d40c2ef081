"""Queries that tokenize the library and compute word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.operators import (
    counting,
    files,
    library,
    sequences,
    stop_lists,
    vocabulary,
)
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.sources.tables import repartition_if_small, write_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in its original case, with its book ID and line number."""
    return counting.tokenize(Dataset(spark, data_dir).all_lines())


TOKENIZE_SQL = f"{sql.LIBRARY_CTES} SELECT book_id, line_no, token FROM all_tokens"


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in lowercase, with its book ID and line number."""
    return counting.normalize_case(tokenize(spark, data_dir))


NORMALIZE_CASE_SQL = f"{sql.LIBRARY_CTES} SELECT book_id, line_no, word FROM all_tokens"


def tokenize_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in original and lowercase form, with its position in the book."""
    return sequences.number_tokens(Dataset(spark, data_dir).all_lines())


TOKENIZE_BOOKS_SQL = f"""{sql.LIBRARY_CTES}
SELECT book_id, pos, line_no, token, word
FROM {sql.ranked("all_tokens", "book_id", "line_no, place")}
"""


def word_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per document in the ``documents`` table, including stop words."""
    documents = repartition_if_small(
        Dataset(spark, data_dir).table("documents"), ["doc_id"]
    )
    return counting.count_words(documents, ["lang", "doc_id"])


WORD_COUNTS_BY_DOCUMENT_SQL = f"""
SELECT lang, doc_id, word, count(*) AS n FROM {sql.tokenize_subquery("documents")} GROUP BY ALL
"""


def word_counts_by_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-book word counts for downstream jobs and quarantine lines of uncataloged books."""
    data = Dataset(spark, data_dir, output_dir)
    orphan_lines = library.find_orphan_lines(
        data.table("book_lines"), data.table("books")
    )
    write_table(orphan_lines, f"{data.output}/rejected_lines")
    counts = data.book_counts().select("book_id", "word", "lang", "n")
    return write_table(counts, f"{data.output}/book_counts", ["lang"])


WORD_COUNTS_BY_BOOK_SQL = (
    f"{sql.LIBRARY_CTES} SELECT book_id, word, lang, n FROM book_counts"
)


def word_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per language, with rates per million and a stop-word flag."""
    data = Dataset(spark, data_dir)
    rates = vocabulary.add_rates_per_million(data.stored_totals())
    return stop_lists.mark_stop_words(rates, data.stop_words())


WORD_COUNTS_BY_LANGUAGE_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, word, n, 1e6 * n / sum(n) OVER (PARTITION BY lang) AS per_million,
    stops.word IS NOT NULL AS is_stop
FROM totals LEFT JOIN stops USING (lang, word)
"""


def word_counts_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across the whole library, merging identical spellings across languages."""
    return counting.count_words(Dataset(spark, data_dir).all_lines())


WORD_COUNTS_CORPUS_SQL = (
    f"{sql.LIBRARY_CTES} SELECT word, count(*) AS n FROM all_tokens GROUP BY word"
)


def union_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-language word counts of the library and the folder corpus."""
    data = Dataset(spark, data_dir)
    folder_counts = counting.count_words(
        files.extract_folder_texts(data.files(), data.languages), ["lang"]
    )
    return counting.union_counts(
        data.totals().withColumn("collection", F.lit("library")),
        folder_counts.withColumn("collection", F.lit("folders")),
    )


UNION_COUNTS_SQL = f"""
({sql.LIBRARY_CTES} SELECT *, 'library' AS collection FROM totals)
UNION ALL
({sql.FOLDER_CTES} SELECT *, 'folders' FROM totals)
"""


def rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that occur fewer than 10 times in their language."""
    return counting.filter_rare_words(Dataset(spark, data_dir).totals())


RARE_WORDS_SQL = f"{sql.LIBRARY_CTES} SELECT * FROM totals WHERE n < 10"


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, tokens and distinct words by book, language and corpus for reconciliation."""
    data = Dataset(spark, data_dir)
    return library.compute_corpus_totals(data.lines(), data.stored_book_counts())


CORPUS_TOTALS_SQL = f"""{sql.LIBRARY_CTES},
items AS (
    SELECT lang, book_id, word FROM tokens
    UNION ALL
    SELECT lang, book_id, NULL FROM book_lines JOIN books USING (book_id)
)
SELECT CASE grouping(lang, book_id) WHEN 0 THEN 'book' WHEN 1 THEN 'language' ELSE 'corpus' END
        AS grain,
    lang, book_id, count(*) - count(word) AS n_lines, count(word) AS tokens,
    count(DISTINCT word) AS distinct_words
FROM items GROUP BY ROLLUP (lang, book_id)
"""
