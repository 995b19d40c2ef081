"""Queries that profile individual books and authors."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.operators import authors, books
from tallyglot.operators.counting import count_words
from tallyglot.operators.library import repartition_lines
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.runtime.scratch import materialize
from tallyglot.sources.tables import write_table


def book_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's token count, hapax count, stop-word share and lexical diversity."""
    data = Dataset(spark, data_dir)
    return books.vocabulary_profile(
        data.book_counts(), data.table("books"), data.stop_words()
    )


BOOK_VOCABULARY_PROFILE_SQL = f"""{sql.LIBRARY_CTES},
sized AS (
    SELECT book_id, n, stops.word IS NOT NULL AS is_stop, sum(n) OVER (PARTITION BY book_id) AS size
    FROM book_counts LEFT JOIN stops USING (lang, word)
)
SELECT book_id, coalesce(sum(n), 0)::BIGINT AS tokens, count(n) AS distinct_words,
    count(*) FILTER (n = 1) AS hapaxes, sum(n * is_stop::INT) / sum(n) AS stop_share,
    sum(n / size * log2(size / n)) AS entropy_bits,
    10000 * (sum(n * n) - sum(n)) / (sum(n) * sum(n)) AS yule_k
FROM books LEFT JOIN sized USING (book_id) GROUP BY book_id
"""


def book_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's token share per frequency band, as a measure of reading difficulty."""
    return books.frequency_bands(Dataset(spark, data_dir).stored_book_counts())


BOOK_FREQUENCY_BANDS_SQL = f"""{sql.LIBRARY_CTES},
bands AS (
    SELECT lang, word,
        CASE WHEN n < 10 THEN 'rare' WHEN pos < 100 THEN 'core' WHEN pos < 1000 THEN 'common'
            ELSE 'other' END AS band
    FROM {sql.ranked("totals", "lang")}
)
SELECT book_id, band, count(*) AS tokens, count(DISTINCT word) AS distinct_words,
    count(*) / sum(count(*)) OVER (PARTITION BY book_id) AS token_share
FROM tokens JOIN bands USING (lang, word) GROUP BY book_id, band
"""


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 10 keywords by TF-IDF, computed within its language."""
    data = Dataset(spark, data_dir)
    return books.keywords(data.stored_book_counts(), data.stop_words())


BOOK_KEYWORDS_SQL = f"""{sql.LIBRARY_CTES},
spread AS (
    SELECT *, count(DISTINCT book_id) OVER (PARTITION BY lang) AS all_books,
        count(*) OVER (PARTITION BY lang, word) AS holders
    FROM book_counts
),
scored AS (
    SELECT *, n * ln(all_books / holders) AS score
    FROM spread ANTI JOIN stops USING (lang, word) WHERE holders < all_books
)
SELECT book_id, pos, word, n, score
FROM {sql.ranked("scored", "book_id", "round(score, 9) DESC, word")} WHERE pos < 10
"""


def book_term_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export an indexed vocabulary per language and the matching sparse document-term matrix."""
    data = Dataset(spark, data_dir, output_dir)
    counts = data.stored_book_counts()
    vocabulary = books.number_vocabulary(counts, data.stop_words())
    vocabulary = write_table(vocabulary, f"{data.output}/vocabulary")
    return write_table(books.term_vectors(counts, vocabulary), f"{data.output}/matrix")


BOOK_TERM_VECTORS_SQL = f"""{sql.LIBRARY_CTES},
numbered AS (
    SELECT lang, word, pos, count(*) OVER (PARTITION BY lang) AS vocabulary_size
    FROM {sql.ranked("content", "lang")}
)
SELECT book_id, lang, vocabulary_size, list(pos ORDER BY pos) AS word_nos,
    list(n ORDER BY pos) AS counts
FROM book_counts JOIN numbered USING (lang, word) GROUP BY ALL
"""


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words each author significantly overuses relative to the rest of their language."""
    return authors.author_keywords(_count_words_by_author(Dataset(spark, data_dir)))


AUTHOR_KEYWORDS_SQL = f"""{sql.LIBRARY_CTES},
sized AS (
    SELECT *, (sum(n) OVER (PARTITION BY lang, word) - n)::BIGINT AS n_rest,
        sum(n) OVER (PARTITION BY lang, author) AS own,
        sum(n) OVER (PARTITION BY lang) - own AS rest, (n + n_rest) / (own + rest) AS p
    FROM (SELECT lang, author, word, count(*) AS n FROM tokens GROUP BY ALL)
)
SELECT lang, author, word, n, n_rest,
    2 * (n * ln(n / (own * p)) + if(n_rest = 0, 0, n_rest * ln(n_rest / (rest * p)))) AS keyness
FROM sized WHERE author IS NOT NULL AND rest > 0 AND n * rest > n_rest * own AND keyness >= 15.13
"""


def author_style_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores across authors for the usage rates of each language's top 50 words."""
    return authors.compute_style_profiles(
        _count_words_by_author(Dataset(spark, data_dir))
    )


AUTHOR_STYLE_PROFILES_SQL = f"""{sql.LIBRARY_CTES},
uses AS (
    SELECT lang, author, word, count(*) AS n FROM tokens WHERE author IS NOT NULL GROUP BY ALL
),
rates AS (
    SELECT lang, author, word, coalesce(n, 0) / size AS rate
    FROM (SELECT lang, author, sum(n) AS size FROM uses GROUP BY ALL)
    JOIN (SELECT lang, word FROM {sql.ranked("totals", "lang")} WHERE pos < 50) USING (lang)
    LEFT JOIN uses USING (lang, author, word)
)
SELECT *, if(
    min(rate) OVER peers < max(rate) OVER peers,
    (rate - avg(rate) OVER peers) / stddev_pop(rate) OVER peers, NULL
) AS z
FROM rates WINDOW peers AS (PARTITION BY lang, word)
"""


def _count_words_by_author(data: Dataset) -> DataFrame:
    return materialize(
        count_words(repartition_lines(data.lines("author")), authors.AUTHOR_KEY)
    )
