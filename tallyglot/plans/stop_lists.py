"""Queries that apply, pool and audit the stop lists."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.operators import stop_list_checks, stop_lists
from tallyglot.operators.counting import count_words
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset


def merge_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lowercased entries across all stop lists."""
    return stop_lists.merge_stop_words(Dataset(spark, data_dir).stop_words())


MERGE_STOPWORDS_SQL = f"WITH {sql.STOP_WORDS_CTE} SELECT DISTINCT word FROM stops"


def pooled_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stop word with the languages that list it."""
    return stop_lists.pool_stop_words(Dataset(spark, data_dir).stop_words())


POOLED_STOP_LIST_SQL = f"""WITH {sql.STOP_WORDS_CTE}
SELECT word, list(lang ORDER BY lang) AS langs, count(*) AS n_langs FROM stops GROUP BY word
"""


def remove_stopwords_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per language, excluding that language's stop words."""
    data = Dataset(spark, data_dir)
    return stop_lists.remove_stop_words(data.totals(), data.stop_words())


REMOVE_STOPWORDS_BY_LANGUAGE_SQL = f"{sql.LIBRARY_CTES} SELECT * FROM content"


def remove_stopwords_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return library-wide word counts, excluding the stop words of every language."""
    data = Dataset(spark, data_dir)
    return stop_lists.remove_pooled_stop_words(
        count_words(data.all_lines()), data.stop_words()
    )


REMOVE_STOPWORDS_POOLED_SQL = f"""{sql.LIBRARY_CTES}
SELECT word, count(*) AS n FROM all_tokens ANTI JOIN stops USING (word) GROUP BY word
"""


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each stop list entry removes, and flag unused or unmatchable entries."""
    data = Dataset(spark, data_dir)
    return stop_list_checks.audit_stop_lists(data.totals(), data.stop_words())


STOP_LIST_AUDIT_SQL = rf"""{sql.LIBRARY_CTES}
SELECT lang, word AS entry, coalesce(n, 0) AS hits,
    CASE
        WHEN n > 0 THEN 'used'
        WHEN regexp_full_match(word, '\p{{L}}+') THEN 'unused'
        WHEN regexp_full_match(word, ' *\p{{L}}+ *') THEN 'padded'
        ELSE 'unmatchable'
    END AS status
FROM stops LEFT JOIN totals USING (lang, word)
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least half of a language's books but are not in its stop list."""
    data = Dataset(spark, data_dir)
    return stop_list_checks.find_stop_word_candidates(
        data.stored_book_counts(), data.stop_words()
    )


STOP_WORD_CANDIDATES_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, word, sum(n)::BIGINT AS n, count(*) AS n_books, count(*) / all_books AS book_share
FROM book_content
JOIN (SELECT lang, count(DISTINCT book_id) AS all_books FROM tokens GROUP BY lang) USING (lang)
GROUP BY lang, word, all_books HAVING n_books >= 3 AND 2 * n_books >= all_books
"""


def pooled_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content words that pooling would remove because another language lists them."""
    data = Dataset(spark, data_dir)
    return stop_list_checks.find_pooled_stop_losses(data.totals(), data.stop_words())


POOLED_STOP_LOSSES_SQL = f"""{sql.LIBRARY_CTES}
SELECT content.lang, word, n, list(stops.lang ORDER BY stops.lang) AS listed_by
FROM content JOIN stops USING (word) GROUP BY ALL
"""


def misfiled_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books that match another language's stop list better than their own."""
    data = Dataset(spark, data_dir)
    return stop_list_checks.find_misfiled_books(data.lines(), data.stop_words())


MISFILED_BOOKS_SQL = f"""{sql.LIBRARY_CTES},
hits AS (
    SELECT book_id, stops.lang AS listed_by, count(*) AS hits
    FROM tokens JOIN stops USING (word) GROUP BY ALL
)
SELECT book_id, lang, size AS tokens,
    coalesce(max(hits) FILTER (listed_by = lang), 0) AS own_hits,
    first(listed_by ORDER BY hits DESC, listed_by) AS best_lang, max(hits) AS best_hits
FROM hits JOIN (SELECT book_id, lang, count(*) AS size FROM tokens GROUP BY ALL) USING (book_id)
GROUP BY book_id, lang, size HAVING best_hits > own_hits AND 4 * best_hits >= size
"""


def foreign_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-line passages in another language, whose stop words would count as content."""
    data = Dataset(spark, data_dir)
    return stop_list_checks.foreign_passages(data.lines(), data.stop_words())


FOREIGN_PASSAGES_SQL = f"""{sql.LIBRARY_CTES},
stretched AS (
    SELECT *, count(*) OVER (PARTITION BY book_id, first_line_no) AS size
    FROM (SELECT *, line_no - (line_no % 10 + 10) % 10 AS first_line_no FROM tokens)
),
hits AS (
    SELECT book_id, first_line_no, stretched.lang, size, stops.lang AS listed_by, count(*) AS hits
    FROM stretched JOIN stops USING (word) GROUP BY ALL
)
SELECT book_id, first_line_no, lang, size AS tokens,
    coalesce(max(hits) FILTER (listed_by = lang), 0) AS own_hits,
    first(listed_by ORDER BY hits DESC, listed_by) AS best_lang, max(hits) AS best_hits
FROM hits GROUP BY book_id, first_line_no, lang, size
HAVING best_hits > own_hits AND 4 * best_hits >= size
"""
