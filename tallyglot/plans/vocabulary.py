"""Queries that compute vocabulary statistics per language."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.operators import vocabulary
from tallyglot.operators.counting import count_words
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.streaming.feed_counts import get_valid_lines


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency, to help choose a rare-word threshold."""
    return vocabulary.compute_frequency_spectrum(Dataset(spark, data_dir).totals())


FREQUENCY_SPECTRUM_SQL = f"""{sql.LIBRARY_CTES}
SELECT DISTINCT lang, n, count(*) OVER (PARTITION BY lang, n) AS n_words,
    count(*) OVER up_to AS words_up_to,
    sum(n) OVER up_to / sum(n) OVER (PARTITION BY lang) AS token_share_up_to
FROM totals WINDOW up_to AS (PARTITION BY lang ORDER BY n)
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top words needed to cover 50, 80, 90, 95 and 99% of each language's tokens."""
    return vocabulary.vocabulary_coverage(Dataset(spark, data_dir).totals())


VOCABULARY_COVERAGE_SQL = f"""{sql.LIBRARY_CTES},
covering AS (
    SELECT *, sum(n) OVER (PARTITION BY lang ORDER BY pos) AS covered,
        sum(n) OVER (PARTITION BY lang) AS size
    FROM {sql.ranked("totals", "lang")}
)
SELECT lang, pct, min(pos) + 1 AS words_needed, min(covered)::BIGINT AS tokens_covered,
    max(n) AS lowest_n
FROM (SELECT *, unnest([50, 80, 90, 95, 99]) AS pct FROM covering)
WHERE 100 * covered >= pct * size GROUP BY lang, pct
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's cumulative vocabulary size as books are added."""
    data = Dataset(spark, data_dir)
    return vocabulary.compute_vocabulary_growth(
        data.stored_book_counts(), data.table("books")
    )


VOCABULARY_GROWTH_SQL = f"""{sql.LIBRARY_CTES},
gains AS (
    SELECT book_id, count(*) AS size, count(*) FILTER (pos = 0) AS first_uses
    FROM {sql.ranked("tokens", "lang, word", "added_at, book_id")} GROUP BY book_id
)
SELECT book_id, lang, coalesce(first_uses, 0) AS new_words,
    coalesce(sum(size) OVER so_far, 0)::BIGINT AS tokens_so_far,
    coalesce(sum(first_uses) OVER so_far, 0)::BIGINT AS words_so_far
FROM books LEFT JOIN gains USING (book_id)
WINDOW so_far AS (PARTITION BY lang ORDER BY added_at, book_id)
"""


def vocabulary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each language's vocabulary size to ten times the token count (Heaps' law)."""
    return vocabulary.forecast_vocabulary(vocabulary_growth(spark, data_dir))


VOCABULARY_FORECAST_SQL = f"""
SELECT lang, max(tokens_so_far) AS tokens, max(words_so_far) AS distinct_words,
    if(count(*) > 1, regr_slope(ln(words_so_far), ln(tokens_so_far)), NULL) AS growth_exponent,
    distinct_words * pow(10, growth_exponent) AS expected_words
FROM (SELECT DISTINCT lang, tokens_so_far, words_so_far FROM ({VOCABULARY_GROWTH_SQL}))
WHERE tokens_so_far > 0 GROUP BY lang
"""


def feed_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's Jensen-Shannon divergence from the library and its top 20 contributors."""
    data = Dataset(spark, data_dir)
    feed_totals = count_words(get_valid_lines(data.table("line_feed")), ["lang"])
    drift = vocabulary.compute_vocabulary_drift(data.totals(), feed_totals)
    return drift.withColumnsRenamed({"n_old": "n_library", "n_new": "n_feed"})


FEED_VOCABULARY_DRIFT_SQL = f"""
WITH counts AS (
    SELECT lang, word, coalesce(shelved.n, 0) AS n_library, coalesce(fed.n, 0) AS n_feed
    FROM ({sql.LIBRARY_CTES} SELECT * FROM totals) shelved
    FULL JOIN ({sql.FEED_CTES} SELECT * FROM totals) fed USING (lang, word)
),
rates AS (
    SELECT *, n_library / sum(n_library) OVER own AS p, n_feed / sum(n_feed) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang)
    QUALIFY sum(n_library) OVER own > 0 AND sum(n_feed) OVER own > 0
),
scored AS (
    SELECT *, sum(contribution) OVER (PARTITION BY lang) AS divergence
    FROM (
        SELECT *, if(p > 0, p / 2 * log2(2 * p / (p + q)), 0)
            + if(q > 0, q / 2 * log2(2 * q / (p + q)), 0) AS contribution
        FROM rates
    )
)
SELECT lang, pos, word, n_library, n_feed, contribution, divergence
FROM {sql.ranked("scored", "lang", "round(contribution, 12) DESC, word")} WHERE pos < 20
"""


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly each word is distributed across a language's books."""
    return vocabulary.word_dispersion(Dataset(spark, data_dir).stored_book_counts())


WORD_DISPERSION_SQL = f"""{sql.LIBRARY_CTES},
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY lang, word) AS of_word,
        sum(n) OVER (PARTITION BY book_id) / sum(n) OVER (PARTITION BY lang) AS of_language
    FROM book_counts
)
SELECT lang, word, sum(n)::BIGINT AS n, count(*) AS n_books,
    (sum(abs(of_word - of_language)) + 1 - sum(of_language)) / 2 AS unevenness
FROM shares GROUP BY lang, word
"""


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and distinct words by language and word length."""
    return vocabulary.compute_word_length_distribution(
        Dataset(spark, data_dir).totals()
    )


WORD_LENGTH_DISTRIBUTION_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, length(word)::INT AS word_length, count(*) AS tokens,
    count(DISTINCT word) AS distinct_words,
    count(*) / sum(count(*)) OVER (PARTITION BY lang) AS token_share
FROM tokens GROUP BY lang, word_length
"""


def letter_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter frequencies per language, overall and at the start and end of words."""
    return vocabulary.compute_letter_frequencies(Dataset(spark, data_dir).totals())


LETTER_FREQUENCIES_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, word[i] AS letter, count(*) AS n, count(*) FILTER (i = 1) AS n_first,
    count(*) FILTER (i = length(word)) AS n_last,
    count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, word, unnest(generate_series(1, length(word))) AS i FROM tokens)
GROUP BY lang, letter
"""


def language_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary overlap per language pair, which shows how much pooling conflates them."""
    return vocabulary.compute_vocabulary_overlap(Dataset(spark, data_dir).totals())


LANGUAGE_VOCABULARY_OVERLAP_SQL = f"""{sql.LIBRARY_CTES},
sizes AS (SELECT lang, count(*) AS words, sum(n) AS size FROM totals GROUP BY lang),
shared AS (
    SELECT a.lang AS one, b.lang AS other, count(*) AS both_use, sum(a.n) AS in_a, sum(b.n) AS in_b
    FROM totals a JOIN totals b USING (word) GROUP BY ALL
)
SELECT a.lang AS lang_a, b.lang AS lang_b, coalesce(both_use, 0) AS shared_words,
    shared_words / (a.words + b.words - shared_words) AS jaccard,
    coalesce(in_a, 0) / a.size AS token_share_a, coalesce(in_b, 0) / b.size AS token_share_b
FROM sizes a JOIN sizes b ON a.lang < b.lang LEFT JOIN shared ON one = a.lang AND other = b.lang
"""
