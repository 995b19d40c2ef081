"""Queries on word positions, n-grams and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.jobs.word_index import read_word_index, write_word_index
from tallyglot.operators import graphs, sequences
from tallyglot.operators.ranking import top_content_words
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset


def segment_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexical diversity for each 500-token segment of each book."""
    return sequences.segment_diversity(Dataset(spark, data_dir).all_lines())


SEGMENT_DIVERSITY_SQL = f"""{sql.LIBRARY_CTES},
uses AS (
    SELECT book_id, word, pos // 500 AS segment_no,
        pos = min(pos) OVER (PARTITION BY book_id, word) AS is_first
    FROM {sql.ranked("all_tokens", "book_id", "line_no, place")}
)
SELECT book_id, segment_no, count(*) AS tokens, count(DISTINCT word) AS distinct_words,
    count(*) FILTER (is_first) AS new_words
FROM uses GROUP BY ALL
"""


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bigrams and top 100 trigrams per language by frequency."""
    data = Dataset(spark, data_dir)
    return sequences.top_phrases(data.lines(), data.stop_words())


TOP_PHRASES_SQL = f"""{sql.LIBRARY_CTES},
runs AS (
    SELECT lang, word, lead(word) OVER book AS second, lead(word, 2) OVER book AS third
    FROM tokens WINDOW book AS (PARTITION BY book_id ORDER BY line_no, place)
),
spans AS (
    SELECT lang, 2 AS n_words, word, second AS ending, word || ' ' || second AS phrase FROM runs
    UNION ALL
    SELECT lang, 3, word, third, word || ' ' || second || ' ' || third FROM runs
),
phrases AS (
    SELECT lang, n_words, phrase, count(*) AS n
    FROM spans ANTI JOIN stops USING (lang, word)
    ANTI JOIN (SELECT lang, word AS ending FROM stops) USING (lang, ending)
    WHERE ending IS NOT NULL GROUP BY ALL
)
SELECT lang, n_words, pos, phrase, n
FROM {sql.ranked("phrases", "lang, n_words", "n DESC, phrase")} WHERE pos < 100
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs that often co-occur within four tokens, scored by Dice coefficient."""
    data = Dataset(spark, data_dir)
    return sequences.collocations(data.lines(), data.stop_words())


COLLOCATIONS_SQL = f"""{sql.LIBRARY_CTES},
places AS (SELECT lang, book_id, pos, word, n AS uses FROM placed JOIN content USING (lang, word)),
reaching AS (SELECT *, pos + unnest([1, 2, 3, 4]) AS reached FROM places)
SELECT a.lang, least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS n,
    2 * count(*) / any_value(a.uses + b.uses) AS dice
FROM reaching a JOIN places b ON a.book_id = b.book_id AND a.reached = b.pos AND a.word <> b.word
GROUP BY ALL HAVING count(*) >= 5
"""


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of a language's top 10 words, with five context words on each side."""
    data = Dataset(spark, data_dir)
    return sequences.concordance(
        data.lines(), top_content_words(data.totals(), data.stop_words())
    )


CONCORDANCE_SQL = f"""{sql.LIBRARY_CTES},
contexts AS (
    SELECT lang, book_id, pos, line_no, word,
        string_agg(word, ' ') OVER (book ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier,
        string_agg(word, ' ') OVER (book ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS later
    FROM placed WINDOW book AS (PARTITION BY book_id ORDER BY pos)
)
SELECT book_id, pos, line_no, word, coalesce(earlier, '') AS words_before,
    coalesce(later, '') AS words_after
FROM contexts
JOIN (SELECT lang, word FROM {sql.ranked("content", "lang")} WHERE pos < 10) USING (lang, word)
"""


def word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return an inverted index from non-stop words to books and line numbers."""
    data = Dataset(spark, data_dir, output_dir)
    write_word_index(data.lines(), data.stop_words(), f"{data.output}/index")
    return read_word_index(spark, f"{data.output}/index")


WORD_INDEX_SQL = f"""{sql.LIBRARY_CTES}
SELECT word, book_id, lang, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM tokens ANTI JOIN stops USING (lang, word) GROUP BY ALL
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TextRank scores over each language's word co-occurrence graph."""
    data = Dataset(spark, data_dir)
    return graphs.compute_textrank(
        graphs.build_cooccurrence_edges(data.lines(), data.stop_words())
    )


WORD_GRAPH_RANK_SQL = f"""{sql.LIBRARY_CTES},
adjacent AS (
    SELECT lang, word, lead(word) OVER (PARTITION BY book_id, line_no ORDER BY place) AS other
    FROM tokens ANTI JOIN stops USING (lang, word) QUALIFY word <> other
),
arcs AS MATERIALIZED (
    SELECT lang, word, other, count(*) / sum(count(*)) OVER (PARTITION BY lang, word) AS share
    FROM (SELECT * FROM adjacent UNION ALL SELECT lang, other, word FROM adjacent)
    GROUP BY lang, word, other
),
scores AS (
    SELECT DISTINCT 0 AS step, lang, word, 1::DOUBLE AS score FROM arcs
    UNION ALL
    SELECT step + 1, lang, other, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN arcs USING (lang, word) WHERE step < 20 GROUP BY step, lang, other
)
SELECT lang, word, score FROM scores WHERE step = 20
"""
