"""Queries that detect spelling variations that distort word counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyglot.operators import compounds, spelling, word_forms
from tallyglot.operators.stop_lists import remove_stop_words
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.runtime.scratch import materialize
from tallyglot.sources.tables import write_table


def mixed_script_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mixed Latin/Cyrillic words, which are counted separately from their correct spelling."""
    return word_forms.find_mixed_script_words(Dataset(spark, data_dir).lines())


MIXED_SCRIPT_WORDS_SQL = rf"""{sql.LIBRARY_CTES}
SELECT lang, word, sum(n)::BIGINT AS n, count(*) AS n_books,
    len(regexp_extract_all(word, '\p{{Latin}}'))::INT AS n_latin,
    len(regexp_extract_all(word, '\p{{Cyrillic}}'))::INT AS n_cyrillic
FROM book_counts GROUP BY lang, word HAVING n_latin > 0 AND n_cyrillic > 0
"""


def split_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word forms split at apostrophes, hyphens or combining marks, flagging stop words."""
    data = Dataset(spark, data_dir)
    return word_forms.count_split_word_forms(data.lines(), data.stop_words())


SPLIT_WORD_FORMS_SQL = rf"""{sql.LIBRARY_CTES},
written AS (
    SELECT lang, unnest(regexp_extract_all(text, '\p{{L}}+(?:[''’\-\p{{M}}]\p{{L}}+)+')) AS form
    FROM book_lines JOIN books USING (book_id)
)
SELECT lang, word AS form, n, stops.word IS NOT NULL AS on_stop_list
FROM (SELECT lang, {sql.lower("form")} AS word, count(*) AS n FROM written GROUP BY ALL)
LEFT JOIN stops USING (lang, word)
"""


def capitalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely proper names, which lowercasing obscures, with their most frequent spelling."""
    data = Dataset(spark, data_dir)
    return word_forms.find_proper_names(data.lines(), data.stop_words())


CAPITALIZED_NAMES_SQL = rf"""{sql.LIBRARY_CTES},
spellings AS (
    SELECT lang, word, token, count(*) AS uses
    FROM tokens ANTI JOIN stops USING (lang, word) GROUP BY ALL
)
SELECT lang, word, sum(uses)::BIGINT AS n,
    (sum(uses) FILTER (regexp_matches(token, '^[\p{{Lu}}\p{{Lt}}]')))::BIGINT AS n_capitalized,
    first(token ORDER BY uses DESC, token) AS spelling
FROM spellings GROUP BY lang, word HAVING n >= 10 AND 10 * n_capitalized >= 9 * n
"""


def compound_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split compounds by word frequency and write totals with their counts moved to their parts."""
    data = Dataset(spark, data_dir, output_dir)
    totals = materialize(remove_stop_words(data.totals(), data.stop_words()))
    splits = materialize(compounds.split_compounds(totals))
    redistributed_totals = compounds.redistribute_compound_counts(totals, splits)
    write_table(redistributed_totals, f"{data.output}/split_totals", ["lang"])
    return splits


COMPOUND_SPLITS_SQL = f"""{sql.LIBRARY_CTES},
cuts AS (
    SELECT lang, word, n, word[:size] AS head, word[size + 1:] AS tail
    FROM (SELECT *, unnest(range(3, length(word) - 2)) AS size FROM content)
),
best AS (
    SELECT cuts.*
    FROM cuts
    JOIN content h ON h.lang = cuts.lang AND h.word = head
    JOIN content t ON t.lang = cuts.lang AND t.word = tail
    WHERE h.n * t.n > cuts.n * cuts.n
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.word ORDER BY h.n * t.n DESC, head) = 1
),
pieces AS (
    SELECT lang, word, n, '' AS path, word AS piece FROM best
    UNION ALL
    SELECT pieces.lang, pieces.word, pieces.n, path || unnest(['0', '1']), unnest([head, tail])
    FROM pieces JOIN best ON best.lang = pieces.lang AND best.word = piece
)
SELECT pieces.lang, pieces.word, pieces.n, list(piece ORDER BY path) AS parts
FROM pieces ANTI JOIN best ON best.lang = pieces.lang AND best.word = piece GROUP BY ALL
"""


def rare_word_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos by matching each rare word to the most frequent word at edit distance 1."""
    data = Dataset(spark, data_dir)
    return spelling.rare_word_corrections(data.totals(), data.stop_words())


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants and similar inflections, with each cluster's total count."""
    return spelling.spelling_families(Dataset(spark, data_dir).totals())
