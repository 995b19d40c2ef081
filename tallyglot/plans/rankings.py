"""Queries that sort and rank words by frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.calendar import utc_quarter_start
from tallyglot.operators import ranking
from tallyglot.operators.counting import count_words, sum_book_counts
from tallyglot.operators.stop_lists import (
    apply_stop_edits,
    remove_stop_words,
    create_stop_words_df,
)
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.sources.tables import repartition_if_small, write_table

# The 10 most common function words for each language code in the documents table.
DOCUMENT_STOP_WORDS = {
    "de": "der die und in den von zu das mit sich".split(),
    "en": "the of and to a in is that it for".split(),
    "es": "de la que el en y los se del las".split(),
    "fr": "de la le et les des en un du une".split(),
}


def documents_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent non-stop words per language in the ``documents`` table."""
    documents = repartition_if_small(
        Dataset(spark, data_dir).table("documents"), ["doc_id"]
    )
    return ranking.top_words_from_texts(
        documents, create_stop_words_df(spark, DOCUMENT_STOP_WORDS)
    )


DOCUMENTS_TOP_WORDS_SQL = f"""
WITH lists (lang, words) AS (VALUES {", ".join(map(str, DOCUMENT_STOP_WORDS.items()))}),
content AS (
    SELECT lang, word, count(*) AS n
    FROM {sql.tokenize_subquery("documents")}
    ANTI JOIN (SELECT lang, unnest(words) AS word FROM lists) USING (lang, word)
    WHERE lang IS NOT NULL GROUP BY ALL
)
SELECT lang, pos, word, n FROM {sql.ranked("content", "lang")} WHERE pos < 10
"""


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent non-stop words per language in the library."""
    data = Dataset(spark, data_dir)
    return ranking.top_content_words(data.totals(), data.stop_words())


TOP_WORDS_BY_LANGUAGE_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, pos, word, n FROM {sql.ranked("content", "lang")} WHERE pos < 10
"""


def top_words_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words in the library that are not on any stop list."""
    data = Dataset(spark, data_dir)
    return ranking.top_pooled_words(count_words(data.all_lines()), data.stop_words())


TOP_WORDS_CORPUS_SQL = f"""{sql.LIBRARY_CTES},
pooled AS (SELECT word, count(*) AS n FROM all_tokens ANTI JOIN stops USING (word) GROUP BY word)
SELECT pos, word, n FROM {sql.ranked("pooled")} WHERE pos < 10
"""


def robust_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per language, excluding each word's highest per-book count."""
    data = Dataset(spark, data_dir)
    return ranking.robust_top_words(data.book_counts(), data.stop_words())


ROBUST_TOP_WORDS_SQL = f"""{sql.LIBRARY_CTES},
spread AS (
    SELECT lang, word, sum(n)::BIGINT AS n, (sum(n) FILTER (pos > 0))::BIGINT AS n_elsewhere,
        any_value(book_id) FILTER (pos = 0) AS main_book_id
    FROM {sql.ranked("book_content", "lang, word", "n DESC, book_id")}
    GROUP BY lang, word HAVING count(*) > 1
)
SELECT lang, pos, word, n, n_elsewhere, main_book_id
FROM {sql.ranked("spread", "lang", "n_elsewhere DESC, word")} WHERE pos < 10
"""


def top_words_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent non-stop words per book."""
    data = Dataset(spark, data_dir)
    content_counts = remove_stop_words(data.book_counts(), data.stop_words())
    return ranking.top_words(content_counts.drop("lang"), ["book_id"])


TOP_WORDS_BY_BOOK_SQL = f"""{sql.LIBRARY_CTES}
SELECT book_id, pos, word, n FROM {sql.ranked("book_content", "book_id")} WHERE pos < 10
"""


def top_words_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 non-stop words per language and author, with each word's book count."""
    data = Dataset(spark, data_dir)
    lines_with_author = data.lines("author").filter(F.col("author").isNotNull())
    book_counts = count_words(lines_with_author, ["lang", "author", "book_id"])
    content_counts = remove_stop_words(book_counts, data.stop_words())
    return ranking.top_words(
        sum_book_counts(content_counts, ["lang", "author"]), ["lang", "author"]
    )


TOP_WORDS_BY_AUTHOR_SQL = f"""{sql.LIBRARY_CTES},
by_author AS (
    SELECT lang, author, word, count(*) AS n, count(DISTINCT book_id) AS n_books
    FROM tokens ANTI JOIN stops USING (lang, word) WHERE author IS NOT NULL GROUP BY ALL
)
SELECT lang, author, pos, word, n, n_books
FROM {sql.ranked("by_author", "lang, author")} WHERE pos < 10
"""


def top_words_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's cumulative top 10 as of the end of each quarter with new books."""
    data = Dataset(spark, data_dir)
    quarter = utc_quarter_start("added_at").alias("quarter_start")
    quarters = data.table("books").select("lang", quarter).distinct()
    texts = data.lines("added_at").select("lang", quarter, "text")
    quarterly_counts = remove_stop_words(
        count_words(texts, ["lang", "quarter_start"]), data.stop_words()
    )
    return ranking.top_words_over_time(quarterly_counts, quarters, "quarter_start")


TOP_WORDS_HISTORY_SQL = f"""{sql.LIBRARY_CTES},
dated AS (
    SELECT lang, book_id, date_trunc('quarter', make_timestamp(epoch_us(added_at)))::DATE AS added
    FROM books
),
standing AS (
    SELECT lang, quarter_start, word, sum(n)::BIGINT AS n
    FROM book_content JOIN dated USING (lang, book_id)
    JOIN (SELECT DISTINCT lang, added AS quarter_start FROM dated) USING (lang)
    WHERE added <= quarter_start GROUP BY ALL
)
SELECT lang, quarter_start, pos, word, n
FROM {sql.ranked("standing", "lang, quarter_start")} WHERE pos < 10
"""


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-language word counts by language, then by descending frequency."""
    return ranking.sort_by_frequency(Dataset(spark, data_dir).totals(), ["lang"])


SORT_BY_FREQUENCY_SQL = (
    f"{sql.LIBRARY_CTES} SELECT * FROM totals ORDER BY lang, n DESC, word"
)


def rank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's full vocabulary by frequency, including stop words."""
    return ranking.rank_words(Dataset(spark, data_dir).totals(), ["lang"])


RANK_WORDS_SQL = f"{sql.LIBRARY_CTES} SELECT * FROM {sql.ranked('totals', 'lang')}"


def rank_language_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's vocabulary by frequency, excluding that language's stop words."""
    data = Dataset(spark, data_dir)
    content_counts = remove_stop_words(data.totals(), data.stop_words())
    return ranking.rank_words(content_counts, ["lang"]).select(
        "lang", "word", "pos", "n"
    )


RANK_LANGUAGE_VOCABULARY_SQL = f"""{sql.LIBRARY_CTES}
SELECT lang, word, pos, n FROM {sql.ranked("content", "lang")}
"""


def rank_pooled_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all library words that are not on any stop list, with each word's dominant language."""
    data = Dataset(spark, data_dir)
    return ranking.rank_pooled_vocabulary(data.totals(), data.stop_words())


RANK_POOLED_VOCABULARY_SQL = f"""{sql.LIBRARY_CTES},
pooled AS (
    SELECT word, sum(totals.n)::BIGINT AS n, count(*) AS n_langs,
        first(lang ORDER BY totals.n DESC, lang) AS main_lang
    FROM totals ANTI JOIN stops USING (word) GROUP BY word
)
SELECT word, pos, n, n_langs, main_lang FROM {sql.ranked("pooled")}
"""


def rerank_after_stop_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply stop-list edits and recompute each top 10 from stored totals, with previous ranks."""
    data = Dataset(spark, data_dir, output_dir)
    totals = write_table(data.totals(), f"{data.output}/totals")
    updated_stop_words = apply_stop_edits(data.stop_words(), data.table("stop_edits"))
    updated_stop_words = write_table(updated_stop_words, f"{data.output}/stop_words")
    return ranking.compare_top_words(totals, data.stop_words(), updated_stop_words)


RERANK_AFTER_STOP_EDITS_SQL = f"""{sql.LIBRARY_CTES},
latest AS (
    SELECT lang, {sql.lower("entry")} AS word, removed FROM stop_edits WHERE entry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lang, word ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT * FROM stops ANTI JOIN latest USING (lang, word)
    UNION SELECT lang, word FROM latest WHERE NOT removed
),
old_top AS (SELECT lang, word, pos AS old_pos FROM {sql.ranked("content", "lang")} WHERE pos < 10)
SELECT lang, pos, word, n, old_pos
FROM {sql.ranked("totals ANTI JOIN edited USING (lang, word)", "lang")}
LEFT JOIN old_top USING (lang, word) WHERE pos < 10
"""
