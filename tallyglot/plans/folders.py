"""Queries on the folder corpus.

The corpus is stored as a table with one row per file. Queries that run a folder job first unpack
that table into a directory tree, leaving every file unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.report_lines import parse_ranked_line
from tallyglot.jobs import folder_reports
from tallyglot.jobs.folder_reports import COMBINED, RANKED
from tallyglot.jobs.resumable_reports import ReportRun
from tallyglot.operators import files
from tallyglot.plans import sql
from tallyglot.plans.dataset import Dataset
from tallyglot.sources import folders
from tallyglot.sources.reports import read_ranked_report
from tallyglot.sources.tables import write_table


def language_top_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a frequency report per book and a top 10 per language; return the top 10 lines."""
    data = Dataset(spark, data_dir, output_dir)
    folder_reports.write_language_reports(
        spark, data.unpack_corpus(), data.output, "top"
    )
    return read_ranked_report(spark, f"{data.output}/{RANKED}", "lang string")


LANGUAGE_TOP_REPORT_SQL = f"""{sql.FOLDER_CTES}
SELECT lang, pos, {sql.RANKED_LINE_EXPR} AS line FROM {sql.ranked("content", "lang")} WHERE pos < 10
"""


def language_rare_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a frequency report per book and rank each language's rare words (count below 10)."""
    data = Dataset(spark, data_dir, output_dir)
    folder_reports.write_language_reports(
        spark, data.unpack_corpus(), data.output, "rare"
    )
    return read_ranked_report(spark, f"{data.output}/{RANKED}", "lang string")


LANGUAGE_RARE_REPORT_SQL = f"""{sql.FOLDER_CTES}
SELECT lang, pos, {sql.RANKED_LINE_EXPR} AS line FROM {sql.ranked("content WHERE n < 10", "lang")}
"""


def language_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the book, top and rare reports from shared counts; return the rankings by mode."""
    data = Dataset(spark, data_dir, output_dir)
    ReportRun(spark, data.unpack_corpus(), data.output).write(
        ["book", "top", "rare"], afresh=True
    )

    def read_ranking(mode: str) -> DataFrame:
        lines = read_ranked_report(spark, f"{data.output}/{mode}", "lang string")
        parsed_columns = parse_ranked_line(F.col("line"))
        return lines.select(F.lit(mode).alias("mode"), "lang", "pos", *parsed_columns)

    return read_ranking("top").unionByName(read_ranking("rare"))


LANGUAGE_REPORT_SQL = f"""{sql.FOLDER_CTES}
SELECT 'top' AS mode, lang, pos, word, n FROM {sql.ranked("content", "lang")} WHERE pos < 10
UNION ALL
SELECT 'rare', lang, pos, word, n FROM {sql.ranked("content WHERE n < 10", "lang")}
"""


def pooled_corpus_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words across all files and languages; return the top 10 not on any stop list."""
    data = Dataset(spark, data_dir, output_dir)
    folder_reports.write_corpus_report(spark, data.unpack_corpus(), data.output)
    return read_ranked_report(spark, f"{data.output}/{RANKED}")


POOLED_CORPUS_REPORT_SQL = f"""{sql.FOLDER_CTES},
pooled AS (
    SELECT word, count(*) AS n
    FROM {sql.tokenize_subquery("folder_files")} ANTI JOIN listed_stops USING (word) GROUP BY word
)
SELECT pos, {sql.RANKED_LINE_EXPR} AS line FROM {sql.ranked("pooled")} WHERE pos < 10
"""


def corpus_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write corpus-wide reports from books only, so listings and other files are not counted."""
    data = Dataset(spark, data_dir, output_dir)
    corpus = data.unpack_corpus()
    folder_reports.write_corpus_report(
        spark, corpus, data.output, extension=files.BOOK_EXTENSION
    )
    lines = read_ranked_report(spark, f"{data.output}/{RANKED}")
    return lines.select("pos", *parse_ranked_line(F.col("line")))


CORPUS_REPORT_SQL = f"""{sql.FOLDER_CTES},
pooled AS (SELECT word, count(*) AS n FROM tokens ANTI JOIN listed_stops USING (word) GROUP BY word)
SELECT pos, word, n FROM {sql.ranked("pooled")} WHERE pos < 10
"""


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of every file in the language folders, regardless of extension."""
    data = Dataset(spark, data_dir)
    lines = folders.scan_corpus(
        spark, data.unpack_books(), data.languages, extension=None
    )
    return lines.select("lang", "file_name", "text")


SCAN_CORPUS_SQL = f"{sql.FOLDER_CTES} SELECT * FROM folder_lines"


def scan_corpus_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the books in the language folders into a table of lines, partitioned by language."""
    data = Dataset(spark, data_dir, output_dir)
    lines = folders.scan_corpus(spark, data.unpack_books(), data.languages)
    return write_table(
        lines.select("lang", "file_name", "text"), f"{data.output}/lines", ["lang"]
    )


SCAN_CORPUS_LINES_SQL = (
    f"{sql.FOLDER_CTES} SELECT * FROM folder_lines WHERE file_name LIKE '%.txt'"
)


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per book file, with its full text."""
    data = Dataset(spark, data_dir)
    return files.extract_folder_texts(data.table("corpus_files"), data.languages).drop(
        "file_path"
    )


SELECT_DOCUMENTS_SQL = (
    f"{sql.FOLDER_CTES} SELECT lang, file_name, text FROM folder_books"
)


def combine_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Concatenate all files into one text dataset; return each distinct line with its count."""
    data = Dataset(spark, data_dir, output_dir)
    lines = folders.scan_corpus(
        spark, data.unpack_books(), data.languages, extension=None
    )
    combined = folder_reports.combine_corpus(lines, f"{data.output}/{COMBINED}")
    return combined.groupBy("text").agg(F.count("*").alias("copies"))


COMBINE_CORPUS_SQL = f"""{sql.FOLDER_CTES}
SELECT text, count(*) AS copies FROM folder_lines GROUP BY text
"""


def corpus_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit whether each file is counted and why; also write non-``ok`` files to ``findings``."""
    data = Dataset(spark, data_dir, output_dir)
    audit = write_table(
        files.audit_files(data.files(), data.languages), f"{data.output}/audit"
    )
    findings = audit.filter(F.col("status") != "ok").select("file_path", "status")
    write_table(findings, f"{data.output}/findings")
    return audit


CORPUS_FILE_AUDIT_SQL = rf"""{sql.FOLDER_CTES}
SELECT file_path,
    CASE
        WHEN NOT placed THEN 'misplaced'
        WHEN languages.lang IS NULL THEN 'unlisted'
        WHEN left(file_name, 1) IN ('_', '.') THEN 'hidden'
        WHEN file_name NOT LIKE '%.txt' THEN 'extension'
        WHEN raw_bytes IS NULL THEN 'unreadable'
        WHEN octet_length(raw_bytes) = 0 THEN 'empty'
        WHEN try(decode(raw_bytes)) IS NULL THEN 'bad_utf8'
        WHEN NOT regexp_matches(try(decode(raw_bytes)), '\p{{L}}') THEN 'no_words'
        ELSE 'ok'
    END AS status,
    status IN ('empty', 'bad_utf8', 'no_words', 'ok') AS counted,
    octet_length(raw_bytes) AS size_bytes
FROM named_files LEFT JOIN languages USING (lang)
"""


def book_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a book catalog with word counts and the title and author parsed from each file name."""
    data = Dataset(spark, data_dir, output_dir)
    return write_table(
        files.build_book_catalog(data.files(), data.languages), f"{data.output}/catalog"
    )


BOOK_CATALOG_SQL = rf"""{sql.FOLDER_CTES},
stems AS (
    SELECT *, regexp_replace(file_name[:-5], ' \([0-9]{{1,2}}\)$', '') AS stem FROM folder_books
)
SELECT file_path, lang,
    if(stem LIKE '% - %', regexp_extract(stem, '(?s)^(.*) - (.*)$', 1), stem) AS title,
    if(stem LIKE '% - %', nullif(stem[length(title) + 4:], 'Unknown'), NULL) AS author,
    coalesce(try_cast(regexp_extract(file_name, ' \(([0-9]{{1,2}})\)\.txt$', 1) AS INT), 0)
        AS copy_no,
    coalesce(tokens, 0) AS tokens, coalesce(distinct_words, 0) AS distinct_words
FROM stems LEFT JOIN (
    SELECT file_path, sum(n)::BIGINT AS tokens, count(*) AS distinct_words
    FROM book_counts GROUP BY file_path
) USING (file_path)
"""


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each folder's listings with its book files to find missing and unlisted books."""
    data = Dataset(spark, data_dir)
    return files.reconcile_listings(data.table("corpus_files"), data.languages)


LISTING_RECONCILIATION_SQL = f"""{sql.FOLDER_CTES},
named AS (
    SELECT lang, split_part(text, '=@', 1) AS name, count(*) AS mentions
    FROM folder_lines WHERE file_name LIKE '%.ini' AND contains(text, '=@') GROUP BY ALL
)
SELECT lang, name AS file_name, coalesce(mentions, 0) AS mentions,
    if(named.mentions IS NULL, 'unlisted', if(file_path IS NULL, 'missing', 'present')) AS status
FROM named
FULL JOIN (SELECT lang, file_name AS name, file_path FROM folder_books) USING (lang, name)
"""


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and lowercase every line of the configured languages' stop-list files."""
    data = Dataset(spark, data_dir)
    return folders.scan_stop_lists(spark, data.unpack_stop_lists(), data.languages)


SCAN_STOPWORDS_SQL = rf"""
SELECT lang, {sql.lower("entry")} AS word FROM stop_words SEMI JOIN languages USING (lang)
WHERE NOT regexp_matches(entry, '[\r\n]')
"""


def load_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stop-list entries per language, with their occurrence counts."""
    return (
        scan_stopwords(spark, data_dir)
        .groupBy("lang", "word")
        .agg(F.count("*").alias("copies"))
    )


LOAD_STOP_LISTS_SQL = (
    f"SELECT *, count(*) AS copies FROM ({SCAN_STOPWORDS_SQL}) GROUP BY ALL"
)
