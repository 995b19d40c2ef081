"""Validation and cataloging for a DataFrame of files with ``file_path`` and ``raw_bytes``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.functions import paths
from tallyglot.functions.text import decode_utf8, has_letter, split_lines, tokens

BOOK_EXTENSION = "txt"
LISTING_EXTENSION = "ini"
LISTING_SEPARATOR = "=@"
COUNTED_STATUSES = ("empty", "bad_utf8", "no_words", "ok")


def select_documents(
    df: DataFrame, languages: Sequence[str], extension: str | None = BOOK_EXTENSION
) -> DataFrame:
    """Keep rows with a ``lang`` in ``languages`` and a non-hidden file name with ``extension``."""
    file_name = F.col("file_name")
    is_selected_lang = F.col("lang").isin(list(languages))
    return df.filter(
        is_selected_lang
        & ~paths.is_hidden(file_name)
        & paths.has_extension(file_name, extension)
    )


def extract_folder_texts(
    files: DataFrame, languages: Sequence[str], extension: str | None = BOOK_EXTENSION
) -> DataFrame:
    """Decode readable files directly in a language folder to ``file_path, lang, file_name, text``."""
    valid_files = files.filter(
        paths.is_in_top_folder("file_path") & F.col("raw_bytes").isNotNull()
    )
    texts = valid_files.select(
        "file_path",
        paths.folder_name("file_path").alias("lang"),
        paths.file_name("file_path").alias("file_name"),
        decode_utf8(F.col("raw_bytes")).alias("text"),
    )
    return select_documents(texts, languages, extension)


def audit_files(files: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Assign each file the first matching ``status`` and flag whether it is ``counted``."""
    file_name = paths.file_name("file_path")
    content = F.col("raw_bytes").cast("string")
    size = F.octet_length("raw_bytes").cast("long")
    status = (
        F.when(~paths.is_in_top_folder("file_path"), "misplaced")
        .when(~paths.folder_name("file_path").isin(list(languages)), "unlisted")
        .when(paths.is_hidden(file_name), "hidden")
        .when(~paths.has_extension(file_name, BOOK_EXTENSION), "extension")
        .when(size.isNull(), "unreadable")
        .when(size == 0, "empty")
        .when(~F.is_valid_utf8(content), "bad_utf8")
        .when(~has_letter(content), "no_words")
        .otherwise("ok")
    )
    with_status = files.select(
        "file_path", status.alias("status"), size.alias("size_bytes")
    )
    is_counted = F.col("status").isin(*COUNTED_STATUSES)
    return with_status.select(
        "file_path", "status", is_counted.alias("counted"), "size_bytes"
    )


def build_book_catalog(files: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Parse title, author and copy number from each book's file name and add its word counts."""
    lines = F.explode_outer(split_lines("text")).alias("line")
    book_sizes = (
        extract_folder_texts(files, languages)
        .select("file_path", lines)
        .select("file_path", F.explode_outer(tokens("line")).alias("token"))
        .groupBy("file_path", F.lower("token").alias("word"))
        .agg(F.count("token").alias("n"))
        .groupBy("file_path")
        .agg(F.sum("n").alias("tokens"), F.count("word").alias("distinct_words"))
    )
    return book_sizes.select(
        "file_path",
        paths.folder_name("file_path").alias("lang"),
        *paths.parse_book_filename(paths.file_name("file_path")),
        "tokens",
        "distinct_words",
    )


def reconcile_listings(files: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Reconcile each folder's listing entries (``<name>=@...`` lines) with its book files."""
    line = F.col("line")
    listing_entries = (
        extract_folder_texts(files, languages, LISTING_EXTENSION)
        .select("lang", F.explode(split_lines("text")).alias("line"))
        .filter(line.contains(LISTING_SEPARATOR))
        .select(
            "lang", F.substring_index(line, LISTING_SEPARATOR, 1).alias("file_name")
        )
    )
    book_files = extract_folder_texts(files, languages).select("lang", "file_name")
    combined = listing_entries.withColumn("is_book", F.lit(False)).unionByName(
        book_files.withColumn("is_book", F.lit(True))
    )
    mention_count = F.count_if(~F.col("is_book"))
    status = (
        F.when(mention_count == 0, "unlisted")
        .when(F.bool_or("is_book"), "present")
        .otherwise("missing")
    )
    return combined.groupBy("lang", "file_name").agg(
        mention_count.alias("mentions"), status.alias("status")
    )
