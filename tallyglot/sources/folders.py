"""Readers for a corpus at ``<root>/<Language>/<file>`` and stop lists named ``<Language>.txt``.

Files are read line by line as UTF-8, so a large file is split across tasks. Lines end at LF, CRLF
or CR, a leading byte-order mark is dropped, and invalid bytes are replaced with U+FFFD.
"""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions import paths
from tallyglot.functions.text import decode_utf8, split_lines
from tallyglot.operators.files import BOOK_EXTENSION, select_documents
from tallyglot.runtime.filesystem import (
    PLAIN_LOCAL_FILES,
    to_absolute_uri,
    arrow_can_open,
    exists,
    escape_glob,
    make_folder,
)
from tallyglot.runtime.scratch import materialize, scratch_scope
from tallyglot.sources.file_trees import (
    TEXT_BYTES_PER_ROW,
    list_language_folders,
    read_listed_files,
)

# Language folders to read by default.
DEFAULT_LANGUAGES = (
    "Dutch",
    "English",
    "French",
    "German",
    "Italian",
    "Russian",
    "Spanish",
    "Ukrainian",
)

FILE = ("lang", "file_name")
FILES_PER_BATCH = 10_000
_ARRIVALS = "lang string, file_name string, size_bytes bigint"

# Recursive lookup disables partition discovery for sub-folders named like ``a=b``.
_CORPUS_OPTIONS = {**PLAIN_LOCAL_FILES, "recursiveFileLookup": "true"}
# Spark's text reader would try to decompress files with these extensions.
_CODEC_EXTENSION = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def scan_corpus(
    spark: SparkSession,
    root: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    extension: str | None = BOOK_EXTENSION,
) -> DataFrame:
    """Return ``lang, file_name, modified_at, text`` for each line of the corpus files.

    Sub-folders and hidden files are skipped, and a language without a folder yields no rows. Files
    are listed and read on the executors, unless only Spark's readers support the file system.
    """
    require_folder(spark, root)
    if not arrow_can_open(spark, root):
        return _scan_through_hadoop(spark, root, languages, extension)
    return read_listed_files(
        _list_corpus(spark, root, languages, extension), root, by_line=True
    )


def scan_books(
    spark: SparkSession, root: str, languages: Sequence[str] = DEFAULT_LANGUAGES
) -> tuple[DataFrame, DataFrame | None]:
    """Scan the corpus as two DataFrames: large books by line, and small books as one row each.

    If only Spark's readers support the file system, all books are read by line and the second
    result is ``None``. The columns match ``scan_corpus``.
    """
    require_folder(spark, root)
    if not arrow_can_open(spark, root):
        return scan_corpus(spark, root, languages), None
    files = _list_corpus(spark, root, languages, BOOK_EXTENSION)
    is_large = F.col("size_bytes") > TEXT_BYTES_PER_ROW
    lines = read_listed_files(files.filter(is_large), root, by_line=True)
    return lines, read_listed_files(files.filter(~is_large), root)


def _list_corpus(
    spark: SparkSession, root: str, languages: Sequence[str], extension: str | None
) -> DataFrame:
    files = select_documents(
        list_language_folders(spark, root, languages), languages, extension
    )
    return materialize(files.filter(~F.col("file_name").endswith("._COPYING_")))


def _scan_through_hadoop(
    spark: SparkSession, root: str, languages: Sequence[str], extension: str | None
) -> DataFrame:
    folders = [f"{root}/{lang}" for lang in dict.fromkeys(languages)]
    input_paths = [escape_glob(folder) for folder in folders if exists(spark, folder)]

    def read(fmt: str, text: Column) -> DataFrame:
        return _add_source_columns(
            spark.read.load(input_paths, fmt, **_CORPUS_OPTIONS), root, text
        )

    lines = read("text", F.make_valid_utf8("value"))
    if extension != BOOK_EXTENSION:
        has_codec_ext = F.col("file_name").rlike(_CODEC_EXTENSION)
        raw_lines = read(
            "binaryFile", F.explode(split_lines(decode_utf8(F.col("content"))))
        )
        lines = lines.filter(~has_codec_ext).unionByName(
            raw_lines.filter(has_codec_ext)
        )
    return select_documents(lines, languages, extension)


def log_new_files(
    spark: SparkSession,
    root: str,
    log: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append new files to the ``log`` table, in part files of up to ``files_per_batch`` rows."""
    require_folder(spark, root)
    make_folder(spark, log)
    logged_files = spark.read.schema(_ARRIVALS).parquet(escape_glob(log))
    all_files = list_language_folders(spark, root, languages).select(
        *logged_files.columns
    )
    with scratch_scope(spark):
        new_files = materialize(
            all_files.join(logged_files.hint("merge"), list(FILE), "left_anti")
        )
        if num_partitions := -(-new_files.count() // files_per_batch):
            writer = new_files.repartition(num_partitions).write.option(
                "maxRecordsPerFile", files_per_batch
            )
            writer.mode("append").parquet(log)


def read_corpus_stream(
    spark: SparkSession,
    root: str,
    log: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``lang, file_name, size_bytes`` once per file. Files must be added atomically.

    The stream reads the part files of ``log`` rather than the corpus, because Spark's file source
    tracks every path it has seen on the driver. Existing files are logged immediately, and later
    ones on each call to ``log_new_files``.
    """
    log_new_files(spark, root, log, languages, files_per_batch)
    reader = spark.readStream.schema(_ARRIVALS).option("maxFilesPerTrigger", 1)
    return reader.option("maxFileAge", "100000d").parquet(escape_glob(log))


def scan_stop_lists(
    spark: SparkSession, root: str, languages: Sequence[str] = DEFAULT_LANGUAGES
) -> DataFrame:
    """Return ``lang, word`` for each line of the stop lists, lowercased but not trimmed."""
    files = require_stop_lists(spark, root, languages)
    reader = spark.read.format("text").options(**PLAIN_LOCAL_FILES)
    file_name = paths.unquote(F.col("_metadata.file_name"))
    return reader.load([escape_glob(file) for file in files]).select(
        F.regexp_replace(file_name, r"\.txt\z", "").alias("lang"),
        F.lower(F.make_valid_utf8("value")).alias("word"),
    )


def require_stop_lists(
    spark: SparkSession, root: str, languages: Sequence[str]
) -> list[str]:
    """Return the stop list paths. Raise if one is missing, as stop words would top the ranking."""
    files = [f"{root}/{lang}.txt" for lang in dict.fromkeys(languages)]
    missing = [file for file in files if not exists(spark, file)]
    if missing:
        raise FileNotFoundError(f"missing stop lists: {', '.join(missing)}")
    return files


def require_folder(spark: SparkSession, root: str) -> None:
    """Raise if the corpus root does not exist, which usually means the path is wrong."""
    if not exists(spark, root):
        raise FileNotFoundError(f"no corpus folder at {root}")


def _add_source_columns(df: DataFrame, root: str, text: Column) -> DataFrame:
    """Filter to files exactly two levels below ``root`` and add source file metadata columns."""
    root_path = urlsplit(to_absolute_uri(df.sparkSession, root)).path
    depth = root_path.rstrip("/").count("/") + 2
    uri = F.col("_metadata.file_path")
    return df.filter(
        uri.rlike(rf"\A[^/]++(?://[^/]*+)?(?:/[^/]++){{{depth}}}\z")
    ).select(
        paths.unquote(paths.folder_name(uri)).alias("lang"),
        paths.unquote(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        text.alias("text"),
    )
