"""Generate reports from books stored in one directory per language."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.text import BYTE_ORDER_MARK
from tallyglot.operators import ranking
from tallyglot.operators.counting import RARE_COUNT_THRESHOLD, count_words, sum_counts
from tallyglot.operators.ranking import DEFAULT_TOP_K
from tallyglot.runtime.scratch import materialize, scratch_scope
from tallyglot.runtime.session import run_concurrently
from tallyglot.sources import reports
from tallyglot.sources.folders import (
    DEFAULT_LANGUAGES,
    FILE,
    scan_books,
    scan_corpus,
    scan_stop_lists,
)

# Subdirectories of a job's output directory.
FREQUENCY = "frequency"
RANKED = "ranked"
COMBINED = "combined"

MODES = ("top", "rare")


@dataclass(frozen=True)
class Corpus:
    """Input directories for books and stop lists, and the languages to read."""

    books_dir: str
    stop_lists_dir: str
    languages: Sequence[str] = DEFAULT_LANGUAGES


def count_book_words(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Return ``lang, file_name, word, n`` per book. Only the words of long books are shuffled."""
    lines, short_books = scan_books(spark, corpus.books_dir, corpus.languages)
    return count_words(lines, FILE, whole_texts=short_books)


def write_language_reports(
    spark: SparkSession,
    corpus: Corpus,
    output_dir: str,
    mode: str = "top",
    *,
    k: int = DEFAULT_TOP_K,
    below: int = RARE_COUNT_THRESHOLD,
) -> None:
    """Write a frequency file per book and a ranking of the non-stop words per language.

    Mode ``top`` ranks the ``k`` most frequent words. Mode ``rare`` ranks every word seen fewer than
    ``below`` times; that is most of a vocabulary, so the report may span several part files. The
    books are read once, and the results overwrite ``frequency`` and ``ranked`` in ``output_dir``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    stop_words = scan_stop_lists(spark, corpus.stop_lists_dir, corpus.languages)

    def write_frequencies() -> None:
        path = f"{output_dir}/{FREQUENCY}"
        reports.write_frequency_report(
            counts, path, FILE, single_file=True, mostly_adjacent=True
        )

    def write_rankings() -> None:
        totals = sum_counts(counts, ["lang"])
        path = f"{output_dir}/{RANKED}"
        if mode == "top":
            ranked = ranking.top_content_words(totals, stop_words, k)
            reports.write_ranked_report(ranked, path, ["lang"], single_file=True)
        else:
            rare_words = ranking.rare_content_words(totals, stop_words, below)
            reports.write_ranking(rare_words, path, ["lang"])

    with scratch_scope(spark):
        counts = materialize(count_book_words(spark, corpus))
        run_concurrently(spark, write_frequencies, write_rankings)


def write_corpus_report(
    spark: SparkSession,
    corpus: Corpus,
    output_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    extension: str | None = None,
    single_file: bool = False,
) -> None:
    """Combine all languages, then write one frequency list and one top ``k`` for the whole corpus.

    The ranking excludes the stop words of every language. All files are read unless ``extension``
    is given. The results overwrite ``combined``, ``frequency`` and ``ranked`` in ``output_dir``.
    """
    stop_words = scan_stop_lists(spark, corpus.stop_lists_dir, corpus.languages)
    lines = scan_corpus(spark, corpus.books_dir, corpus.languages, extension)
    combined = combine_corpus(lines, f"{output_dir}/{COMBINED}")

    def write_frequencies() -> None:
        reports.write_frequency_report(
            counts, f"{output_dir}/{FREQUENCY}", single_file=single_file
        )

    def write_ranking() -> None:
        ranked = ranking.top_pooled_words(counts, stop_words, k)
        reports.write_ranked_report(ranked, f"{output_dir}/{RANKED}", single_file=True)

    with scratch_scope(spark):
        counts = materialize(count_words(combined))
        run_concurrently(spark, write_frequencies, write_ranking)


def combine_corpus(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with all lines as one text dataset and read it back."""
    # Readers strip a byte-order mark (BOM) at the start of a file. If the first line of a
    # partition really begins with that character, prepend a second BOM to preserve it.
    is_first_in_partition = F.monotonically_increasing_id() % (1 << 33) == 0
    needs_bom = is_first_in_partition & F.col("text").startswith(BYTE_ORDER_MARK)
    text = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), "text")).otherwise(
        F.col("text")
    )
    reports.write_lines(lines.select(text), path)
    return reports.read_report(lines.sparkSession, path).withColumnRenamed(
        "line", "text"
    )
