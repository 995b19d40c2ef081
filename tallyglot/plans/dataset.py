"""Input tables and shared preprocessing steps for the built-in queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyglot.jobs.folder_reports import Corpus
from tallyglot.operators.counting import count_words
from tallyglot.operators.library import BOOK, join_book_catalog
from tallyglot.operators.stop_lists import normalize_entries
from tallyglot.runtime.scratch import materialize, new_scratch_path
from tallyglot.runtime.session import run_concurrently
from tallyglot.sources.file_trees import unpack_files, unpack_stop_lists
from tallyglot.sources.tables import read_table, repartition_if_small


@dataclass
class Dataset:
    """Provides access to the Parquet tables in ``data_dir`` and a query's output directory."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None

    @cached_property
    def output(self) -> str:
        """The output path: ``output_dir`` if set, otherwise a scratch directory."""
        return self.output_dir or new_scratch_path(self.spark, "output")

    @cached_property
    def languages(self) -> list[str]:
        """The language folder names to read, collected from a small config table."""
        return sorted(row.lang for row in self.table("languages").collect())

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def stop_words(self) -> DataFrame:
        """Return the lowercased stop words for all languages."""
        return normalize_entries(self.table("stop_words"))

    def files(self) -> DataFrame:
        """Return the folder corpus, one row per file."""
        return repartition_if_small(self.table("corpus_files"), ["file_path"])

    def all_lines(self) -> DataFrame:
        """Return all library lines, including those of books missing from the catalog."""
        return repartition_if_small(self.table("book_lines"), ["book_id", "line_no"])

    def lines(self, *book_columns: str) -> DataFrame:
        """Return the lines of cataloged books, with ``lang`` and the given catalog columns."""
        return join_book_catalog(self.all_lines(), self.table("books"), *book_columns)

    def totals(self) -> DataFrame:
        """Return word counts per language."""
        return count_words(self.lines(), ["lang"])

    def book_counts(self) -> DataFrame:
        """Return word counts per book."""
        return count_words(self.lines(), BOOK)

    def stored_totals(self) -> DataFrame:
        """Materialize ``totals`` for operators that read it more than once."""
        return materialize(self.totals())

    def stored_book_counts(self) -> DataFrame:
        """Materialize ``book_counts`` for operators that read it more than once."""
        return materialize(self.book_counts())

    def unpack_books(self) -> str:
        """Write the corpus files to a scratch directory tree and return its root."""
        root = new_scratch_path(self.spark, "books")
        unpack_files(self.table("corpus_files"), root)
        return root

    def unpack_stop_lists(self) -> str:
        """Write one stop-list file per configured language and return their directory."""
        root = new_scratch_path(self.spark, "stop-lists")
        unpack_stop_lists(self.table("stop_words"), self.languages, root)
        return root

    def unpack_corpus(self) -> Corpus:
        """Write the books and stop lists in the directory layout the folder jobs expect."""
        root_dirs = run_concurrently(
            self.spark, self.unpack_books, self.unpack_stop_lists
        )
        return Corpus(*root_dirs, self.languages)
