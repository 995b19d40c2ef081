"""Inverted index from each non-stop word to the books and lines that contain it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div
from tallyglot.functions.text import words
from tallyglot.operators.joins import semi_join, anti_join
from tallyglot.operators.library import estimate_text_partitions
from tallyglot.operators.stop_lists import remove_stop_words
from tallyglot.runtime.scratch import materialize, scratch_scope
from tallyglot.sources.tables import read_output_table, write_table

LINES_PER_PAGE = 1 << 16
INDEX_SCHEMA = "lang string, word string, book_id bigint, page bigint, n bigint, line_nos array<bigint>"


def write_word_index(lines: DataFrame, stop_words: DataFrame, path: str) -> None:
    """Write the index, partitioned by language and sorted by word so lookups can skip data.

    Each row covers one page of a book's lines, which bounds row size regardless of book length.
    """
    with scratch_scope(lines.sparkSession):
        postings = materialize(remove_stop_words(_build_postings(lines), stop_words))
        write_table(postings.orderBy("lang", "word", "book_id", "page"), path, ["lang"])


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index as ``word, book_id, lang, n, line_nos``.

    Filters on language and word are pushed down to the file scan. Only the postings of multi-page
    books need to be merged.
    """
    postings = read_output_table(spark, path, INDEX_SCHEMA, ["lang"])
    multi_page_books = materialize(
        postings.filter("page != 0").select("book_id").distinct()
    )
    merged = (
        semi_join(postings, multi_page_books, ["book_id"])
        .groupBy("word", "book_id", "lang")
        .agg(
            F.sum("n").alias("n"),
            F.flatten(F.sort_array(F.collect_list("line_nos"))).alias("line_nos"),
        )
    )
    return (
        anti_join(postings, multi_page_books, ["book_id"])
        .select(*merged.columns)
        .union(merged)
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    """Build the index rows, partitioning by page to avoid shuffling individual tokens."""

    def invert_pages(pages: pa.Table) -> pa.Table:
        sort_order = [(name, "ascending") for name in ("book_id", "lang", "line_no")]
        pages = pages.sort_by(sort_order).combine_chunks()
        keys = pages.select(["lang", "book_id", "page"])
        key_codes = [
            pc.index_in(key, pc.unique(key)).to_numpy() for key in keys.columns
        ]
        page_ids = np.cumsum(np.diff(key_codes, prepend=-1).any(axis=0))
        encoded_words = pages["words"].chunk(0).flatten().dictionary_encode()
        row_indices = pc.list_parent_indices(pages["words"]).to_numpy()
        posting_ids = (
            page_ids[row_indices] * len(encoded_words.dictionary)
            + encoded_words.indices.to_numpy()
        )
        sort_order = np.argsort(posting_ids, kind="stable")
        posting_ids = posting_ids[sort_order]
        row_indices = row_indices[sort_order]
        is_posting_start = np.diff(posting_ids, prepend=-1) > 0
        posting_starts = np.flatnonzero(is_posting_start)
        line_nos = pages["line_no"].chunk(0).take(row_indices)
        line_codes = pc.index_in(
            pages["line_no"], pc.unique(pages["line_no"])
        ).to_numpy()[row_indices]
        is_new_line = is_posting_start | (np.diff(line_codes, prepend=-1) != 0)
        line_indices = np.flatnonzero(is_new_line & line_nos.is_valid().to_numpy(False))
        offsets = np.searchsorted(
            line_indices, np.append(posting_starts, len(row_indices))
        ).astype(np.int32)
        return (
            keys.take(row_indices[posting_starts])
            .add_column(
                1,
                "word",
                encoded_words.take(sort_order[posting_starts]).dictionary_decode(),
            )
            .append_column(
                "n", pa.array(np.diff(posting_starts, append=len(row_indices)))
            )
            .append_column(
                "line_nos",
                pa.ListArray.from_arrays(offsets, line_nos.take(line_indices)),
            )
        )

    num_partitions = estimate_text_partitions(lines)
    id_casts = {name: F.col(name).cast("long") for name in ("book_id", "line_no")}
    return (
        lines.filter(F.col("text") != "")
        .withColumns(id_casts)
        .withColumn("page", floor_div(F.col("line_no"), LINES_PER_PAGE))
        .fillna({"page": 0})
        .withColumn(
            "portion", F.pmod(F.xxhash64("book_id", "page"), F.lit(4 * num_partitions))
        )
        .repartition(num_partitions, "portion")
        .select(
            "portion",
            "lang",
            "book_id",
            "page",
            "line_no",
            words("text").alias("words"),
        )
        .groupBy("portion")
        .applyInArrow(invert_pages, INDEX_SCHEMA)
    )
