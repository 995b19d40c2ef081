"""Authorship attribution by cosine similarity between book and author word counts.

Every author uses the common words, so joining on word would pair every book with every author.
Instead, books and authors are written once as shards. Each task multiplies a book shard by each
author shard in turn, over the full vocabulary, and keeps only the most similar author per book.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.operators.authors import AUTHOR_KEY
from tallyglot.operators.counting import sum_counts
from tallyglot.operators.joins import attach
from tallyglot.operators.library import BOOK
from tallyglot.operators.shards import Shards, store_shards
from tallyglot.runtime.scratch import materialize

COMMON_WORDS = 1000
VECTORS_PER_BLOCK = 1024


def drop_bylines(lines_df: DataFrame) -> DataFrame:
    """Drop lines whose text equals their book's ``author`` or ``title``."""
    text = F.col("text")
    return lines_df.filter(
        ~text.eqNullSafe(F.col("author")) & ~text.eqNullSafe(F.col("title"))
    )


def split_train_test(
    books_df: DataFrame, book_counts_df: DataFrame, min_books: int = 3
) -> DataFrame:
    """Return ``book_id, lang, author, is_training`` for each book that has word counts.

    The latest book of each author with at least ``min_books`` books is held out for testing.
    Books without an author are excluded from training.
    """
    nonempty_df = books_df.join(book_counts_df.select("book_id").distinct(), "book_id")
    nonempty_df = materialize(nonempty_df.select(*BOOK, "author", "added_at"))
    latest_book_id = F.max(F.struct("added_at", "book_id"))["book_id"]
    holdout_df = nonempty_df.groupBy(*AUTHOR_KEY).agg(
        F.when(F.count("*") >= min_books, latest_book_id).alias("held_out")
    )
    is_training = F.col("author").isNotNull() & ~F.col("book_id").eqNullSafe(
        F.col("held_out")
    )
    joined_df = attach(
        nonempty_df, holdout_df, AUTHOR_KEY, spread_by=["book_id"], how="left"
    )
    return joined_df.select(
        "book_id", "lang", "author", is_training.alias("is_training")
    )


def train(book_counts_df: DataFrame, labeled_books_df: DataFrame) -> DataFrame:
    """Sum the labeled books' word counts by author into the model, ``lang, author, word, n``."""
    authors_df = labeled_books_df.select("book_id", "author")
    return sum_counts(
        attach(book_counts_df, authors_df, ["book_id"], spread_by=["word"]), AUTHOR_KEY
    )


def predict(
    model_df: DataFrame,
    book_counts_df: DataFrame,
    common_words: int = COMMON_WORDS,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``book_id, predicted_author`` for books whose language has an author in the model.

    Both inputs should be materialized. Ties go to the author whose name sorts first. Words shared
    by many books and authors are multiplied as dense matrices, ``common_words`` at a time.
    """
    authors = _build_shards(model_df, AUTHOR_KEY, block_size)
    books = _build_shards(book_counts_df, BOOK, block_size)
    load_authors = authors.load
    load_books = books.load

    def find_nearest_authors(book_shard, lang_no, num_shards):
        best_scores = np.full(len(book_shard.items), -1.0)
        best_names = np.full(len(book_shard.items), "", object)
        for author_shard in filter(
            None, (load_authors(lang_no, shard) for shard in range(num_shards))
        ):
            similarity, _ = book_shard.products(
                author_shard, dense_features=common_words
            )
            similarity /= np.sqrt(
                np.bincount(author_shard.slots, author_shard.weights**2)
            )
            scores = similarity.max(axis=1)
            names = author_shard.items[similarity.argmax(axis=1)]
            is_better = (scores > best_scores) | (
                (scores == best_scores) & (names < best_names)
            )
            best_scores[is_better], best_names[is_better] = (
                scores[is_better],
                names[is_better],
            )
        return pa.record_batch(
            {"book_id": book_shard.items, "predicted_author": best_names}
        )

    def predict_partition(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            if book_shard := load_books(row["lang_no"], row["shard"]):
                yield find_nearest_authors(book_shard, row["lang_no"], row["shards"])

    shards_df = books.listing().join(authors.languages.select("lang", "shards"), "lang")
    schema = (
        f"book_id {dict(book_counts_df.dtypes)['book_id']}, predicted_author string"
    )
    return shards_df.repartition(books.tasks).mapInArrow(predict_partition, schema)


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute per-language prediction accuracy over the books with a known ``author``."""
    num_correct = F.count_if(F.col("author") == F.col("predicted_author"))
    return (
        predictions_df.filter(F.col("author").isNotNull())
        .groupBy("lang")
        .agg(
            F.count("*").alias("held_out"),
            num_correct.alias("correct"),
            (num_correct / F.count("*")).alias("accuracy"),
        )
    )


def _build_shards(
    counts_df: DataFrame, key_cols: tuple[str, str], block_size: int
) -> Shards:
    entries_df = counts_df.select(*key_cols, "word", "n").toDF(
        "lang", "item", "feature", "weight"
    )
    sizes_df = counts_df.groupBy(*key_cols).agg(F.count("*").alias("entries"))
    return store_shards(entries_df, sizes_df, block_size)
