"""Pure-Python reference implementations of tokenization and word counts, independent of Spark."""

from collections import Counter, defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq
import regex


def words(text):
    return [token.lower() for token in regex.findall(r"\p{L}+", text or "")]


def sort_by_frequency(counts):
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))


def build_normalized_matrix(vectors):
    """Build a matrix with one L2-normalized row per feature-to-weight mapping."""
    feature_index = {feature: i for i, feature in enumerate(set().union(*vectors))}
    matrix = np.zeros((len(vectors), len(feature_index)))
    for row, vector in zip(matrix, vectors):
        row[[feature_index[feature] for feature in vector]] = list(vector.values())
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


class ReferenceCorpus:
    def __init__(self, data_dir):
        def read_rows(table_name):
            return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()

        self.books = {book["book_id"]: book for book in read_rows("books")}
        self.lines = [
            line for line in read_rows("book_lines") if line["book_id"] in self.books
        ]
        self.stop_words = defaultdict(set)
        for row in read_rows("stop_words"):
            if row["entry"] is not None:
                self.stop_words[row["lang"]].add(row["entry"].lower())

    def count(self, lines):
        """Count words by language and book, omitting books with no words."""
        counts = defaultdict(lambda: defaultdict(Counter))
        for line in lines:
            if tokens := words(line["text"]):
                counts[self.books[line["book_id"]]["lang"]][line["book_id"]].update(
                    tokens
                )
        return counts

    @cached_property
    def book_counts(self):
        return self.count(self.lines)

    @cached_property
    def totals(self):
        return {
            lang: sum(counts_by_book.values(), Counter())
            for lang, counts_by_book in self.book_counts.items()
        }

    def content(self, lang, counts):
        return {
            word: n for word, n in counts.items() if word not in self.stop_words[lang]
        }


@cache
def library(data_dir):
    return ReferenceCorpus(data_dir)
