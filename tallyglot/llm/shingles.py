"""Word shingle sets, stored as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglot.llm.columns import sanitize_text
from tallyglot.llm.words import WHITESPACE_BYTES, TokenizedTexts, pieces

_SHINGLE_SET_SCHEMA = "digest binary, n_shingles long, shingles array<long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(
    text: Column | str, shingle_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a struct of ``digest`` (a 128-bit hash of the set), ``n_shingles`` and ``shingles``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_size``
    words produces one shingle, and a text with no words produces none. ``shingles`` contains only
    the hashes in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    @F.arrow_udf(_SHINGLE_SET_SCHEMA)
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in pieces(texts):
                sets = _build_shingle_sets(
                    TokenizedTexts(texts[text_slice], WHITESPACE_BYTES), shingle_size
                )
                sampled = [
                    hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
                ]
                columns = [
                    pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(sampled, pa.list_(pa.int64())),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["digest", "n_shingles", "shingles"]
                )

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses it.
    return compute_shingles.asNondeterministic()(sanitize_text(text))


def _build_shingle_sets(words: TokenizedTexts, shingle_size: int) -> list[np.ndarray]:
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    remaining_words = words.bounds[words.text_numbers + 1] - np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(shingle_size):
        hashes += np.roll(word_hashes, -offset) * (remaining_words > offset)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    shingle_counts = np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    sets = []
    for start, count in zip(words.bounds.tolist(), shingle_counts.tolist()):
        sorted_hashes = np.sort(hashes[start : start + count].view(np.int64))
        is_first = np.ones(count, bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first])
    return sets
