"""Vectorized tokenization of Arrow string columns, without a Python loop over the words."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WHITESPACE_BYTES = b" \t\n\v\f\r"

# Tasks process about this much text at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 2 << 20
# With Spark's default of 64 MB per batch, an executor uses several times that memory per core.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets, inverting ``strings_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pieces(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each within ``max_bytes`` or holding a single text."""
    _, offsets = strings_to_buffers(texts)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


class TokenizedTexts:
    """Non-null texts tokenized into one flat sequence of words, with A-Z lowercased.

    Word ``i`` of the sequence is ``vocabulary[codes[i]]``. Text ``t`` has ``counts[t]`` words, from
    ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = NON_ALPHANUMERIC_BYTES):
        self._data, self._offsets = strings_to_buffers(texts)
        raw = self._data.tobytes()
        flags = raw.translate(bytes(byte not in separators for byte in range(256)))
        in_word = np.frombuffer(flags, bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self._offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self._separators = separators
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as a string array, which is cheaper than dictionary-encoding them."""
        word_bytes = self._data.tobytes().translate(
            bytes(range(256)).lower(), self._separators
        )
        return buffers_to_strings(
            word_bytes, lengths_to_offsets(self._ends - self._starts)
        )

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words, in order of first occurrence."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.bincount(self.text_numbers, values, len(self.counts)).astype(
            np.float64
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each maximal run of ``mask``-selected words within a text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def char_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based code point offsets within their own texts."""
        text_starts = self._chars_before(self._offsets[self.text_numbers[starts]])
        return (
            self._chars_before(self._starts[starts]) - text_starts,
            self._chars_before(self._ends[ends - 1]) - text_starts,
        )

    def _chars_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings().dictionary_encode()

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._data & 0xC0 == 0x80)
