"""Vectorized lookup of Arrow word columns in a large vocabulary."""

import numpy as np
import pyarrow as pa

from tallyglot.llm.words import strings_to_buffers

UNKNOWN_WORD_ID = 0
_MAX_KEY_BYTES = 15
_WORDS_PER_BATCH = 1 << 15
# Row ``n`` is a bitmask that keeps the first ``n`` of 16 bytes.
_MASKS = (255 * np.tri(17, 16, -1, np.uint8)).view(np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lexicon:
    """Maps distinct, non-null ``words`` to ids from 1. Earlier words are slightly faster to look up.

    Words of up to 15 bytes are stored verbatim as keys in a linear-probing hash table, so hash
    collisions never cause false matches. The few longer words are stored in a dict.
    """

    def __init__(self, words: pa.Array):
        keys, is_long = _keys(words)
        self._keys = np.insert(keys, UNKNOWN_WORD_ID, 0, axis=0)
        self._bits = (3 * len(words) + 1).bit_length()
        self._table = np.full(1 << self._bits, UNKNOWN_WORD_ID, np.int32)
        long_indices = np.flatnonzero(is_long)
        self._long = dict(
            zip(words.take(long_indices).to_pylist(), (long_indices + 1).tolist())
        )
        pending_ids = np.flatnonzero(~is_long)[::-1] + 1
        slots = self._slots(self._keys).take(pending_ids)
        while len(pending_ids):
            is_free = self._table.take(slots) == UNKNOWN_WORD_ID
            self._table[slots[is_free]] = pending_ids[is_free]
            collided = self._table.take(slots) != pending_ids
            pending_ids = pending_ids[collided]
            slots = (slots[collided] + 1) % len(self._table)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the id of each of the non-null ``words``, or ``UNKNOWN_WORD_ID`` if not found."""
        word_ids = np.empty(len(words), np.int32)
        is_long = np.empty(len(words), bool)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            keys, is_long[batch_slice] = _keys(words[batch_slice])
            word_ids[batch_slice] = self._find(keys)
        long_words = words.filter(is_long).dictionary_encode()
        long_ids = [
            self._long.get(word, UNKNOWN_WORD_ID)
            for word in long_words.dictionary.to_numpy(False)
        ]
        word_ids[is_long] = np.array(long_ids, np.int32).take(
            long_words.indices.to_numpy()
        )
        return word_ids

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        word_ids = self._table.take(slots)
        unresolved = np.flatnonzero(self._is_other(word_ids, keys))
        while len(unresolved):
            slots[unresolved] += 1
            word_ids[unresolved] = probed_ids = self._table.take(
                slots.take(unresolved), mode="wrap"
            )
            unresolved = unresolved[
                self._is_other(probed_ids, keys.take(unresolved, axis=0))
            ]
        return word_ids

    def _is_other(self, word_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        difference = self._keys.take(word_ids, axis=0) ^ keys
        return ((difference[:, 0] | difference[:, 1]) != 0) & (
            word_ids != UNKNOWN_WORD_ID
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32 ^ keys[:, 1]) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._bits)).view(np.int64)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and length into two integers, and flag longer words."""
    data, offsets = strings_to_buffers(words)
    lengths = np.minimum(np.diff(offsets), _MAX_KEY_BYTES + 1)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(data) + 1, "V16", padded, strides=(1,))
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, _MAX_KEY_BYTES] = lengths
    return keys, lengths > _MAX_KEY_BYTES
