"""Encode Arrow text columns as token IDs using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyglot.llm.words import (
    lengths_to_offsets,
    pieces,
    buffers_to_strings,
    strings_to_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_WORDS_PER_CALL = 256
_BYTES_PER_BATCH = 256 << 10

# Possible last bytes of a UTF-8 whitespace character. U+180E was whitespace in older Unicode.
_MAY_END_WHITESPACE = np.zeros(256, bool)
_MAY_END_WHITESPACE[
    [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace() or c == 0x180E]
] = 1


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Batch encoder that gives the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges a word with the whitespace after it. For such tokenizers, texts are
    split at word ends and each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode non-null ``texts``, yielding each slice with its token IDs and per-text offsets."""
        slices = list(pieces(texts))
        if self._token_bytes is None or not slices:
            yield from (
                (text_slice, *self._encode_whole(texts[text_slice]))
                for text_slice in slices
            )
            return
        chunks, word_counts = zip(
            *(_pretokenize(texts[text_slice]) for text_slice in slices)
        )
        words = pa.chunked_array(chunks).dictionary_encode()
        del chunks
        pa.default_memory_pool().release_unused()
        distinct_words = (
            words.chunk(0).dictionary if len(words) else pa.array([], pa.string())
        )
        ids_by_word = self._encode_words(distinct_words)
        text_offsets = lengths_to_offsets(np.concatenate(word_counts))
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        for text_slice in slices:
            offsets = text_offsets[text_slice.start : text_slice.stop + 1]
            ids = ids_by_word.take(word_indices[offsets[0] : offsets[-1]].to_numpy())
            yield text_slice, ids.values.to_numpy(), ids.offsets.to_numpy()[
                offsets - offsets[0]
            ]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated batches, then split the IDs per word by byte length."""
        data, offsets = strings_to_buffers(words)
        is_batch_start = ~_word_end_mask(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(buffers_to_strings(data, offsets[is_batch_start]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.uint32)
            for text_slice in pieces(texts, _BYTES_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading whitespace, and the word count of each text."""
    data, text_offsets = strings_to_buffers(texts)
    is_boundary = _word_end_mask(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = buffers_to_strings(data, word_offsets).cast(pa.string())
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or newline definitely follows a word."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    ) & ~_MAY_END_WHITESPACE[data[:-1]]
    return is_word_end


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, or ``None`` if per-word encoding is unsupported."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    can_encode_per_word = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens.values())
        and all(
            token.content.split() == [token.content] for token in added_tokens.values()
        )
    )
    if not can_encode_per_word:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths
