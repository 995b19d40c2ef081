"""Test the vectorised tokenizer against equivalent regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglot.llm.words import WHITESPACE_BYTES, TokenizedTexts, pieces
from tests.llm.support import ascii_lower, words

TEXTS_STRATEGY = st.lists(
    st.text("aZ9 \t\n\x00,_Éß\u00a0\u212a𝒜", max_size=12), max_size=6
)


def split(tokenized):
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_and_whitespace_tokenization_match_regex(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert split(TokenizedTexts(sliced)) == [words(text) for text in texts]
    whitespace_tokens = [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for text in texts
    ]
    assert split(TokenizedTexts(sliced, WHITESPACE_BYTES)) == whitespace_tokens


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_offsets_count_code_points(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    positions = np.arange(len(tokenized.codes))
    spans = zip(tokenized.text_numbers, *tokenized.char_spans(positions, positions + 1))
    assert [
        ascii_lower(texts[text_idx][start:end]) for text_idx, start, end in spans
    ] == sum(split(tokenized), [])


def test_chunks_cover_all_texts_within_size_limit():
    texts = pa.array(["ab", "cd", "", "much too long", "e"])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in pieces(texts, 4)]
    assert chunks == [["ab", "cd", ""], ["much too long"], ["e"]]
