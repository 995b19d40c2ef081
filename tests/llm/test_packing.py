"""Compare sequence packing with tokenizing each document individually."""

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyglot.llm.packing import assemble_sequences, pack_documents
from tallyglot.llm.token_ids import DEFAULT_TOKENIZER, Encoder, read_tokenizer
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u2003\u3000",
    " ",
    "the",
    "'s",
    "'",
    "à",
    "42",
    "?!",
    "𝒜",
]
FRAGMENTS += ["<|endoftext|>", "\x00", "e\u0301"]


@cache
def tokenizers(name=DEFAULT_TOKENIZER):
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return Tokenizer.from_str(definition), Encoder(definition)


def encode_text(text, name=DEFAULT_TOKENIZER):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_distinct_word_encoding_matches_reference_tokenizer(name, texts):
    encoded = tokenizers(name)[1].encode(pa.array(texts, pa.string()))
    actual = [
        token_ids.tolist()
        for _, ids, offsets in encoded
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [encode_text(text, name) for text in texts]


@pytest.mark.parametrize(("size", "longest"), [(16, 50), (2048, 400_000)])
def test_sequences_are_full_and_round_trip_every_document(
    shuffling_spark, size, longest
):
    rng = random.Random(3)
    rows = [
        (i, " ".join(generate_random_words(rng, rng.randrange(30)))) for i in range(40)
    ]
    rows += [(40, None), (41, ""), (None, "nameless"), rows[5]]
    rows += [(42, " ".join(generate_random_words(rng, longest)))]
    documents_df = with_conflicting_columns(
        create_documents_df(shuffling_spark, rows, partitions=3)
    )
    packed_df = pack_documents(documents_df, sequence_tokens=size)
    sequences = sorted(assemble_sequences(packed_df, size, padding_id=7).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {size}

    restored = []
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for segment in sequence.boundaries:
            if not segment.start:
                restored.append((segment.doc_id, []))
            doc_id, doc_tokens = restored[-1]
            assert (segment.doc_id, segment.start, segment.offset) == (
                doc_id,
                len(doc_tokens),
                offset,
            )
            doc_tokens += ids[offset : offset + segment.length]
            offset += segment.length
        assert ids[offset:] == [7] * (size - sequence.n_tokens)
    expected = Counter((doc_id, *encode_text(text), 1) for doc_id, text in rows)
    assert Counter((doc_id, *ids) for doc_id, ids in restored) == expected
    assert dict(packed_df.select("doc_id", "doc_tokens").collect()) == {
        i: len(d) for i, d in restored
    }


def test_empty_table_has_no_sequences(spark):
    assert assemble_sequences(pack_documents(create_documents_df(spark, []))).isEmpty()
