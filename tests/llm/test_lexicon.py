"""Compare vectorized word lookup with a plain dict lookup, using synthetic words."""

import random

import pyarrow as pa
import pytest

from tallyglot.llm.lexicon import UNKNOWN_WORD_ID, Lexicon


def assert_matches_dict_lookup(vocabulary, query_words):
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
    actual = Lexicon(pa.array(vocabulary, pa.large_string())).numbers(
        pa.array(["skipped", *query_words])[1:]
    )
    assert actual.tolist() == [
        word_to_id.get(word, UNKNOWN_WORD_ID) for word in query_words
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 21, 85, 20_000])
def test_looks_up_known_and_unknown_words_of_varying_length(size):
    rng = random.Random(size)
    query_words = [
        "".join(rng.choices("abß語", k=rng.randint(1, 14))) for _ in range(60_000)
    ]
    assert_matches_dict_lookup(rng.sample(sorted(set(query_words)), size), query_words)


def test_distinguishes_words_that_differ_only_in_suffix():
    query_words = [
        "x" * length + suffix for length in range(40) for suffix in ("", "a", "\0")
    ]
    assert_matches_dict_lookup(query_words[::2], query_words)
    assert_matches_dict_lookup(query_words[1::2], query_words)


def test_probing_wraps_around_hash_table():
    for trial in range(200):
        query_words = [f"t{trial}w{i}" for i in range(20)]
        assert_matches_dict_lookup(query_words[:10], query_words)


def test_empty_input_returns_no_ids():
    assert_matches_dict_lookup(["a"], [])
