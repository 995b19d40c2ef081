"""Test decontamination against a brute-force n-gram search, using synthetic texts."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglot.llm.decontamination import (
    MatchLimits,
    find_contamination,
    remove_contamination,
)
from tallyglot.llm.suffix_automaton import SuffixAutomaton
from tallyglot.llm.tables import SCHEMAS
from tallyglot.runtime.session import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
    words,
)
from tests.support.frames import collect_sorted_rows

QUESTION = "Which of the three rivers reaches the sea first in spring?"
FILLER_TEXT = "plain words that no item has, " * 5


def create_benchmark_df(spark, rows):
    return create_local_df(spark, SCHEMAS["benchmark"], rows).coalesce(1)


def build_ngrams(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def brute_force_contamination(text, items, limits):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = limits.window_words(len(words(item)))
        item_ngrams = set(build_ngrams(words(item), size)) if size else ()
        for start, ngram in enumerate(build_ngrams(doc_words, size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 4)),
        max_size=4,
    ),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_automaton_finds_all_windows_with_items_and_longest_match(
    items_with_sizes, text
):
    items = [item for item, _ in items_with_sizes]
    automaton = SuffixAutomaton(items, [size for _, size in items_with_sizes])
    matches = list(automaton.windows_in(text))
    assert {
        (start, end, item)
        for start, end, window, _ in matches
        for item in automaton.items_with(window)
    } == {
        (start, start + size, item_index)
        for item_index, (item, size) in enumerate(items_with_sizes)
        for start, ngram in enumerate(build_ngrams(text, size))
        if ngram in build_ngrams(item, size)
    }
    all_ngrams = {
        ngram
        for item in items
        for size in range(10)
        for ngram in build_ngrams(item, size)
    }
    for _, end, _, match_length in matches:
        assert match_length == max(
            end - start for start in range(end) if tuple(text[start:end]) in all_ngrams
        )


@pytest.mark.parametrize(
    "limits",
    [MatchLimits(), MatchLimits(shard_chars=150), MatchLimits(12, min_coverage=0.5)],
)
def test_contamination_matches_brute_force_search(spark, limits):
    rng = random.Random(1)
    item_sizes = enumerate([3, 9, 10, 30, 40], 8)
    items = [
        (item_id, " ".join(generate_random_words(rng, size, 6)))
        for item_id, size in item_sizes
    ]
    items += [
        (2, items[3][1]),
        (2, "Lone"),
        (None, "no name"),
        (5, None),
        (6, "?!"),
        items[0],
    ]
    rows = [
        (None, "a lone word with NO name"),
        (1, None),
        (2, ""),
        (3, "lone"),
        (3, "lone"),
    ]
    for doc_id in range(4, 60):
        leaked_words = rng.choice(items[:5])[1].split()[
            rng.randrange(3) : rng.randrange(25)
        ]
        doc_words = [
            *generate_random_words(rng, 20, 7),
            *leaked_words,
            *generate_random_words(rng, rng.randrange(9), 7),
        ]
        rows.append((doc_id, rng.choice([" ", ",\n"]).join(doc_words).upper()))

    documents = with_conflicting_columns(create_documents_df(spark, rows))
    result = find_contamination(documents, create_benchmark_df(spark, items), limits)
    expected = [
        (doc_id, *brute_force_contamination(text, items, limits))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_locates_match_at_end_of_very_long_document(spark):
    text = "é " * 1_500_000 + QUESTION
    benchmark = create_benchmark_df(spark, [(7, QUESTION)])
    row = find_contamination(create_documents_df(spark, [(1, text)]), benchmark).first()
    assert (row.n_words, row.n_hit, row.longest_match) == (1_500_011, 11, 11)
    assert [text[span.start : span.end] for span in row.spans] == [QUESTION[:-1]]


@pytest.mark.parametrize("shard_chars", [10, 1000])
def test_removes_contaminated_spans_and_drops_unrecoverable_documents(
    spark, shard_chars
):
    rows = [
        (1, f"Größe {FILLER_TEXT}{QUESTION} Done."),
        (2, f"Mostly this: {QUESTION}"),
        (3, f"{FILLER_TEXT}blue {QUESTION} whale"),
        (4, FILLER_TEXT),
        (4, FILLER_TEXT),
        (5, None),
        (6, ""),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = create_benchmark_df(spark, [(1, "blue whale"), (2, QUESTION)])
    cleaned = remove_contamination(
        documents, benchmark, MatchLimits(shard_chars=shard_chars)
    )
    assert cleaned.dtypes == documents.dtypes
    assert collect_sorted_rows(cleaned.select("doc_id", "text")) == [
        (1, f"Größe {FILLER_TEXT}? Done."),
        *rows[3:],
    ]


def test_builds_shards_on_executors_without_materializing_corpus(
    spark, tmp_path, monkeypatch
):
    rows = [(1, f"{FILLER_TEXT}{QUESTION} A blue whale."), (2, FILLER_TEXT)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    benchmark = create_benchmark_df(
        spark, [(1, "blue whale"), (2, QUESTION), (3, "never seen")]
    )
    original_init = SuffixAutomaton.__init__
    driver_pid = os.getpid()

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise RuntimeError("an automaton was built outside the tasks")
        original_init(*args)

    monkeypatch.setattr(SuffixAutomaton, "__init__", init_on_executor_only)
    matches = find_contamination(documents, benchmark, MatchLimits(shard_chars=10))
    cleaned = remove_contamination(documents, benchmark, MatchLimits(shard_chars=10))
    assert matches.inputFiles() == cleaned.inputFiles() == documents.inputFiles()
    assert collect_sorted_rows(matches.select("doc_id", "item_ids")) == [
        (1, ["1", "2"]),
        (2, []),
    ]
    assert collect_sorted_rows(cleaned) == [
        (1, f"{FILLER_TEXT}? A ."),
        (2, FILLER_TEXT),
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, QUESTION)]
    documents = create_documents_df(spark, rows)
    benchmark = create_benchmark_df(spark, rows)
    assert collect_sorted_rows(find_contamination(documents, benchmark.limit(0))) == [
        (1, 11, 0, 0, [], [])
    ]
    assert find_contamination(documents.limit(0), benchmark).isEmpty()
    assert remove_contamination(documents.limit(0), benchmark).isEmpty()
