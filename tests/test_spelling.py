"""Test edit-distance-1 neighbors and connected components against exhaustive search."""

import random
from collections import defaultdict

import pytest

from tallyglot.operators import graphs, spelling
from tallyglot.operators.stop_lists import create_stop_words_df
from tallyglot.runtime.session import clone_session, create_local_df
from tests.support import plain
from tests.support.frames import TOTALS_SCHEMA, collect_sorted_rows
from tests.support.queries import parametrize_query_runs


def make_neighbor_finder(vocabulary):
    """Return a function that finds all vocabulary words at edit distance 1 by exhaustive search."""
    next_letters_by_prefix = defaultdict(set)
    for word in vocabulary:
        for pos, letter in enumerate(word):
            next_letters_by_prefix[word[:pos]].add(letter)

    def find_neighbors(word):
        edits = set()
        for pos in range(len(word) + 1):
            prefix, suffix = word[:pos], word[pos:]
            edits.add(prefix + suffix[1:])
            for letter in next_letters_by_prefix.get(prefix, ()):
                edits.update((prefix + letter + suffix, prefix + letter + suffix[1:]))
        return {edit for edit in edits if edit in vocabulary and edit != word}

    return find_neighbors


def find_connected_components(nodes, find_neighbors):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbors = find_neighbors(node) & unvisited
            unvisited -= new_neighbors
            component.extend(new_neighbors)
        yield component


def compute_expected_corrections(lang, counts, stop_words):
    find_neighbors = make_neighbor_finder(
        {word for word, n in counts.items() if n >= 10}
    )
    for word, n in counts.items():
        if (
            n < 10
            and len(word) >= 4
            and word not in stop_words
            and (candidates := find_neighbors(word))
        ):
            yield lang, word, n, *plain.sort_by_frequency(
                {candidate: counts[candidate] for candidate in candidates}
            )[0]


def compute_expected_families(lang, counts):
    long_words = {word for word in counts if len(word) >= 7}
    for component in find_connected_components(
        long_words, make_neighbor_finder(long_words)
    ):
        family = {word: counts[word] for word in component}
        summary = (
            plain.sort_by_frequency(family)[0][0],
            len(family),
            sum(family.values()),
        )
        if len(family) > 1:
            yield from ((lang, word, n, *summary) for word, n in family.items())


@parametrize_query_runs("rare_word_corrections")
def test_corrections_match_exhaustive_search(run, library):
    assert run.rows == sorted(
        row
        for lang, counts in library.totals.items()
        for row in compute_expected_corrections(lang, counts, library.stop_words[lang])
    )


@parametrize_query_runs("spelling_families")
def test_families_match_exhaustive_search(run, library):
    assert run.rows == sorted(
        row
        for lang, counts in library.totals.items()
        for row in compute_expected_families(lang, counts)
    )


def test_finds_all_single_edits_across_word_lengths(shuffling_spark):
    rng = random.Random(11)
    letters = "ab𐐨"
    counts = {}
    for length in [
        3,
        4,
        7,
        8,
        *range(spelling.LONG_WORD_LENGTH - 2, spelling.LONG_WORD_LENGTH + 3),
        700,
    ] * 8:
        word = "".join(rng.choices(letters, k=length))
        for _ in range(5):
            counts[word] = rng.choice([1, 9, 10, 10, 50])
            pos = rng.choice(
                [0, len(word) - 1, len(word) // 2, rng.randint(0, len(word))]
            )
            suffix = word[pos + rng.randint(0, 1) :]
            word = word[:pos] + rng.choice(["", *letters]) + suffix
        counts.pop("", None)
    totals_df = create_local_df(
        shuffling_spark, TOTALS_SCHEMA, [("x", word, n) for word, n in counts.items()]
    )

    corrections_df = spelling.rare_word_corrections(
        totals_df, create_stop_words_df(shuffling_spark, {})
    )
    assert collect_sorted_rows(corrections_df) == sorted(
        compute_expected_corrections("x", counts, set())
    )
    assert collect_sorted_rows(spelling.spelling_families(totals_df)) == sorted(
        compute_expected_families("x", counts)
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    chain_edges = [(node, node + 1) for node in range(2000)]
    star_edges = [(2**62, leaf) for leaf in range(3000, 4000)]
    session = clone_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    edges_df = create_local_df(
        session, "a bigint, b bigint", [*chain_edges, *star_edges, (-7, -9), (-9, -7)]
    )
    expected = [
        (-9, -9),
        (-7, -9),
        *((node, 0) for node in range(2001)),
        *((node, 3000) for node in [*range(3000, 4000), 2**62]),
    ]
    assert (
        collect_sorted_rows(graphs.connected_components(edges_df, chunk_edges=200))
        == expected
    )


def test_textrank_propagates_full_score_of_hub_with_paginated_neighbors(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "NEIGHBORS_PER_PAGE", 4)
    rows = [("x", "hub", f"leaf{i}", 1) for i in range(40)]
    edges_df = create_local_df(
        spark, "lang string, word string, other string, weight bigint", rows
    )
    hub_score = leaf_score = 1.0
    for _ in range(3):
        hub_score, leaf_score = (
            0.15 + 0.85 * 40 * leaf_score,
            0.15 + 0.85 * hub_score / 40,
        )
    scores = [
        score
        for *_, score in collect_sorted_rows(
            graphs.compute_textrank(edges_df, iterations=3)
        )
    ]
    assert scores == pytest.approx([hub_score] + [leaf_score] * 40)
