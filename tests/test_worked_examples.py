"""Query tests on a small synthetic corpus, with all expected values calculated by hand."""

from datetime import UTC, date, datetime
from math import log

import pytest
from pytest import approx

from tallyglot.operators.compounds import redistribute_compound_counts, split_compounds
from tallyglot.plans.catalog import all_queries
from tallyglot.runtime.session import create_local_df
from tests.support.awkward_tables import write_tables
from tests.support.frames import TOTALS_SCHEMA, collect_sorted_rows


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query and collects its sorted rows without ``lang``.

    Books are ``(author, text)`` tuples, written as English books added in January, April and July.
    """

    def run_query(query_name, *books, **tables):
        numbered_books = list(enumerate(books, 1))
        data_dir = write_tables(
            tmp_path,
            books=[
                (
                    book_id,
                    "en",
                    None,
                    author,
                    datetime(2024, 3 * book_id - 2, 9, tzinfo=UTC),
                )
                for book_id, (author, _) in numbered_books
            ],
            book_lines=[
                (book_id, *line)
                for book_id, (_, text) in numbered_books
                for line in enumerate(text.split("\n"))
            ],
            stop_words=[("en", "The"), ("de", "der"), ("de", "und")],
            **tables,
        )
        return collect_sorted_rows(
            all_queries()[query_name](spark, data_dir).drop("lang")
        )

    return run_query


def test_author_keywords(answer):
    # Ann has half of the tokens and all 12 occurrences of "sea", which scores 24 ln 2.
    # Bo's 10 occurrences of "hay" score only 20 ln 2, below the threshold.
    actual = answer(
        "author_keywords", ("Ann", "sea " * 12), ("Bo", "hay " * 10 + "a b")
    )
    assert actual == [("Ann", "sea", 12, 0, approx(24 * log(2)))]


def test_author_style_profiles(answer):
    actual = answer(
        "author_style_profiles", ("Ann", "a a a b"), ("Bo", "a b b b"), (None, "c")
    )
    assert actual == [
        ("Ann", "a", 0.75, approx(1)),
        ("Ann", "b", 0.25, approx(-1)),
        ("Ann", "c", 0, None),
        ("Bo", "a", 0.25, approx(-1)),
        ("Bo", "b", 0.75, approx(1)),
        ("Bo", "c", 0, None),
    ]


def test_word_dispersion(answer):
    # The books contain 3/4 and 1/4 of the tokens, exactly matching the distribution of "a".
    actual = answer("word_dispersion", (None, "a a a b b b"), (None, "a c"))
    assert actual == [("a", 4, 2, 0), ("b", 3, 1, 0.25), ("c", 1, 1, 0.75)]


def test_collocations(answer):
    # Of the six (a, b) pairs in the first book, one is five tokens apart and outside the window.
    actual = answer("collocations", (None, "b b the\na a a"), (None, "b"))
    assert actual == [("a", "b", 5, approx(2 * 5 / (3 + 3)))]


def test_concordance(answer):
    actual = answer(
        "concordance", (None, "Sea the the\nthe the the, air"), (None, "sea")
    )
    assert actual == [
        (1, 0, 0, "sea", "", "the the the the the"),
        (1, 6, 1, "air", "the the the the the", ""),
        (2, 0, 0, "sea", "", ""),
    ]


def test_top_phrases(answer):
    actual = answer("top_phrases", (None, "a a\na the b"), (None, "c the"))
    assert actual == [(2, 0, "a a", 2), (3, 0, "a a a", 1), (3, 1, "a the b", 1)]


def test_top_words_history(answer):
    actual = answer(
        "top_words_history", (None, "a the the"), (None, "b b"), (None, "42")
    )
    later_rows = [
        (date(2024, month, 1), *row)
        for month in (4, 7)
        for row in [(0, "b", 2), (1, "a", 1)]
    ]
    assert actual == [(date(2024, 1, 1), 0, "a", 1), *later_rows]


def test_vocabulary_coverage(answer):
    actual = answer("vocabulary_coverage", (None, "the " * 5 + "a a a b c"))
    assert actual == [
        (50, 1, 5, 5),
        (80, 2, 8, 3),
        (90, 3, 9, 1),
        (95, 4, 10, 1),
        (99, 4, 10, 1),
    ]


def test_robust_top_words(answer):
    actual = answer(
        "robust_top_words", (None, "ahab " * 9 + "sea sea"), (None, "ahab sea sea sea")
    )
    assert actual == [(0, "sea", 5, 2, 2), (1, "ahab", 10, 1, 1)]


def test_foreign_passages_detects_short_passage(answer):
    actual = answer(
        "foreign_passages", (None, "the sea" + "\n" * 10 + "der Hund und the cat")
    )
    assert actual == [(1, 10, 5, 1, "de", 2)]


def test_vocabulary_forecast(answer):
    # The vocabulary doubles as the token count quadruples, giving a growth exponent of 0.5.
    actual = answer("vocabulary_forecast", (None, "a b"), (None, "a a a a c d"))
    assert actual == [(8, 4, approx(0.5), approx(4 * 10**0.5))]


def test_feed_vocabulary_drift(answer):
    feed_row = (1, 1, "en", "a c", None, datetime(2025, 3, 1, tzinfo=UTC))
    actual = answer(
        "feed_vocabulary_drift", (None, "a b"), line_feed=[feed_row, feed_row]
    )
    assert actual == [
        (0, "b", 1, 0, 0.25, 0.5),
        (1, "c", 0, 1, 0.25, 0.5),
        (2, "a", 1, 1, 0, 0.5),
    ]


def test_splits_compounds_recursively_and_redistributes_counts(spark):
    counts = {
        "sea": 9,
        "man": 4,
        "ship": 4,
        "seaman": 5,
        "seamanship": 1,
        "manman": 4,
        "seasea": 1,
    }
    counts |= {
        "ox": 99,
        "oxman": 1,
        "big": 10**10,
        "bigbig": 10**10 - 1,
        "z" * 200_000: 1,
    }
    totals_df = create_local_df(
        spark, TOTALS_SCHEMA, [("en", *entry) for entry in counts.items()]
    )
    compounds_df = split_compounds(totals_df)
    assert collect_sorted_rows(compounds_df.drop("lang", "n")) == [
        ("bigbig", ["big", "big"]),
        ("seaman", ["sea", "man"]),
        ("seamanship", ["sea", "man", "ship"]),
        ("seasea", ["sea", "sea"]),
    ]
    adjusted_counts = dict(
        redistribute_compound_counts(totals_df, compounds_df).drop("lang").collect()
    )
    assert [adjusted_counts.get(word) for word in ("sea", "man", "ship", "seaman")] == [
        17,
        10,
        5,
        None,
    ]
