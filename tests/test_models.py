"""Test the models against dense in-memory references and synthetic data with a known structure."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyglot.models import attribution
from tallyglot.models.clusters import cluster_books
from tallyglot.models.stop_word_classifier import StopWordModel, build_word_features
from tallyglot.models.topics import fit_topics
from tallyglot.models.zipf import fit_zipf_exponents
from tallyglot.operators.stop_lists import create_stop_words_df
from tallyglot.runtime.session import create_local_df
from tests.support import plain
from tests.support.frames import BOOK_COUNTS_SCHEMA, collect_sorted_rows

TOPIC_WORDS = [
    [topic + suffix for suffix in "abcdefgh"] for topic in ("sea", "farm", "war")
]


def log_likelihood_gradient(counts, exponent):
    counts = np.sort(counts)[::-1]
    log_ranks = np.log(np.arange(1, len(counts) + 1))
    expected = np.average(log_ranks, weights=np.exp(-exponent * log_ranks))
    return expected - np.average(log_ranks, weights=counts)


def assert_closest_authors(predicted, books, authors):
    matrix = plain.build_normalized_matrix([*books.values(), *authors.values()])
    similarities = matrix[: len(books)] @ matrix[len(books) :].T
    for book_id, row in zip(books, similarities):
        assert row[list(authors).index(predicted[book_id])] == pytest.approx(row.max())


def test_zipf_exponent_is_accurate_for_large_vocabulary(spark):
    totals_df = spark.range(1, 500_001).selectExpr(
        "'x' AS lang", "1 + 3000000 div id AS n"
    )
    exponent = fit_zipf_exponents(totals_df).first().exponent
    counts = 1 + 3_000_000 // np.arange(1, 500_001)
    assert log_likelihood_gradient(counts, exponent) == pytest.approx(0, abs=1e-9)


def test_attribution_is_exact_with_few_common_words_and_many_blocks(shuffling_spark):
    rng, ranks = random.Random(4), range(1, 60)

    def sample_word_counts():
        return Counter(map(str, rng.choices(ranks, [1 / rank for rank in ranks], k=40)))

    authors = {f"author {i}": sample_word_counts() for i in range(25)}
    books = {
        **{i: sample_word_counts() for i in range(25)},
        98: {"59": 9},
        99: {"unheard": 1},
    }
    model, counts = (
        [
            ("x", key, word, n)
            for key, vector in vectors.items()
            for word, n in vector.items()
        ]
        for vectors in (authors, books)
    )
    model = create_local_df(
        shuffling_spark, "lang string, author string, word string, n bigint", model
    )
    counts = create_local_df(shuffling_spark, BOOK_COUNTS_SCHEMA, counts)
    predictions_df = attribution.predict(model, counts, common_words=4, block_size=3)
    assert_closest_authors(dict(collect_sorted_rows(predictions_df)), books, authors)


def test_clustering_breaks_distance_ties_by_lowest_seed_id(spark):
    rows = [
        ("x", seed, f"{seed}/{i}", i)
        for seed in range(1, 5)
        for i in range(1, 7 * seed)
    ]
    counts_df = create_local_df(
        spark, BOOK_COUNTS_SCHEMA, [*rows, ("x", 9, "unshared", 1)]
    )
    clusters_df = cluster_books(counts_df, k=4).books.select("book_id", "cluster_no")
    assert collect_sorted_rows(clusters_df) == [(1, 0), (2, 1), (3, 2), (4, 3), (9, 0)]


def test_stop_word_model_without_training_examples_returns_null_scores(spark, tmp_path):
    counts_df = create_local_df(
        spark, BOOK_COUNTS_SCHEMA, [("en", 1, "the", 10), ("la", 2, "et", 10)]
    )
    features_df = build_word_features(
        counts_df, create_stop_words_df(spark, {"en": ["the"]})
    )
    StopWordModel.fit(features_df).save(spark, str(tmp_path))
    scores_df = StopWordModel.load(spark, str(tmp_path)).score(features_df)
    assert collect_sorted_rows(scores_df) == [
        ("en", "the", True, None),
        ("la", "et", False, None),
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    rows = [
        ("x", book_id, word, n)
        for book_id in range(90)
        for word, n in Counter(
            rng.choices([*TOPIC_WORDS[book_id % 3], "common"], k=80)
        ).items()
    ]
    topics = fit_topics(
        create_local_df(spark, BOOK_COUNTS_SCHEMA, rows), k=3, leading_words=8
    )
    top_words_by_topic = defaultdict(set)
    for row in topics.words.collect():
        top_words_by_topic[row.topic_no].add(row.word)
    dominant_topics = topics.mixes.filter("share > 0.8").collect()
    assert len(dominant_topics) == 90
    assert all(
        top_words_by_topic[row.topic_no] == set(TOPIC_WORDS[row.book_id % 3])
        for row in dominant_topics
    )


def test_topics_include_words_found_in_only_one_book(spark):
    rows = [
        ("x", book_id, word, 1)
        for book_id in range(40)
        for word in (f"only{book_id}", f"half{book_id % 2}")
    ]
    topics = fit_topics(
        create_local_df(spark, BOOK_COUNTS_SCHEMA, rows), k=2, leading_words=50
    )
    assert {row.word for row in topics.words.collect()} == {row[2] for row in rows}
    with pytest.warns(UserWarning, match="not converged"):
        fit_topics(
            create_local_df(spark, BOOK_COUNTS_SCHEMA, rows), k=2, max_iterations=1
        )
