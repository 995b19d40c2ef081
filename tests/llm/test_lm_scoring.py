"""Test the masked language model with numerical checks and a synthetic language with known grammar."""

import cProfile
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyglot.llm import lm_scoring
from tallyglot.llm.lm_scoring import (
    RARE,
    MaskedLanguageModel,
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from tallyglot.llm.window_network import WindowNetwork
from tallyglot.llm.words import TokenizedTexts
from tests.llm.support import create_documents_df, with_conflicting_columns, words
from tests.support.frames import collect_sorted_rows


def generate_markov_words(rng, length=150):
    """Generate words from a Markov chain in which each word has two possible successors."""
    word_ids = [rng.randrange(40)]
    while len(word_ids) < length:
        word_ids.append((3 * word_ids[-1] + rng.choice([1, 8])) % 40)
    return [f"w{word_id}" for word_id in word_ids]


@pytest.fixture(scope="module")
def network():
    network = WindowNetwork(
        np.arange(50, 0, -1), radius=2, embedding_size=3, hidden_size=4
    )
    return network, np.random.default_rng(0).normal(
        0, 0.5, len(network.initial_weights(0))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(31)
    rows = [
        (i, " ".join([*generate_markov_words(rng), f"rare{i}"])) for i in range(1500)
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, None)], partitions=3)
    )
    return fit_masked_model(documents_df, TrainingConfig(batch_size=64))


def test_word_probabilities_sum_to_one(network):
    network, weights = network
    log_probs = network.log_probabilities(
        weights, np.tile([3, 50, 0, 49], (50, 1)), np.arange(50)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    network, weights = network
    rng = np.random.default_rng(1)
    batch = rng.integers(51, size=(30, 4)), rng.integers(50, size=30)
    loss_diffs = [
        network.log_probabilities(weights - step, *batch).sum()
        - network.log_probabilities(weights + step, *batch).sum()
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert network.gradient(weights, *batch) == pytest.approx(
        np.array(loss_diffs) / 2e-5, abs=1e-6
    )


def test_large_network_initializes_to_unigram_distribution_and_stays_normalized():
    counts = 10**6 // np.arange(1, 20_001)
    network = WindowNetwork(counts, radius=1, embedding_size=3, hidden_size=4)
    batch = np.tile([3, 19_000], (len(counts), 1)), np.arange(len(counts))
    weights = network.initial_weights(0)
    probs = np.exp(network.log_probabilities(weights, *batch))
    assert probs == pytest.approx(counts / counts.sum(), rel=0.1)
    weights = np.random.default_rng(2).normal(0, 0.5, len(weights))
    assert np.exp(network.log_probabilities(weights, *batch)).sum() == pytest.approx(1)


def test_skewed_batch_gradient_equals_sum_of_per_example_gradients(network):
    network, weights = network
    samples = np.random.default_rng(3).zipf(1.5, size=(400, 5)) % 50
    contexts = samples[:, :4]
    targets = 49 - samples[:, 4]
    expected = sum(
        network.gradient(weights, contexts[[i]], targets[[i]]) for i in range(400)
    )
    assert network.gradient(weights, contexts, targets) == pytest.approx(expected)


def test_batched_context_windows_stop_at_document_boundaries(network):
    contexts = network[0].contexts(np.array([1, 2, 3, 4]), np.array([0, 0, 0, 1]))
    assert contexts.tolist() == [
        [50, 50, 2, 3],
        [50, 1, 3, 50],
        [1, 2, 50, 50],
        [50] * 4,
    ]


def test_vocabulary_excludes_only_rare_words(model):
    assert set(model.vocabulary.to_pylist()) == {f"w{i}" for i in range(40)}


def test_vocabulary_grows_with_corpus(spark):
    for size in (100, 12_000):
        vocabulary = [f"w{i}" for i in range(size)]
        model = fit_masked_model(
            create_documents_df(spark, [(i, " ".join(vocabulary)) for i in range(5)])
        )
        assert model.vocabulary.to_pylist() == sorted(vocabulary)


def test_trains_on_every_position(spark):
    # Each word is in the context of exactly one position, so only that position can update its embedding.
    documents_df = create_documents_df(spark, [(i, f"a{i} b{i}") for i in range(200)])
    model = fit_masked_model(documents_df, TrainingConfig(min_count=1))
    initial_embeddings = model.network.layers(model.network.initial_weights(0))[0]
    is_updated = (model.network.layers(model.weights)[0] != initial_embeddings).any(
        axis=1
    )
    assert is_updated[1:-1].sum() == 400


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    rng = random.Random(32)
    fluent = generate_markov_words(rng)
    texts = [fluent, rng.sample(fluent, len(fluent)), ["qzxjvk", "kkqjz"] * 75]
    documents_df = create_documents_df(
        spark, [(i, " ".join(tokens)) for i, tokens in enumerate(texts)]
    )
    fluent, shuffled, gibberish = (
        row[3] for row in collect_sorted_rows(score_documents(documents_df, model))
    )
    # Left or right context alone leaves two candidates, so a perplexity below 2 requires both.
    assert fluent < 2 and 40 < shuffled < gibberish


def test_score_sums_word_log_probabilities_per_document(spark, model):
    word_to_id = {
        word: word_id for word_id, word in enumerate(model.vocabulary.to_pylist(), 1)
    }
    padding = [len(word_to_id) + 1] * 2

    def reference_score(text):
        word_ids = (
            padding + [word_to_id.get(word, RARE) for word in words(text)] + padding
        )
        total = 0
        for pos, word in enumerate(words(text), 2):
            context = np.array([word_ids[pos - 2 : pos] + word_ids[pos + 1 : pos + 3]])
            target = np.array([word_ids[pos]])
            total += model.network.log_probabilities(model.weights, context, target)[0]
            word_bytes = [0, *word.encode(), 0] if word_ids[pos] == RARE else []
            total += sum(
                model.spelling[256 * a + b] for a, b in zip(word_bytes, word_bytes[1:])
            )
        return total

    rows = [
        (None, "W1 w4, größe"),
        (1, None),
        (2, ""),
        (3, "w7"),
        (3, "w7"),
        (4, "w1 w4 w9 w0 w8"),
    ]
    scored = collect_sorted_rows(
        score_documents(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        )
    )
    assert [row[:2] for row in scored] == [
        (doc_id, len(words(text))) for doc_id, text in rows
    ]
    assert [row[2] for row in scored] == pytest.approx(
        [reference_score(t) for _, t in rows], abs=1e-3
    )
    assert [row[3] is None for row in scored] == [not words(text) for _, text in rows]


def test_scores_very_long_text_without_truncation(spark, model):
    text = " ".join(generate_markov_words(random.Random(33), 600_000))
    documents_df = create_documents_df(spark, [(1, text), (2, f"{text} qzxjvk")])
    clean_row, noisy_row = collect_sorted_rows(score_documents(documents_df, model))
    assert noisy_row[1] == 600_001 and noisy_row[2] < clean_row[2] - 20


def test_model_fit_on_empty_table_falls_back_to_byte_level_scores(spark):
    model = fit_masked_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), model).isEmpty()
    scored = score_documents(create_documents_df(spark, [(1, "abc")]), model).first()
    assert scored.log_likelihood == pytest.approx(-4 * math.log(256))


def test_training_and_scoring_do_not_load_weights_on_driver(spark):
    documents_df = create_documents_df(spark, [(i, f"a b c d{i}") for i in range(20)])
    model = fit_masked_model(documents_df)
    assert len(collect_sorted_rows(score_documents(documents_df, model))) == 20
    assert "weights" not in vars(model)
    assert (model.weights != model.network.initial_weights(0)).any()


def test_word_id_lookup_is_vectorized():
    vocabulary = [f"w{i}" for i in range(50_000)]
    network = WindowNetwork(
        np.ones(len(vocabulary) + 1), radius=1, embedding_size=3, hidden_size=4
    )
    model = MaskedLanguageModel(
        pa.array(vocabulary, pa.large_string()), np.zeros(1 << 16), network, 0
    )
    with cProfile.Profile() as profile:
        word_ids = model.numbers(
            TokenizedTexts(pa.array([" ".join([*vocabulary, "other"])]))
        )
    assert word_ids.tolist() == [*range(1, len(vocabulary) + 1), RARE]
    assert sum(entry.callcount for entry in profile.getstats()) < len(vocabulary) / 10


def test_training_step_peak_memory_is_under_three_megabytes():
    counts = 10**6 // np.arange(1, 100_001)
    network = WindowNetwork(counts, radius=2, embedding_size=16, hidden_size=32)
    weights = network.initial_weights(0)
    samples = np.random.default_rng(4).choice(
        len(counts), (1024, 5), p=counts / counts.sum()
    )
    tracemalloc.start()
    try:
        network.sparse_gradient(weights, samples[:, :4], samples[:, 4])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3e6


def test_large_weights_give_finite_scores_and_gradients(network):
    network, weights = network
    weights = (weights * 500).astype(np.float32)
    batch = np.tile([3, 50, 0, 49], (50, 1)), np.arange(50)
    assert np.isfinite(network.log_probabilities(weights, *batch)).all()
    assert np.isfinite(network.gradient(weights, *batch)).all()


def test_word_counts_are_pre_aggregated_per_task():
    batches = [pa.record_batch({"text": ["a B a", "", f"w{i}"]}) for i in range(3)]
    word_counts = pa.Table.from_batches(lm_scoring._count_words(batches)).sort_by(
        "word"
    )
    assert word_counts.to_pydict() == {
        "word": ["a", "b", "w0", "w1", "w2"],
        "n": [6, 3, 1, 1, 1],
    }


def test_word_counts_over_memory_limit_are_flushed_without_loss(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_BYTES_OF_COUNTS", 200)
    batches = [pa.record_batch({"text": [f"a w{i}" if i else ""]}) for i in range(100)]
    partial_counts = pa.Table.from_batches(lm_scoring._count_words(batches)).to_pylist()
    assert 1 < sum(row["word"] == "a" for row in partial_counts) < 50
    actual = sorted(row["word"] for row in partial_counts for _ in range(row["n"]))
    assert actual == sorted(["a"] * 99 + [f"w{i}" for i in range(1, 100)])


def test_large_batch_scoring_bounds_memory_and_preserves_order():
    counts = 10**6 // np.arange(1, 20_001)
    network = WindowNetwork(counts, radius=2, embedding_size=16, hidden_size=32)
    rng = np.random.default_rng(5)
    weights = rng.normal(0, 0.3, len(network.initial_weights(0))).astype(np.float32)
    samples = rng.choice(len(counts), (50_000, 5), p=counts / counts.sum())
    tracemalloc.start()
    try:
        actual = network.log_probabilities(weights, samples[:, :4], samples[:, 4])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        network.log_probabilities(weights, row[None, :4], row[4:])[0]
        for row in samples[::97]
    ]
    assert actual[::97] == pytest.approx(expected, abs=1e-4)
    assert peak < 10e6


def test_two_stage_weight_averaging_matches_single_stage(spark, monkeypatch):
    documents_df = create_documents_df(
        spark, [(i, f"a b c d{i % 7}") for i in range(60)], partitions=4
    )
    single_stage_weights = fit_masked_model(
        documents_df, TrainingConfig(cycles=1)
    ).weights
    monkeypatch.setattr(lm_scoring, "_TASKS_PER_MEAN", 1)
    two_stage_weights = fit_masked_model(documents_df, TrainingConfig(cycles=1)).weights
    assert two_stage_weights == pytest.approx(single_stage_weights, abs=1e-4)
