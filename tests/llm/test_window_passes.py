"""Compare training steps that reuse buffers with steps that allocate their own."""

import tracemalloc

import numpy as np

from tallyglot.llm.window_network import WindowNetwork
from tallyglot.llm.window_passes import PassRunner

WORD_COUNTS = 10**6 // np.arange(1, 20_001)
NETWORK = WindowNetwork(WORD_COUNTS, radius=2, embedding_size=16, hidden_size=32)


def generate_examples(size):
    samples = np.random.default_rng(size).choice(
        len(WORD_COUNTS), (size, 5), p=WORD_COUNTS / WORD_COUNTS.sum()
    )
    return samples[:, :4], samples[:, 4]


def test_per_layer_updates_match_full_gradient_update():
    weights = NETWORK.initial_weights(0)
    expected = NETWORK.initial_weights(0)
    layers = NETWORK.layers(weights)
    runner = PassRunner(layers)
    for batch_size in (256, 1024, 1, 700, 512):
        expected -= 0.01 * NETWORK.gradient(expected, *generate_examples(batch_size))
        for layer_idx, rows, gradients in runner.slopes(
            NETWORK.step(*generate_examples(batch_size))
        ):
            layers[layer_idx][rows] -= 0.01 * gradients
    assert np.array_equal(weights, expected)


def test_subsequent_steps_allocate_little_memory():
    runner = PassRunner(NETWORK.layers(NETWORK.initial_weights(0)))
    step = NETWORK.step(*generate_examples(1024))
    list(runner.slopes(step))
    tracemalloc.start()
    try:
        list(runner.slopes(step))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 7e5
