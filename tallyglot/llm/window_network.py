"""A small neural network that predicts a word from its left and right context.

The context embeddings feed one hidden layer. The output is a hierarchical softmax, factored into a
frequency class (Goodman, 2001) and a path through a binary tree of that class's words (Morin and
Bengio, 2005). Probabilities are exact, and the cost per word is logarithmic in the vocabulary size.
"""

from itertools import accumulate, pairwise

import numpy as np

from tallyglot.llm.matrix_rows import RowAccumulator, aligned_zeros
from tallyglot.llm.window_passes import PassRunner, TrainingBatch, branch_signs
from tallyglot.llm.words import lengths_to_offsets

_CLASSES = 128
_WORDS_PER_SCORING_STEP = 2048


class WindowNetwork:
    """The network architecture, for word ids assigned in descending order of ``counts``.

    Weights are passed in as one flat vector. A class of ``n`` words is a binary tree in heap
    layout, with internal nodes ``1`` to ``n - 1`` and leaves ``n`` to ``2 * n - 1``, so the bits
    of a leaf's index encode its path.
    """

    def __init__(
        self, counts: np.ndarray, radius: int, embedding_size: int, hidden_size: int
    ):
        self._counts = counts + 1.0
        self._steps = np.array(
            [offset for offset in range(-radius, radius + 1) if offset]
        )
        # Classes of equal total frequency give the most frequent words the shortest paths.
        scaled_cdf = (
            (np.cumsum(self._counts) - self._counts) / self._counts.sum() * _CLASSES
        )
        _, classes, sizes = np.unique(scaled_cdf.astype(int), False, True, True)
        self._class_of = classes.astype(np.min_scalar_type(_CLASSES))
        self._class_sizes = sizes.astype(np.int32)
        self._class_starts = lengths_to_offsets(sizes).astype(np.int32)
        self._shapes = [
            (len(counts) + 1, embedding_size),
            (2 * radius * embedding_size, hidden_size),
            (1, hidden_size),
            (len(self._class_sizes), hidden_size + 1),
            (len(counts), hidden_size + 1),
        ]
        self._layer_starts = lengths_to_offsets(
            [np.prod(shape) for shape in self._shapes]
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights whose predictions approximate the unigram distribution."""
        rng = np.random.default_rng(seed)
        weights = aligned_zeros(self._layer_starts[-1], np.float32)
        embeddings, hidden_weights, _, class_weights, node_weights = self.layers(
            weights
        )
        rng.standard_normal(dtype=np.float32, out=embeddings)
        embeddings *= 0.3
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        class_weights[:] = rng.normal(0, 0.01, class_weights.shape)
        class_weights[:, -1] = np.log(
            np.bincount(self._class_of, self._counts) / self._counts.sum()
        )
        for start, end in pairwise(self._class_starts):
            node_weights[start + 1 : end, -1] = _branch_log_odds(
                self._counts[start:end]
            )
        return weights

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, hidden weights and bias, and class and node weights."""
        spans = pairwise(self._layer_starts.tolist())
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(spans, self._shapes)
        ]

    def contexts(self, word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return each word's context window, padded where it extends beyond the word's text."""
        windows = np.full(
            (len(word_ids), len(self._steps)), len(self._counts), np.int32
        )
        for column, offset in enumerate(self._steps.tolist()):
            head = slice(None, -abs(offset))
            tail = slice(abs(offset), None)
            dst, src = (head, tail) if offset > 0 else (tail, head)
            np.copyto(
                windows[dst, column],
                word_ids[src],
                where=text_ids[dst] == text_ids[src],
            )
        return windows

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each word given its context.

        Words in full batches are sorted by id, so the words of a batch share most of their
        internal nodes and have similar path lengths.
        """
        runner = PassRunner(self.layers(weights))
        log_probs = np.empty(len(words))
        order = np.arange(len(words))
        n_sorted = len(words) - len(words) % _WORDS_PER_SCORING_STEP
        # Pack the word id and position into one integer, which sorts much faster.
        order[:n_sorted] = (
            np.sort(words[:n_sorted].astype(np.int64) << 32 | order[:n_sorted])
            & 0xFFFFFFFF
        )
        columns = contexts.take(order, axis=0), *self._locate(words.take(order))
        for start in range(0, len(words), _WORDS_PER_SCORING_STEP):
            batch = slice(start, start + _WORDS_PER_SCORING_STEP)
            log_probs[batch] = runner.log_probabilities(
                *(column[batch] for column in columns)
            )
        log_probs[order] = log_probs.copy()
        return log_probs

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the dense gradient of the words' total negative log-likelihood."""
        gradient = np.zeros_like(weights)
        layer_grads = self.sparse_gradient(weights, contexts, words)
        for layer, (rows, grads) in zip(self.layers(gradient), layer_grads):
            layer[rows] = grads
        return gradient

    def sparse_gradient(
        self, weights: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> list[tuple[np.ndarray | slice, np.ndarray]]:
        """Return, for each layer, the distinct rows used by the examples and their gradients."""
        layer_grads = PassRunner(self.layers(weights)).slopes(
            self.step(contexts, words)
        )
        by_layer = {layer: (rows, grads.copy()) for layer, rows, grads in layer_grads}
        return [by_layer[layer] for layer in sorted(by_layer)]

    def step(self, contexts: np.ndarray, words: np.ndarray) -> TrainingBatch:
        """Build a training batch for ``PassRunner.slopes`` from the examples."""
        classes, starts, leaves = self._locate(words)
        order = (-leaves).argsort()
        leaves = leaves.take(order)
        heights = np.arange(int(leaves.max(initial=2)).bit_length(), dtype=leaves.dtype)
        level_sizes = (-leaves).searchsorted(-1 << heights[1:], "right").tolist()
        order, nodes = (
            order[: level_sizes[0]],
            leaves[: level_sizes[0]] >> heights[:, None],
        )
        is_internal = nodes[1:] > 0
        node_rows = (starts.take(order) + nodes[1:])[is_internal]
        by_node = RowAccumulator(node_rows)
        examples = np.concatenate([order[:size] for size in level_sizes])
        return TrainingBatch(
            contexts=contexts,
            classes=classes,
            deepest_first=order,
            levels=[0, *accumulate(level_sizes)],
            units=node_rows,
            signs=branch_signs(nodes[:-1][is_internal]),
            by_fork=by_node,
            fork_examples=examples.take(by_node.places),
            by_neighbour=RowAccumulator(contexts.ravel()),
        )

    def _locate(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's class, the first word id of that class, and the word's leaf index."""
        classes = self._class_of.take(words).astype(np.intp)
        starts = self._class_starts.take(classes)
        return classes, starts, self._class_sizes.take(classes) + (words - starts)


def _branch_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return each internal node's log-odds of its odd child over its even one, from leaf counts."""
    totals = np.concatenate([np.zeros(len(counts)), counts])
    end = len(counts)
    while end > 1:
        start = (end + 1) // 2
        totals[start:end] = totals[2 * start : 2 * end].reshape(-1, 2).sum(axis=1)
        end = start
    return np.log(totals[3::2] / totals[2::2])


def _sum_gradients_by_row(
    rows: np.ndarray, grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` and the sum of ``grads`` for each."""
    order = np.argsort(rows)
    sorted_rows = rows.take(order)
    is_first = np.ones(len(rows), bool)
    np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=is_first[1:])
    first_indices = order.compress(is_first)
    duplicates = np.flatnonzero(~is_first)
    # With the unpickled dtype of the weights, NumPy's ``add.at`` would take its slow path.
    grads, width = grads.view(grads.dtype.type), grads.shape[1]
    sums = grads.take(first_indices, axis=0)
    flat_indices = (duplicates - np.arange(1, len(duplicates) + 1))[
        :, None
    ] * width + np.arange(width)
    np.add.at(
        sums.reshape(-1),
        flat_indices.ravel(),
        grads.take(order[duplicates], axis=0).ravel(),
    )
    return rows[first_indices], sums
