"""Forward (scoring) and backward (gradient) passes of a window network."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyglot.llm.matrix_rows import (
    MatrixBuffer,
    RowAccumulator,
    add_to_rows,
    padded_product,
    product,
)

# Logits are clipped to this magnitude to keep their exponentials within float32 range.
_MAX_LOGIT = np.float32(40)
_EMBEDDINGS, _MIXING, _BIAS, _CLASSES, _FORKS = range(5)


class TrainingBatch(NamedTuple):
    """The precomputed, weight-independent inputs of one training step.

    ``units`` and ``signs`` list the internal nodes on the target words' paths, from the leaves up.
    Each level starts at its offset in ``levels`` and covers a prefix of the examples in
    ``deepest_first``. ``fork_examples`` holds the example index of each ``by_fork.places`` entry.
    """

    contexts: np.ndarray
    classes: np.ndarray
    deepest_first: np.ndarray
    levels: list[int]
    units: np.ndarray
    signs: np.ndarray
    by_fork: RowAccumulator
    fork_examples: np.ndarray
    by_neighbour: RowAccumulator


class PassRunner:
    """Runs forward and backward passes through ``layers``, reusing buffers across batches."""

    def __init__(self, layers: list[np.ndarray]):
        self._embeddings, self._mixing, self._bias, self._classes, self._forks = layers
        dtype = self._mixing.dtype
        self._outputs, self._hidden, self._d_hidden, self._spare = (
            MatrixBuffer(dtype) for _ in range(4)
        )
        self._ones = np.ones(self._classes.shape[1], dtype)

    def log_probabilities(
        self,
        contexts: np.ndarray,
        classes: np.ndarray,
        starts: np.ndarray,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Return each word's log-probability from its class, class start offset and leaf index.

        Every word costs as much to compute as the one with the longest path in the batch.
        """
        hidden = self._forward(contexts)[2]
        odds = self._class_odds(hidden)
        class_log_probs = np.log(
            odds.take(_cells(odds, classes)) / odds.sum(axis=0)[: len(hidden)]
        )
        height = int(leaves.max()).bit_length()
        nodes = leaves >> np.arange(height, dtype=leaves.dtype)[:, None]
        logits = np.empty((height - 1, len(hidden)), hidden.dtype)
        for node_rows, level_logits in zip(starts + nodes[1:], logits):
            np.einsum(
                "ij,ij->i",
                self._spare.gather(self._forks, node_rows),
                hidden,
                out=level_logits,
            )
        logits *= -branch_signs(nodes[:-1])
        losses = np.log1p(_logits_to_odds(logits), out=logits)
        losses *= nodes[1:] > 0
        return class_log_probs - losses.sum(axis=0, dtype=np.float64)

    def slopes(
        self, batch: TrainingBatch
    ) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
        """Yield each layer's index, the distinct rows used by ``batch``, and their gradients.

        A layer is not read again after its gradients are yielded, so it can be updated while its
        rows are still in the CPU cache. The next layer's gradients may overwrite the yielded array.
        """
        inputs, outputs, hidden = self._forward(batch.contexts)
        errors = self._class_odds(hidden)
        errors /= np.add.reduce(errors)
        errors.reshape(-1)[_cells(errors, batch.classes)] -= 1
        errors = errors[:, : len(hidden)]
        d_hidden = product(errors.T, self._classes, self._d_hidden, outputs.shape[1])
        d_classes = errors @ hidden
        del errors

        d_logits, d_tree_hidden = self._fork_misses(batch, hidden)
        add_to_rows(d_hidden, batch.deepest_first, d_tree_hidden[:, :-1])
        d_nodes = self._spare.gather(hidden, batch.fork_examples)
        d_nodes *= d_logits.take(batch.by_fork.places)[:, None]
        yield _FORKS, batch.by_fork.distinct, batch.by_fork.add_up(d_nodes)

        outputs *= outputs
        d_hidden *= np.subtract(1, outputs, out=outputs)
        d_hidden_weights = inputs.T @ d_hidden
        d_bias = np.einsum("ij->j", d_hidden)[None]
        del inputs
        d_inputs = product(d_hidden, self._mixing.T, self._outputs)
        d_inputs = d_inputs.reshape(-1, self._embeddings.shape[1])
        d_inputs = self._spare.gather(d_inputs, batch.by_neighbour.places)
        yield _EMBEDDINGS, batch.by_neighbour.distinct, batch.by_neighbour.add_up(
            d_inputs
        )
        yield _MIXING, slice(None), d_hidden_weights
        yield _BIAS, slice(None), d_bias
        yield _CLASSES, slice(None), d_classes

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden layer's inputs, activations, and activations plus a column of ones."""
        inputs = self._embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(self._mixing)
        )
        outputs = product(inputs, self._mixing, self._outputs)
        outputs += self._bias
        hidden = self._hidden.matrix(len(outputs), outputs.shape[1] + 1)
        hidden[:, :-1], hidden[:, -1] = np.tanh(outputs, out=outputs), 1
        return inputs, outputs, hidden

    def _class_odds(self, hidden: np.ndarray) -> np.ndarray:
        """Return exponentiated class logits: one column per row of ``hidden``, then any padding."""
        # Activations lie between -1 and 1, so small weights cannot reach the clipping threshold.
        skip_clipping = (
            np.maximum.reduce(np.abs(self._classes) @ self._ones) < _MAX_LOGIT - 1
        )
        logits = padded_product(self._classes, hidden, self._spare)
        return np.exp(logits, out=logits) if skip_clipping else _logits_to_odds(logits)

    def _fork_misses(
        self, batch: TrainingBatch, hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tree-loss gradients for the node logits and the ``deepest_first`` hidden rows."""
        d_hidden = self._spare.gather(self._forks, batch.units)
        sorted_hidden = hidden.take(batch.deepest_first, axis=0)
        logits = np.empty(len(d_hidden), d_hidden.dtype)
        for start, end in pairwise(batch.levels):
            np.einsum(
                "ij,ij->i",
                d_hidden[start:end],
                sorted_hidden[: end - start],
                out=logits[start:end],
            )
        logits *= batch.signs
        d_logits = batch.signs / (-1 - _logits_to_odds(logits))
        d_hidden *= d_logits[:, None]
        for start, end in pairwise(batch.levels[1:]):
            acc = d_hidden[: end - start]
            acc += d_hidden[start:end]
        return d_logits, d_hidden[: len(sorted_hidden)]


def branch_signs(nodes: np.ndarray) -> np.ndarray:
    """Return 1 for each node that is its parent's odd child, and -1 for each even child."""
    return ((nodes & 1) * 2 - 1).astype(np.float32)


def _cells(odds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the flat index into ``odds`` of each example's target class."""
    return classes * odds.shape[1] + np.arange(len(classes))


def _logits_to_odds(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
