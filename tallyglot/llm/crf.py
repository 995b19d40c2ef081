"""A linear-chain conditional random field that tags each word as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its inside words, plus a coupling
weight for each adjacent pair of them. With two tags, this is as expressive as a full transition
matrix (Lafferty et al., 2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglot.llm.words import lengths_to_offsets

PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_MAX_LOGIT = 60.0
# Non-ASCII punctuation, which the tokenizer leaves attached to words.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…¡¿—–·\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: the feature values seen in training (one array per template) and their weights.

    The first three ``weights`` are the coupling, the bias and a zero shared by all unseen values.
    """

    values: list[pa.Array]
    weights: np.ndarray

    def marginals(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each word of a ``TokenizedTexts`` is inside a span."""
        logits = _FeatureIndex(self.values, vocabulary, codes, offsets).logits(
            self.weights
        )
        return forward_backward(logits, self.weights[0], offsets)[0]


def fit_crf(
    words: pa.ListArray, tags: pa.ListArray, penalty: float = 0.05
) -> LinearChainCRF:
    """Maximize the conditional log-likelihood of ``tags`` with L2 regularization.

    The regularization term is ``penalty`` times half the squared L2 norm of the weights.
    """
    encoded = words.flatten().cast(pa.large_string()).dictionary_encode()
    offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    labels = tags.flatten().to_numpy(zero_copy_only=False)
    values = [
        pc.unique(value).drop_null()
        for value in _extract_feature_values(encoded.dictionary)
    ]
    features = _FeatureIndex(
        values, encoded.dictionary, encoded.indices.to_numpy(), offsets
    )
    observed_pairs = np.count_nonzero(
        labels[features.followed] & labels[features.followed + 1]
    )

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.logits(weights)
        marginals, expected_pairs, log_partition = forward_backward(
            logits, weights[0], offsets
        )
        gradient = features.totals(marginals - labels)
        gradient[0] = expected_pairs - observed_pairs
        nll = log_partition - logits[labels].sum() - weights[0] * observed_pairs
        return nll + penalty * weights @ weights / 2, gradient + penalty * weights

    return LinearChainCRF(values, minimize(compute_loss, np.zeros(features.size)))


def forward_backward(
    logits: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the per-word marginals, the expected number of adjacent inside pairs, and log Z.

    ``offsets`` delimits the sequences, which are independent of each other.
    """
    odds = np.exp(logits)
    pair_potential = np.exp(min(coupling, _MAX_LOGIT))
    is_boundary = np.zeros(len(odds) + 1, bool)
    is_boundary[offsets] = True
    forward = _propagate_messages(odds, pair_potential, is_boundary)
    backward = _propagate_messages(odds[::-1], pair_potential, is_boundary[::-1])[::-1]
    forward_odds = odds * forward
    marginals = 1 - 1 / (1 + forward_odds * backward)
    p_prev_given_inside = 1 - 1 / (1 + forward_odds[:-1] * pair_potential)
    return (
        marginals,
        (marginals[1:] * p_prev_given_inside)[~is_boundary[1:-1]].sum(),
        np.log1p(forward_odds).sum(),
    )


def _propagate_messages(
    odds: np.ndarray, pair_potential: float, is_boundary: np.ndarray
) -> np.ndarray:
    """Return each word's incoming message: the factor that the preceding words apply to its odds.

    The recurrence is vectorized over all words and iterated until the messages converge. Influence
    decays exponentially with distance, so this takes a few iterations rather than one per word.
    """
    messages = np.ones(len(odds))
    pending = np.flatnonzero(~is_boundary)
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (1 + prev_odds * pair_potential) / (1 + prev_odds)
        successors = pending[np.abs(updated - messages[pending]) > 1e-10 * updated] + 1
        messages[pending] = updated
        pending = successors[~is_boundary[successors]]
    return messages


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimize a convex function from ``x`` using L-BFGS with backtracking line search.

    ``loss_fn`` must return the loss and its gradient.
    """
    (loss, gradient), history = loss_fn(x), deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (trial := loss_fn(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-9:
            direction /= 2
        x = x + direction
        if loss - trial[0] < 1e-5 * max(1.0, loss):
            break
        history.append((direction, trial[1] - gradient))
        loss, gradient = trial
    return x


def _extract_feature_values(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one array per feature template: previous word, next word, current word, prefixes."""
    words = pc.utf8_lower(pc.utf8_trim(vocabulary, _UNICODE_PUNCTUATION))
    lengths = pc.utf8_length(words)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.utf8_slice_codeunits(words, 0, size),
            None,
        )
        for size in PREFIX_LENGTHS
    ]
    return [words, words, words, *prefixes]


class _FeatureIndex:
    """Maps words to the indices of their feature weights, with one lookup per distinct word."""

    _BIAS, _UNSEEN = 1, 2

    def __init__(
        self,
        values: list[pa.Array],
        vocabulary: pa.Array,
        codes: np.ndarray,
        offsets: np.ndarray,
    ):
        starts = 3 + lengths_to_offsets([len(known) for known in values])
        self._before, self._after, *self._own = [
            pc.add(pc.index_in(extracted, known), start)
            .fill_null(self._UNSEEN)
            .to_numpy()
            for extracted, known, start in zip(
                _extract_feature_values(vocabulary), values, starts
            )
        ]
        self._codes = codes
        self.size = starts[-1]
        has_successor = np.ones(len(codes) + 1, bool)
        has_successor[offsets] = False
        self.followed = np.flatnonzero(has_successor) - 1

    def logits(self, weights: np.ndarray) -> np.ndarray:
        codes = self._codes
        left = self.followed
        right = self.followed + 1
        logits = sum((weights[indices] for indices in self._own), weights[self._BIAS])[
            codes
        ]
        logits[right] += weights[self._before][codes[left]]
        logits[left] += weights[self._after][codes[right]]
        return logits.clip(-_MAX_LOGIT, _MAX_LOGIT)

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """For each weight, sum ``per_word`` over the words where its feature is active."""
        codes = self._codes
        left = self.followed
        right = self.followed + 1
        vocab_size = len(self._before)
        word_sums = np.bincount(codes, per_word, vocab_size)
        sums = [
            np.bincount(codes[left], per_word[right], vocab_size),
            np.bincount(codes[right], per_word[left], vocab_size),
            *[word_sums] * len(self._own),
        ]
        weight_indices = np.concatenate([self._before, self._after, *self._own])
        totals = np.bincount(weight_indices, np.concatenate(sums), self.size).astype(
            np.float64
        )
        totals[[self._BIAS, self._UNSEEN]] = per_word.sum(), 0
        return totals
