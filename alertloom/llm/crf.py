"""A linear-chain conditional random field (CRF), vectorized over batches of word sequences.

Score arrays have shape ``(n_labels, n_words)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from alertloom.llm.batches import lengths_to_offsets, parent_indices
from alertloom.llm.descent import minimize_lbfgs

# Typical contribution of one feature occurrence to the curvature of the loss near its minimum.
_CURVATURE = 1e-3


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of word sequences. Words of the same *type* share a non-empty set of features.

    ``feature_bounds`` holds each type's offsets into ``features``, and ``bounds`` holds each
    sequence's offsets into ``types``. Sequences must be non-empty.
    """

    features: np.ndarray
    feature_bounds: np.ndarray
    types: np.ndarray
    bounds: np.ndarray

    def neighbours(self, radius: int) -> Iterator[np.ndarray]:
        """Yield the word types at each offset within ``radius``, with -1 outside the sequence."""
        seq_ids = parent_indices(self.bounds)
        positions = np.arange(len(seq_ids)) + radius * (seq_ids + 1)
        padded = np.full(len(seq_ids) + radius * len(self.bounds), -1)
        padded[positions] = self.types
        return (padded[positions + offset] for offset in range(-radius, radius + 1))


class Lattice:
    """A time-major layout of the words, so that each step processes all sequences at once.

    Sequences are sorted by descending length, so those that continue always come first in a time
    step and ``steps`` can pair its words with their predecessors as two contiguous slices.
    """

    def __init__(self, offsets: np.ndarray):
        seq_ids = parent_indices(offsets)
        positions = np.arange(len(seq_ids)) - offsets[seq_ids]
        self._starts = lengths_to_offsets(np.bincount(positions))
        rank_by_length = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))

        self.column_of_word = self._starts[positions] + rank_by_length[seq_ids]
        self.word_of_column = np.empty_like(self.column_of_word)
        self.word_of_column[self.column_of_word] = np.arange(len(seq_ids))

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield (previous, current) slices per time step, lazily as sequences can be very long."""
        positions = range(1, len(self._starts) - 1)
        for position in reversed(positions) if backward else positions:
            prev_start, start, end = self._starts[position - 1 : position + 2].tolist()
            yield slice(prev_start, prev_start + end - start), slice(start, end)


class _Posterior(NamedTuple):
    """Label marginals, expected transition counts and the log partition function."""

    labels: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights ``weights[offset, label, feature]`` over a context window.

    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute each word's label probabilities with the forward-backward algorithm."""
        lattice = Lattice(batch.bounds)
        scores = self._scores(
            batch, _context_word_types(batch, lattice, len(self.weights) // 2)
        )
        posterior = self._forward_backward(
            scores, lattice, count_transitions=False
        ).labels
        return posterior.take(lattice.column_of_word, axis=1)

    def best_labels(self, batch: SequenceBatch) -> np.ndarray:
        """Decode the most likely labelling of each sequence with the Viterbi algorithm."""
        lattice = Lattice(batch.bounds)
        scores = self._scores(
            batch, _context_word_types(batch, lattice, len(self.weights) // 2)
        )
        for prev, curr in lattice.steps():
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        for prev, curr in lattice.steps(backward=True):
            scores[:, prev] += self.transitions.take(
                scores[:, curr].argmax(axis=0), axis=1
            )
        return scores.argmax(axis=0)[lattice.column_of_word]

    def _scores(self, batch: SequenceBatch, context: list[np.ndarray]) -> np.ndarray:
        scores = np.zeros((len(self.transitions), len(batch.types)), self.weights.dtype)
        for weights, types in zip(self.weights, context, strict=True):
            for label_scores, label_weights in zip(scores, weights, strict=True):
                by_type = np.add.reduceat(
                    label_weights[batch.features], batch.feature_bounds[:-1]
                )
                label_scores += np.pad(by_type, (0, 1))[types]
        return scores

    def _forward_backward(
        self, scores: np.ndarray, lattice: Lattice, count_transitions: bool
    ) -> _Posterior:
        """Run both passes, rescaling at every word for numerical stability on long sequences."""
        max_scores = scores.max(axis=0)
        potentials = np.exp(scores - max_scores)
        exp_transitions = np.exp(self.transitions)
        scales = potentials.sum(axis=0)
        forward = potentials / scales
        for prev, curr in lattice.steps():
            unnormalized = (exp_transitions.T @ forward[:, prev]) * potentials[:, curr]
            forward[:, curr] = unnormalized / unnormalized.sum(axis=0, out=scales[curr])

        backward = np.ones_like(forward)
        expected_counts = np.zeros_like(exp_transitions)
        for prev, curr in lattice.steps(backward=True):
            message = potentials[:, curr] * backward[:, curr]
            unnormalized = exp_transitions @ message
            backward[:, prev] = unnormalized / unnormalized.sum(axis=0)
            if count_transitions:
                normalizer = (forward[:, prev] * unnormalized).sum(axis=0)
                expected_counts += exp_transitions * (
                    (forward[:, prev] / normalizer) @ message.T
                )

        posterior = forward * backward
        log_partition = (max_scores + np.log(scales)).sum()
        return _Posterior(
            posterior / posterior.sum(axis=0), expected_counts, log_partition
        )


def fit_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    shape: tuple[int, int, int],
    penalty: float,
    max_steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional log-likelihood minus ``penalty / 2 * ||w||^2``.

    ``shape`` is the weight shape ``(n_offsets, n_labels, n_features)``; ``n_offsets`` must be odd.
    """
    n_offsets, n_labels, _ = shape
    feature_ids, reindexed = np.unique(batch.features, return_inverse=True)
    batch = SequenceBatch(reindexed, batch.feature_bounds, batch.types, batch.bounds)
    lattice = Lattice(batch.bounds)
    type_of_feature = parent_indices(batch.feature_bounds)
    context = _context_word_types(batch, lattice, n_offsets // 2)
    labels = labels[lattice.word_of_column]
    observed_transitions = np.zeros((n_labels, n_labels))
    for prev, curr in lattice.steps():
        np.add.at(observed_transitions, (labels[prev], labels[curr]), 1)

    def build_model(params: np.ndarray) -> LinearChainCRF:
        transitions, emissions = np.split(params, [n_labels**2])
        return LinearChainCRF(
            emissions.reshape(n_offsets, n_labels, len(feature_ids)),
            transitions.reshape(n_labels, -1),
        )

    def sum_by_feature(types: np.ndarray, values: np.ndarray) -> np.ndarray:
        by_type = np.bincount(types + 1, values, len(batch.feature_bounds))[1:]
        return np.bincount(batch.features, by_type[type_of_feature], len(feature_ids))

    def count_features(
        label_probs: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        """Return each parameter's feature count, weighting each word by ``label_probs``."""
        counts = (
            sum_by_feature(types, probs) for types in context for probs in label_probs
        )
        return np.concatenate([transition_counts.ravel(), *counts])

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        posterior = model._forward_backward(
            model._scores(batch, context), lattice, True
        )
        loss = (
            posterior.log_partition + (params * (penalty / 2 * params - observed)).sum()
        )
        return (
            loss,
            count_features(posterior.labels, posterior.transitions)
            - observed
            + penalty * params,
        )

    # The curvature for each weight grows with the frequency of its feature.
    observed = count_features(
        labels == np.arange(n_labels)[:, None], observed_transitions
    )
    occurrences = count_features(np.ones((n_labels, len(labels))), observed_transitions)
    fitted = build_model(
        minimize_lbfgs(evaluate, 1 / (penalty + _CURVATURE * occurrences), max_steps)
    )
    weights = np.zeros(shape, np.float32)
    weights[:, :, feature_ids] = fitted.weights
    return LinearChainCRF(weights, fitted.transitions.astype(np.float32))


def _context_word_types(
    batch: SequenceBatch, lattice: Lattice, radius: int
) -> list[np.ndarray]:
    return [types[lattice.word_of_column] for types in batch.neighbours(radius)]
