"""Test the conditional random field against brute-force enumeration of label sequences."""

import tracemalloc
from itertools import pairwise, product

import numpy as np
import pytest

from alertloom.llm.batches import lengths_to_offsets
from alertloom.llm.crf import LinearChainCRF, SequenceBatch, fit_crf

FEATURES_BY_TYPE = [[0], [1, 2], [2, 3, 3], [4]]


def make_chains(types, lengths):
    features = np.concatenate(FEATURES_BY_TYPE)
    return SequenceBatch(
        features,
        lengths_to_offsets(list(map(len, FEATURES_BY_TYPE))),
        types,
        lengths_to_offsets(lengths),
    )


def score(model, types, labels):
    return sum(model.transitions[pair] for pair in pairwise(labels)) + sum(
        model.weights[
            offset + 1, label, FEATURES_BY_TYPE[types[position + offset]]
        ].sum()
        for position, label in enumerate(labels)
        for offset in (-1, 0, 1)
        if 0 <= position + offset < len(types)
    )


@pytest.mark.parametrize("seed", range(3))
def test_marginals_and_best_labels_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=(3, 3, 5)), rng.normal(size=(3, 3)))
    batch = make_chains(rng.integers(4, size=16), [3, 1, 5, 2, 5])
    marginals = model.marginals(batch)
    best_labels = model.best_labels(batch)

    for start, end in pairwise(batch.bounds):
        labellings = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            [score(model, batch.types[start:end], labels) for labels in labellings]
        )
        expected = [
            weights @ (labellings == label) / weights.sum() for label in range(3)
        ]
        assert marginals[:, start:end] == pytest.approx(np.array(expected))
        assert np.exp(
            score(model, batch.types[start:end], best_labels[start:end])
        ) == pytest.approx(weights.max())


def test_peak_memory_for_one_long_sequence_is_close_to_many_short_ones():
    def measure_peak_bytes(lengths):
        batch = make_chains(np.zeros(sum(lengths), int), lengths)
        tracemalloc.start()
        LinearChainCRF(np.ones((1, 3, 5)), np.ones((3, 3))).best_labels(batch)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes([20_000]) < 1.5 * measure_peak_bytes([20] * 1_000)


def test_learns_transitions_when_word_features_are_uninformative():
    # Only the first word of each sequence identifies its label. The labels then cycle in order.
    first_labels = np.arange(60) % 3
    types = np.column_stack([first_labels, np.full((60, 4), 3)]).ravel()
    labels = ((first_labels[:, None] + np.arange(5)) % 3).ravel()
    batch = make_chains(types, [5] * 60)

    model = fit_crf(batch, labels, (1, 3, 5), penalty=0.1, max_steps=80)
    assert (model.best_labels(batch) == labels).all()
    assert np.isfinite(model.marginals(make_chains(np.full(20_000, 3), [20_000]))).all()
