"""Python and NumPy reference implementation of the classifier, used to verify the Spark jobs."""

import re
from collections import Counter
from functools import cache

import numpy as np
from pyspark.ml.feature import StopWordsRemover

_UINT32_MASK = 0xFFFFFFFF


def bucket_of(term):
    """Return the term's hash bucket: 32-bit MurmurHash3 with seed 42, modulo 65,536."""

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & _UINT32_MASK

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        scrambled = rotate_left(
            int.from_bytes(block, "little") * 0xCC9E2D51 & _UINT32_MASK, 15
        )
        state ^= scrambled * 0x1B873593 & _UINT32_MASK
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    return (state ^ state >> 16) % 65_536


@cache
def stop_words():
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def extract_terms(text):
    tokens = re.split(r"\s", text.lower(), flags=re.ASCII)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return [token for token in tokens if token not in stop_words()]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def probabilities(classifier, text):
    buckets = [bucket_of(term) for term in extract_terms(text)]
    return softmax(
        classifier.intercepts + classifier.idf[buckets] @ classifier.weights[buckets]
    )


def build_tfidf_matrices(train_texts, test_texts):
    """Return dense TF-IDF matrices with IDF fitted on train_texts and a final intercept column."""
    train_counts, test_counts = (
        [Counter(map(bucket_of, extract_terms(text))) for text in texts]
        for texts in (train_texts, test_texts)
    )
    doc_freq = Counter(bucket for counts in train_counts for bucket in counts)
    idf = {
        bucket: np.log((len(train_counts) + 1) / (freq + 1))
        for bucket, freq in doc_freq.items()
    }
    return tuple(
        np.array(
            [
                [*(counts[bucket] * idf[bucket] for bucket in idf), 1.0]
                for counts in rows
            ]
        )
        for rows in (train_counts, test_counts)
    )


def fit_newton(features, labels, sample_weights, penalty):
    """Minimize L2-penalized log loss with Newton's method and return a probability predictor."""
    classes = np.unique(labels)
    targets = (np.array(labels)[:, None] == classes).astype(float)
    n_features = features.shape[1]
    n_classes = len(classes)
    ridge = np.append(np.full(n_features - 1, penalty), 0.0)

    def objective(weights):
        label_probs = (softmax(features @ weights.T) * targets).sum(axis=1)
        return (
            -sample_weights @ np.log(label_probs + 1e-300)
            + (ridge * weights**2).sum() / 2
        )

    weights = np.zeros((n_classes, n_features))
    for _ in range(200):
        probs = softmax(features @ weights.T)
        gradient = ((probs - targets).T * sample_weights) @ features + ridge * weights
        if np.abs(gradient).max() < 1e-8:
            break
        blocks = [
            [
                (features.T * (sample_weights * probs[:, a] * ((a == b) - probs[:, b])))
                @ features
                for b in range(n_classes)
            ]
            for a in range(n_classes)
        ]
        hessian = np.block(blocks) + np.diag(np.tile(ridge, n_classes) + 1e-10)
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(n_classes, n_features)
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
    else:
        raise AssertionError("Newton's method did not converge")

    def predict_proba(rows):
        result = np.zeros((len(rows), 4))
        result[:, classes] = softmax(rows @ weights.T)
        return result

    return predict_proba
