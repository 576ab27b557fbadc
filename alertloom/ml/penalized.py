"""Fit the classifier to convergence with L2 regularization on unscaled TF-IDF features.

MLlib's ``LogisticRegression`` scales features by their standard deviation internally, even with
standardization disabled. That makes the penalty on rare words ill-conditioned, so it takes hundreds
of passes, each sending the full gradient to the driver. Preconditioned L-BFGS takes far fewer.
"""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from alertloom.functions.classes import CLASS_NAMES
from alertloom.ml.classifier import LOG_ZERO, Classifier
from alertloom.ml.features import (
    NUM_BUCKETS,
    TERM_COUNTS_COLUMN,
    sparse_indices,
    sparse_values,
)
from alertloom.ml.log_loss import (
    Loss,
    build_feature_blocks,
    compute_feature_cosines,
    compute_log_loss,
)

MAX_ITERATIONS = 5_000

# The preconditioner models co-occurrence for this many features. Affects convergence speed only.
_NUM_FREQUENT_FEATURES = 512
# Damping that keeps the curvature positive, despite rounding, for features that always co-occur.
_SLACK = 1e-4
_LBFGS_HISTORY_SIZE = 20
# Armijo condition: a step must achieve this fraction of the predicted decrease, up to rounding.
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-13
_STEP_LENGTHS = 0.25 ** np.arange(25)

log = logging.getLogger(__name__)


class FitResult(NamedTuple):
    """A fitted classifier with its iteration count and convergence status."""

    classifier: Classifier
    iterations: int
    converged: bool


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Weighted TF-IDF vectors, reusable across fits. Cache ``blocks``: every iteration reads them.

    Labels are indices into ``classes``, which lists only the observed classes. Row weights sum to
    1, and ``shares`` holds each class's total weight. ``common`` is a mask of the intercept and the
    most frequent features, and ``overlap`` holds their co-occurrence cosine similarities.
    """

    blocks: DataFrame
    classes: list[int]
    shares: np.ndarray
    idf: np.ndarray
    common: np.ndarray
    overlap: np.ndarray

    @classmethod
    def of(cls, term_counts_df: DataFrame, balanced: bool = False) -> Self:
        """Fit the IDF on cached term counts and build a training set.

        If ``balanced``, all classes get the same total weight.
        """
        class_counts = dict(
            sorted(term_counts_df.groupBy("sentiment").count().collect())
        )
        if not class_counts:
            raise ValueError("there is no usable label to learn from")
        classes = list(class_counts)
        counts = np.array(list(class_counts.values()))
        priors = (
            np.full(len(classes), 1 / len(classes))
            if balanced
            else counts / counts.sum()
        )
        label = array_position(lit(classes), col("sentiment")).cast("int") - 1
        examples_df = term_counts_df.select(
            label.alias("label"),
            get(lit((priors / counts).tolist()), label).alias("weight"),
            sparse_indices(TERM_COUNTS_COLUMN).alias("buckets"),
            sparse_values(TERM_COUNTS_COLUMN).alias("counts"),
        )
        idf = (
            IDF(inputCol=TERM_COUNTS_COLUMN, outputCol="tfidf", minDocFreq=1)
            .fit(term_counts_df)
            .idf.toArray()
        )
        ranks = idf[idf != 0].argsort(kind="stable").argsort()
        blocks = build_feature_blocks(examples_df, idf)
        is_frequent = np.append(ranks < _NUM_FREQUENT_FEATURES, True)
        return cls(
            blocks,
            classes,
            priors,
            idf,
            is_frequent,
            compute_feature_cosines(blocks, is_frequent),
        )

    def fit(
        self, penalty: float, tolerance: float, max_iterations: int = MAX_ITERATIONS
    ) -> FitResult:
        """Minimize the mean log loss plus ``penalty`` / 2 times the sum of the squared weights.

        The fit has converged when the relative optimality gap is at most ``tolerance``.
        """
        if penalty <= 0:
            raise ValueError(
                "without a positive penalty there may be no minimum to converge to"
            )
        buckets = np.flatnonzero(self.idf)
        penalties = np.append(np.full(len(buckets), penalty), 0.0)

        def objective(coefficients: np.ndarray) -> Loss:
            loss, gradient, curvature = compute_log_loss(self.blocks, coefficients)
            l2_gradient = penalties * coefficients
            return Loss(
                loss + _dot(l2_gradient, coefficients) / 2,
                gradient + l2_gradient,
                curvature,
            )

        def precondition(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
            scales = np.sqrt(curvature[self.common])
            approx_hessian = self.overlap * np.outer(scales, scales) + np.diag(
                penalty + _SLACK * scales**2
            )
            step = gradient / (curvature + penalty)
            step[:, self.common] = np.linalg.solve(
                approx_hessian, gradient[:, self.common].T
            ).T
            return step

        def has_converged(loss: Loss) -> bool:
            # The L2 penalty gives strong convexity in the weights, which bounds the optimality gap.
            return (
                _dot(loss.slopes, loss.slopes) / (2 * penalty) <= tolerance * loss.value
            )

        initial_point = np.zeros((len(self.classes), len(penalties)))
        initial_point[:, -1] = np.log(self.shares) - np.log(self.shares).mean()
        solution, iterations, converged = _minimize(
            objective, precondition, has_converged, initial_point, max_iterations
        )
        log.debug(
            "%d iterations on %d buckets with the penalty %g",
            iterations,
            len(buckets),
            penalty,
        )

        intercepts = np.full(len(CLASS_NAMES), LOG_ZERO)
        intercepts[self.classes] = solution[:, -1]
        weights = np.zeros((NUM_BUCKETS, len(CLASS_NAMES)))
        weights[np.ix_(buckets, self.classes)] = solution[:, :-1].T
        return FitResult(
            Classifier(intercepts, self.idf, weights), iterations, converged
        )


def _minimize(
    objective: Callable[[np.ndarray], Loss],
    precondition: Callable,
    has_converged: Callable[[Loss], bool],
    point: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, int, bool]:
    """Run L-BFGS from ``point``; return the final point, iteration count and convergence status."""
    loss = objective(point)
    iterations = 0
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while iterations < max_iterations and not has_converged(loss):
        direction = _lbfgs_direction(loss, history, precondition)
        for step_length in _STEP_LENGTHS:
            step = step_length * direction
            new_loss = objective(point + step)
            if new_loss.value <= loss.value * (
                1 + _ROUNDING_TOLERANCE
            ) + _SUFFICIENT_DECREASE * _dot(loss.slopes, step):
                break
        else:
            break
        grad_delta = new_loss.slopes - loss.slopes
        if (step_curvature := _dot(step, grad_delta)) > 0:
            history.append(
                (step.astype(np.float32), grad_delta.astype(np.float32), step_curvature)
            )
        point = point + step
        loss = new_loss
        iterations = iterations + 1
    return point, iterations, has_converged(loss)


def _lbfgs_direction(
    loss: Loss, history: Sequence[tuple], precondition: Callable
) -> np.ndarray:
    """Compute the preconditioned L-BFGS search direction using the two-loop recursion."""
    direction, alphas = -loss.slopes, []
    for step, grad_delta, step_curvature in reversed(history):
        alphas.append(_dot(step, direction) / step_curvature)
        direction -= alphas[-1] * grad_delta
    direction = precondition(direction, loss.curvature)
    if history:
        _, grad_delta, step_curvature = history[-1]
        direction *= step_curvature / _dot(
            grad_delta, precondition(grad_delta, loss.curvature)
        )
    for step, grad_delta, step_curvature in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / step_curvature
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("ij,ij", left, right))
