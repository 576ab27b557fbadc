"""A text quality classifier trained with positive-unlabelled (PU) learning.

The corpus is an unlabelled mixture of good (positive) and bad (negative) texts. Given the class
prior, the loss on negatives can be estimated without any labelled negatives, as the loss on the
corpus minus the prior times the loss on trusted texts. Training minimizes this unbiased risk with
a non-negativity correction (Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator", 2017).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from alertloom.llm.batches import map_texts
from alertloom.llm.descent import minimize_adam
from alertloom.llm.rows import text_hash_fraction
from alertloom.llm.text_style import extract_style_features
from alertloom.scaling.reuse import materialize

# Maximum number of trusted texts to train on. A corpus up to this size is also collected to the
# driver.
SAMPLE_TEXTS = 20_000

_BALANCED_PRIOR = 0.5
_REG_PARAM = 0.015
_NUM_STEPS = 200
_LEARNING_RATE = 0.1
_MIN_FEATURE_SCALE = 0.05
_SCORE_BINS = 100
_TEXTS_PER_TASK = 500_000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the deviation of a text's style features from trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Texts with no words score 0."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(extract_style_features(texts))),
            "double",
        )

    def probabilities(self, styles: np.ndarray) -> np.ndarray:
        margins = (
            _deviation_features(styles, self.centre, self.spread) * self.weights
        ).sum(axis=1)
        return np.where(styles[:, 0] > 0, _sigmoid(margins), 0)


@dataclass(frozen=True)
class _Corpus:
    """Style features of ``size`` distinct texts: an array if small, else a DataFrame of blocks."""

    size: int
    styles: np.ndarray | DataFrame

    def total(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all texts, using ``sum_block`` for the partial sum of each feature block."""
        if isinstance(self.styles, np.ndarray):
            return sum_block(self.styles)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            blocks = (
                np.frombuffer(row["block"]).reshape(row["texts"], -1) for row in rows
            )
            if block_sums := [sum_block(block) for block in blocks]:
                yield pa.record_batch(
                    {"part": [np.sum(block_sums, axis=0, dtype=float)]}
                )

        partition_sums = self.styles.mapInArrow(
            sum_partition, "part array<double>"
        ).collect()
        return np.sum([row.part for row in partition_sums], axis=0)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` column between 0 and 1, computed from the full text alone.

    Null and blank texts score 0, and duplicate rows get the same score. No shuffle is required.
    """
    return docs.withColumn("quality_score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged; see ``with_quality``."""
    return docs.filter(model.score() >= min_score)


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, sample_texts: int = SAMPLE_TEXTS
) -> QualityModel:
    """Fit a model on the corpus, using documents with a ``doc_id`` in ``trusted_ids`` as positives.

    Up to ``sample_texts`` trusted texts are used. The unlabelled loss and the class prior are
    computed over all documents. Texts are deduplicated, and blank ones are ignored. With fewer
    than two trusted texts, every text that contains words scores 0.5.
    """
    trusted, corpus = _collect_style_features(docs, trusted_ids, sample_texts)
    zero_weights = np.zeros(2 * trusted.shape[1] + 1)
    if len(trusted) < 2:
        return QualityModel(
            np.zeros(trusted.shape[1]),
            np.ones(trusted.shape[1]),
            zero_weights,
            _BALANCED_PRIOR,
        )

    centre = np.median(trusted, axis=0)
    spread = np.maximum(trusted.std(axis=0), _MIN_FEATURE_SCALE)
    featurize = partial(_deviation_features, centre=centre, spread=spread)

    # With a balanced prior, the uncorrected risk amounts to classifying trusted texts against the
    # corpus. This needs no true prior, and ranks texts well enough to estimate one from the
    # held-out half of the trusted texts.
    ranker_weights = _minimize_risk(
        trusted[::2],
        corpus,
        featurize,
        _BALANCED_PRIOR,
        zero_weights,
        non_negative=False,
    )
    prior = _estimate_prior(
        corpus,
        QualityModel(centre, spread, ranker_weights, _BALANCED_PRIOR),
        trusted[1::2],
    )

    # Shrink the prior: an overestimate forces false positives, but a slight underestimate is safe.
    shrunk_prior = prior * (1 - 1 / math.sqrt(len(trusted)))
    weights = _minimize_risk(
        trusted, corpus, featurize, shrunk_prior, ranker_weights, non_negative=True
    )
    return QualityModel(centre, spread, weights, prior)


def _minimize_risk(
    trusted: np.ndarray,
    corpus: _Corpus,
    featurize: Callable[[np.ndarray], np.ndarray],
    prior: float,
    initial_weights: np.ndarray,
    non_negative: bool,
) -> np.ndarray:
    """Return the weights that minimize the PU risk under sigmoid loss, given the class ``prior``.

    Each step aggregates over all texts, which takes one Spark job for a large corpus.
    """
    positives = featurize(trusted)
    l2_penalties = np.append(
        np.full(len(initial_weights) - 1, _REG_PARAM / math.sqrt(len(positives))), 0
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        def sum_unlabelled_loss_and_grad(styles: np.ndarray) -> np.ndarray:
            return len(styles) * np.append(
                *_sigmoid_loss(featurize(styles), weights, label=-1)
            )

        _, pos_grad = _sigmoid_loss(positives, weights, label=1)
        pos_as_neg_loss, pos_as_neg_grad = _sigmoid_loss(positives, weights, label=-1)
        means = corpus.total(sum_unlabelled_loss_and_grad) / corpus.size
        unlabelled_loss = means[0]
        unlabelled_grad = means[1:]
        neg_grad = unlabelled_grad - prior * pos_as_neg_grad
        if non_negative and unlabelled_loss < prior * pos_as_neg_loss:
            # True risk is never negative, so the model is overfitting. Push the estimate back up.
            return l2_penalties * weights - neg_grad
        return l2_penalties * weights + prior * pos_grad + neg_grad

    return minimize_adam(compute_gradient, initial_weights, _NUM_STEPS, _LEARNING_RATE)


def _estimate_prior(
    corpus: _Corpus, ranker: QualityModel, trusted: np.ndarray
) -> float:
    """Estimate the class prior from the top-scoring texts, which include almost no negatives.

    Above such a threshold, the fraction of the corpus is ``prior`` times the fraction of trusted
    texts. The threshold with the lowest upper confidence bound on that ratio is used (Garg et al.,
    "Mixture proportion estimation and PU learning", 2021).
    """
    scores = ranker.probabilities(trusted)
    thresholds = np.unique(
        np.quantile(scores, np.arange(_SCORE_BINS) / _SCORE_BINS, method="lower")
    )

    def compute_histogram(styles: np.ndarray) -> np.ndarray:
        bin_indices = np.searchsorted(
            thresholds, ranker.probabilities(styles), side="right"
        )
        return np.bincount(bin_indices, minlength=len(thresholds) + 1)

    counts = corpus.total(compute_histogram)
    corpus_fraction = 1 - counts.cumsum()[:-1] / counts.sum()
    trusted_fraction = (scores >= thresholds[:, None]).mean(axis=1)
    error_margin = 1 / math.sqrt(len(scores)) + 1 / math.sqrt(counts.sum())
    best_idx = np.argmin((corpus_fraction + error_margin) / trusted_fraction)
    return min(float(corpus_fraction[best_idx] / trusted_fraction[best_idx]), 1.0)


def _collect_style_features(
    docs: DataFrame, trusted_ids: DataFrame, sample_size: int
) -> tuple[np.ndarray, _Corpus]:
    """Extract style features for up to ``sample_size`` trusted texts and the corpus in one scan."""
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    trusted_flags = broadcast(sampled_ids.withColumn("trusted", lit(True)))
    style_col = map_texts(_style_feature_lists, "array<double>")
    styles = materialize(
        docs.select("doc_id", "text")
        .join(trusted_flags, "doc_id", "left")
        .filter(col("text").rlike(r"\S"))
        .select("trusted", text_hash_fraction().alias("draw"), style_col.alias("style"))
        .groupBy("draw", "style")
        .agg(F.max("trusted").alias("trusted"))
    )
    num_texts = styles.count()
    num_features = extract_style_features(pa.array([""])).shape[1]

    def collect_sample(df: DataFrame) -> np.ndarray:
        sample = df.orderBy("draw").limit(sample_size)
        return (
            pc.list_flatten(sample.toArrow()["style"])
            .to_numpy()
            .reshape(-1, num_features)
        )

    trusted = collect_sample(styles.filter("trusted"))
    if num_texts <= sample_size:
        return trusted, _Corpus(num_texts, collect_sample(styles))
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, num_texts // _TEXTS_PER_TASK
    )
    sorted_styles = (
        styles.coalesce(num_partitions).sortWithinPartitions("draw").select("style")
    )
    blocks = sorted_styles.mapInArrow(
        _pack_feature_blocks, "texts bigint, block binary"
    )
    return trusted, _Corpus(num_texts, materialize(blocks))


def _pack_feature_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as one binary value, so Python can read it without per-row overhead."""
    for batch in batches:
        block = batch["style"].flatten().to_numpy().tobytes()
        yield pa.record_batch({"texts": [len(batch)], "block": [block]})


def _style_feature_lists(texts: pa.Array) -> pa.Array:
    styles = extract_style_features(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(styles) + 1) * styles.shape[1], styles.ravel()
    )


def _deviation_features(
    styles: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return each feature's log-scaled deviations above and below ``centre``, plus an intercept."""
    standardized = (styles - centre) / spread
    deviations = np.log1p(np.maximum(np.hstack([standardized, -standardized]), 0))
    return np.column_stack([deviations, np.ones(len(styles))])


def _sigmoid_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean loss and its gradient, treating every row as having ``label`` (1 or -1)."""
    losses = _sigmoid(-label * (features @ weights))
    return losses.mean(), -label * ((losses * (1 - losses)) @ features) / len(features)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
