"""Training set statistics for regularized fitting, each computed in one Spark aggregation.

Features are the hash buckets with a non-zero IDF, followed by a bias feature that is 1 in every
row and whose coefficient is the intercept.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Sparse layout: label, weight and feature count per row; index ("place") and value per feature.
_BLOCK_DTYPES = {
    "label": "<i1",
    "weight": "<f8",
    "size": "<i4",
    "place": "<i4",
    "value": "<f8",
}
_SUMS_SCHEMA = "line bigint, loss double, sums array<double>"

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Loss(NamedTuple):
    """Loss value, gradient (``slopes``) by label and feature, and mean curvature per feature."""

    value: float
    slopes: np.ndarray
    curvature: np.ndarray


def build_feature_blocks(df: DataFrame, idf: np.ndarray) -> DataFrame:
    """Pack rows of ``label``, ``weight``, ``buckets`` and ``counts`` into sparse TF-IDF blocks.

    Each Arrow batch becomes one row, which Spark passes to NumPy much faster than many small rows.
    """
    return df.mapInArrow(
        partial(_pack_blocks, idf),
        ", ".join(f"{name} binary" for name in _BLOCK_DTYPES),
    )


def compute_log_loss(blocks: DataFrame, coefficients: np.ndarray) -> Loss:
    """Compute the weighted log loss for ``coefficients`` of shape (labels, features)."""
    loss, sums = _aggregate_blocks(blocks, _loss_sums, coefficients)
    return Loss(loss, np.vstack([-sums[1:].sum(axis=0), sums[1:]]), sums[0])


def compute_feature_cosines(blocks: DataFrame, chosen: np.ndarray) -> np.ndarray:
    """Compute pairwise co-occurrence cosine similarity for the features in the ``chosen`` mask."""
    cooccurrence = _aggregate_blocks(blocks, _feature_pair_weights, chosen)[1].reshape(
        chosen.sum(), -1
    )
    norms = np.sqrt(cooccurrence.diagonal())
    return (cooccurrence + np.triu(cooccurrence, 1).T) / np.outer(norms, norms)


def _aggregate_blocks(
    blocks: DataFrame, sum_up: Callable, broadcast_value: np.ndarray
) -> tuple[float, np.ndarray]:
    """Apply ``sum_up`` to each partition's blocks and sum the resulting losses and matrices.

    The driver receives one matrix, rounded to float32, regardless of the number of partitions.
    """
    sc = blocks.sparkSession.sparkContext
    shared = sc.broadcast(broadcast_value)
    vector_sum = vector_to_array(
        Summarizer.sum(array_to_vector(col("sums"))), "float32"
    )
    try:
        totals = (
            blocks.coalesce(sc.defaultParallelism)
            .mapInArrow(partial(_sum_partition, sum_up, shared), _SUMS_SCHEMA)
            .groupBy("line")
            .agg(F.sum("loss").alias("loss"), vector_sum.alias("sums"))
            .toArrow()
            .sort_by("line")
        )
    finally:
        shared.destroy()
    return totals["loss"][0].as_py(), np.stack(totals["sums"].to_numpy(), dtype=float)


def _pack_blocks(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_indices = np.cumsum(idf != 0) - 1
    for batch in batches:
        buckets, counts = (
            batch[name].flatten().to_numpy() for name in ("buckets", "counts")
        )
        row_indices = np.arange(len(batch)).repeat(
            batch["buckets"].value_lengths().to_numpy()
        )
        is_feature = idf[buckets] != 0
        sizes = np.bincount(row_indices[is_feature], minlength=len(batch))
        block = {
            "label": batch["label"].to_numpy(),
            "weight": batch["weight"].to_numpy(),
            "size": sizes + 1,
            "place": np.insert(
                feature_indices[buckets[is_feature]],
                sizes.cumsum(),
                feature_indices[-1] + 1,
            ),
            "value": np.insert((counts * idf[buckets])[is_feature], sizes.cumsum(), 1),
        }
        yield pa.record_batch(
            {
                name: [block[name].astype(dtype).tobytes()]
                for name, dtype in _BLOCK_DTYPES.items()
            }
        )


def _sum_partition(
    sum_up: Callable, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        [
            np.frombuffer(batch[name][row].as_buffer(), dtype)
            for name, dtype in _BLOCK_DTYPES.items()
        ]
        for batch in batches
        for row in range(len(batch))
    )
    loss, sums = sum_up(blocks, shared.value)
    yield pa.record_batch(
        {"line": range(len(sums)), "loss": [loss] * len(sums), "sums": [*sums]}
    )


def _loss_sums(
    blocks: Iterator[list], coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Sum loss and gradients. Gradients total 0 across labels, so row 0 holds curvature instead."""
    loss, sums = 0.0, np.zeros_like(coefficients)
    for labels, weights, sizes, indices, values in blocks:
        row_indices, offsets, indices = (
            np.arange(len(labels)),
            sizes.cumsum() - sizes,
            indices.astype(np.intp),
        )
        logits = np.array(
            [np.add.reduceat(coef[indices] * values, offsets) for coef in coefficients]
        )
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        normalizer = exp_logits.sum(axis=0)
        loss += (weights * (np.log(normalizer) - logits[labels, row_indices])).sum()

        multipliers = exp_logits / normalizer
        curvature = (multipliers * (1 - multipliers)).mean(axis=0)
        multipliers[labels, row_indices] -= 1
        multipliers[0] = curvature
        for i, factors in enumerate(multipliers * weights):
            contributions = factors.repeat(sizes) * (values if i else values**2)
            sums[i] += np.bincount(indices, contributions, sums.shape[1])
    return loss, sums


def _feature_pair_weights(
    blocks: Iterator[list], chosen: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the weighted, upper-triangular feature co-occurrence matrix, flattened to one row."""
    subset_indices = chosen.cumsum() - 1
    num_features = chosen.sum()
    sums = np.zeros(num_features * num_features)
    for _, weights, sizes, indices, _ in blocks:
        rows = np.arange(len(sizes)).repeat(sizes)[chosen[indices]]
        cols = subset_indices[indices][chosen[indices]]
        has_next = np.append(np.diff(rows) == 0, False)
        left = right = np.arange(len(cols))
        while len(left):
            np.add.at(
                sums, cols[left] * num_features + cols[right], weights[rows[left]]
            )
            can_advance = has_next[right]
            left = left[can_advance]
            right = right[can_advance] + 1
    return 0.0, sums[None]
