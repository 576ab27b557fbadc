"""Deterministic train/holdout split, grouped by post and stratified by class."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    pmod,
    substr,
    xxhash64,
)

from alertloom.functions.classes import CLASS_NUMBERS
from alertloom.scaling.joins import salted_join
from alertloom.scaling.reuse import materialize

HOLDOUT_FRACTION = 0.2

_BUCKETS_PER_CLASS = 1_000
_FRACTION_TOLERANCE = 0.03


def mark_held_out(
    labelled_df: DataFrame, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Flag about ``fraction`` of each class as ``held_out``, keeping the rows of an id together.

    Posts are hashed into buckets within each class and the first buckets are held out, so a post
    normally stays in the same split as labels are added. Buckets are reassigned only when posts
    with many labels skew a class's holdout fraction.
    """
    id_key = concat(lit("id:"), "id")
    row_key = concat(lit("row:"), "columnid")
    keyed_df = labelled_df.withColumn("post", coalesce(id_key, row_key))
    class_counts = array(
        *(count_if(col("sentiment") == class_no) for class_no in CLASS_NUMBERS)
    )
    majority_class = array_position("per_class", array_max("per_class")) - 1
    bucket = majority_class * _BUCKETS_PER_CLASS + pmod(
        xxhash64("post"), lit(_BUCKETS_PER_CLASS)
    )
    posts_df = materialize(
        keyed_df.groupBy("post")
        .agg(class_counts.alias("per_class"), count("*").alias("labels"))
        .withColumn("lot", bucket.cast("int"))
    )

    bucket_counts = np.zeros(
        (len(CLASS_NUMBERS) * _BUCKETS_PER_CLASS, len(CLASS_NUMBERS))
    )
    class_sums = (F.sum(col("per_class")[class_no]) for class_no in CLASS_NUMBERS)
    for bucket_no, *counts in posts_df.groupBy("lot").agg(*class_sums).collect():
        bucket_counts[bucket_no] = counts
    holdout_flags = "".join(
        "1" if selected else "0"
        for selected in _select_holdout_buckets(bucket_counts, fraction)
    )

    is_held_out = substr(lit(holdout_flags), col("lot") + 1, lit(1)) == "1"
    assignments_df = posts_df.select("post", "labels", is_held_out.alias("held_out"))
    return salted_join(keyed_df, assignments_df, ["post"], rows_per_key="labels").drop(
        "post", "labels"
    )


def _select_holdout_buckets(bucket_counts: np.ndarray, fraction: float) -> np.ndarray:
    """Select the first buckets of each class, then rebalance greedily, largest bucket first."""
    bucket_fractions = bucket_counts / np.maximum(bucket_counts.sum(axis=0), 1)
    selected = (
        np.arange(len(bucket_counts)) % _BUCKETS_PER_CLASS
        < fraction * _BUCKETS_PER_CLASS
    )
    current = bucket_fractions[selected].sum(axis=0)

    def split_error(class_fractions: np.ndarray) -> float:
        return np.square(
            np.maximum(np.abs(class_fractions - fraction) - _FRACTION_TOLERANCE, 0)
        ).sum()

    largest_first = np.argsort(-bucket_fractions.max(axis=1), kind="stable")
    improved = True
    while improved:
        improved = False
        for bucket in largest_first:
            candidate = (
                current - bucket_fractions[bucket]
                if selected[bucket]
                else current + bucket_fractions[bucket]
            )
            if split_error(candidate) < split_error(current):
                current, selected[bucket], improved = (
                    candidate,
                    not selected[bucket],
                    True,
                )
    return selected
