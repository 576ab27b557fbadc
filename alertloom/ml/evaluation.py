"""Evaluate saved models against manual labels and measure drift between model versions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from alertloom.functions.classes import CLASS_NUMBERS, class_name
from alertloom.ml.classifier import Classifier
from alertloom.ml.features import TERM_COUNTS_COLUMN, with_terms
from alertloom.ml.store import ModelStore
from alertloom.sinks.tables import empty_table

_DRIFT_SCHEMA = "model_id bigint, old_class int, post_count bigint, changed bigint, mean_shift double"


def accuracy(scored: DataFrame, prediction_col: str = "class_no") -> float | None:
    """Return the fraction of rows whose prediction matches the label, or None for empty input."""
    return scored.agg(
        avg((col(prediction_col) == col("sentiment")).cast("double"))
    ).first()[0]


def score_with_models(df: DataFrame, classifiers: dict[int, Classifier]) -> DataFrame:
    """Add ``class_ID`` and ``probability_ID`` for each model id, hashing a message only once."""
    scored = with_terms(df).select(*df.columns, TERM_COUNTS_COLUMN)
    for model_id, classifier in classifiers.items():
        scored = classifier.score(
            scored, f"class_{model_id}", f"probability_{model_id}"
        )
    return scored


def confusion_matrix(labelled: DataFrame, classifier: Classifier) -> DataFrame:
    """Count rows for all 16 (label, predicted class) pairs, including zero counts."""
    pairs = classifier.classify(labelled).select(
        "sentiment", "class_no", lit(1).alias("rows")
    )
    classes = explode(lit(list(CLASS_NUMBERS)))
    labels = labelled.sparkSession.range(1, numPartitions=1).select(
        classes.alias("sentiment")
    )
    zero_counts = labels.select(
        "sentiment", classes.alias("class_no"), lit(0).alias("rows")
    )

    label_total = F.sum("row_count").over(Window.partitionBy("sentiment"))
    return (
        pairs.unionByName(zero_counts)
        .groupBy("sentiment", "class_no")
        .agg(
            class_name(col("sentiment")).alias("label_name"),
            class_name(col("class_no")).alias("prediction"),
            F.sum("rows").alias("row_count"),
        )
        .withColumn("label_share", try_divide("row_count", label_total))
    )


def calibration(labelled: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute mean confidence and accuracy per confidence bin of width 0.1."""
    confidence = array_max("probability")
    confidence_bin = least(floor(confidence * 10), lit(9))
    return (
        classifier.classify(labelled)
        .groupBy((confidence_bin * 10).cast("int").alias("from_percent"))
        .agg(
            count("*").alias("row_count"),
            avg(confidence).alias("mean_confidence"),
            avg((col("class_no") == col("sentiment")).cast("double")).alias("accuracy"),
        )
    )


def class_metrics(labelled: DataFrame, store: ModelStore) -> DataFrame:
    """Compute per-class precision, recall and F1, plus overall accuracy, for each saved model."""

    def count_pairs(classifiers: dict[int, Classifier]) -> DataFrame:
        predictions = map_from_arrays(
            lit(list(classifiers)).cast("array<bigint>"),
            array(*(f"class_{model_id}" for model_id in classifiers)).cast(
                "array<int>"
            ),
        )
        return (
            score_with_models(labelled, classifiers)
            .select("sentiment", explode(predictions).alias("model_id", "given"))
            .groupBy("model_id", "sentiment", "given")
            .count()
        )

    pair_counts = store.with_models(store.model_ids(), count_pairs)
    is_actual, is_predicted = (
        col(name) == col("class_no") for name in ("sentiment", "given")
    )
    conditions = {
        "labelled": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    counts = (
        store.versions()
        .join(pair_counts, "model_id", "left")
        .withColumn("class_no", explode(lit(list(CLASS_NUMBERS))))
        .groupBy("model_id", "class_no")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    model_window = Window.partitionBy("model_id")
    return counts.withColumns(
        {
            "class_precision": try_divide("correct", "predicted"),
            "class_recall": try_divide("correct", "labelled"),
            "f1": try_divide(2 * col("correct"), col("labelled") + col("predicted")),
            "accuracy": try_divide(
                F.sum("correct").over(model_window),
                F.sum("labelled").over(model_window),
            ),
        }
    )


def version_drift(messages: DataFrame, store: ModelStore) -> DataFrame:
    """Compute prediction changes and mean probability shift per model and predecessor's class."""

    def build_drift_struct(old_id: int, new_id: int) -> Column:
        old_probs = col(f"probability_{old_id}")
        new_probs = col(f"probability_{new_id}")
        return struct(
            lit(new_id).cast("bigint").alias("model_id"),
            col(f"class_{old_id}").alias("old_class"),
            (col(f"class_{old_id}") != col(f"class_{new_id}")).alias("differs"),
            (sum(F.abs(new_probs[n] - old_probs[n]) for n in CLASS_NUMBERS) / 2).alias(
                "shift"
            ),
        )

    def compare_versions(classifiers: dict[int, Classifier]) -> DataFrame:
        drift_structs = array(
            *(
                build_drift_struct(old_id, new_id)
                for old_id, new_id in pairwise(classifiers)
            )
        )
        return (
            score_with_models(messages, classifiers)
            .select(inline(drift_structs))
            .groupBy("model_id", "old_class")
            .agg(
                count("*").alias("post_count"),
                count_if("differs").alias("changed"),
                avg("shift").alias("mean_shift"),
            )
        )

    model_ids = store.model_ids()
    if len(model_ids) < 2:
        return empty_table(messages.sparkSession, _DRIFT_SCHEMA)
    return store.with_models(model_ids, compare_versions, overlap=1)
