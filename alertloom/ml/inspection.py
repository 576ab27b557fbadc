"""Inspect individual predictions: scores, low-confidence alerts and term contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from alertloom.functions.classes import CLASS_NUMBERS, class_name, is_valid_label
from alertloom.ml.classifier import Classifier
from alertloom.ml.features import (
    NUM_BUCKETS,
    explode_with_counts,
    with_bucket,
    with_terms,
)
from alertloom.ml.store import WEIGHT_COLUMNS, ModelStore
from alertloom.operators.index import get_latest_documents
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.reuse import with_expensive_column

MIN_CONFIDENCE = 0.6

# Probabilities below this are reported as 0, since doubles lose precision near underflow.
_EPSILON = 1e-300

# A model has at most one row of six numeric values per bucket.
_MAX_WEIGHTS_BYTES = NUM_BUCKETS * 100


def score_documents(documents_df: DataFrame, store: ModelStore) -> DataFrame:
    """Return the serving model's id, class probabilities and prediction for each document."""
    model_id, classifier = store.in_service()
    probability = transform(
        "probability", lambda p: when(p < _EPSILON, 0.0).otherwise(p)
    )
    return (
        classifier.classify(documents_df)
        .withColumns(
            {"model_id": lit(model_id).cast("bigint"), "probability": probability}
        )
        .select("doc_no", "model_id", "probability", "class_no", "prediction")
    )


def find_uncertain_alerts(
    documents_df: DataFrame,
    labels_df: DataFrame,
    classifier: Classifier,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return unlabelled alerts whose highest class probability is below ``min_confidence``."""
    labelled_ids_df = (
        labels_df.filter(is_valid_label(col("sentiment"))).select("id").distinct()
    )
    unlabelled_df = get_latest_documents(
        documents_df.select("id", "doc_no", "tweet")
    ).join(labelled_ids_df, "id", "left_anti")
    class_sort_keys = (
        struct(
            (-col("probability")[class_no]).alias("doubt"),
            lit(class_no).alias("class_no"),
        )
        for class_no in CLASS_NUMBERS
    )
    ranked_df = with_expensive_column(
        classifier.classify(unlabelled_df),
        "ranking",
        sort_array(array(*class_sort_keys)),
    )
    top_class = col("ranking")[0]
    runner_up = col("ranking")[1]
    return ranked_df.select(
        "id",
        "doc_no",
        "tweet",
        class_name(top_class.class_no).alias("prediction"),
        class_name(runner_up.class_no).alias("runner_up"),
        (-top_class.doubt).alias("confidence"),
    ).filter(col("confidence") < min_confidence)


def find_top_contributing_terms(
    documents_df: DataFrame, store: ModelStore
) -> DataFrame:
    """Return the serving model's prediction and its top contributing term for each document.

    A document's terms stay in one partition, so only one row per document is shuffled.
    """
    model_id, classifier = store.in_service()
    scored_df = classifier.score(with_terms(documents_df.select("doc_no", "tweet")))
    terms_df = with_bucket(
        explode_with_counts(scored_df, "terms", "term", "doc_no", "class_no")
    )
    weights_df = (
        store.weights()
        .filter(col("model_id") == model_id)
        .select("bucket_no", "idf", array(*WEIGHT_COLUMNS).alias("weights"))
    )
    contribution = col("uses") * col("idf") * get("weights", col("class_no"))
    term_sort_key = when(
        contribution > 0, struct((-contribution).alias("lack"), "term")
    )
    return (
        lookup_join(terms_df, weights_df, ["bucket_no"], "left", _MAX_WEIGHTS_BYTES)
        .select("doc_no", "class_no", term_sort_key.alias("support"))
        .groupBy("doc_no")
        .agg(F.max("class_no").alias("class_no"), F.min("support").alias("best"))
        .select(
            "doc_no",
            class_name(col("class_no")).alias("prediction"),
            col("best.term").alias("top_term"),
            (-col("best.lack")).alias("contribution"),
        )
    )
