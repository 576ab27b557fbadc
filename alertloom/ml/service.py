"""Model serving periods and point-in-time classification."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from alertloom.functions.classes import class_name
from alertloom.ml.classifier import Classifier
from alertloom.ml.evaluation import score_with_models
from alertloom.ml.store import ModelStore

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def classify_as_of_sent_at(messages_df: DataFrame, store: ModelStore) -> DataFrame:
    """Add the ``model_id`` and ``prediction`` of the latest model as of each row's ``sent_at``.

    Both are null for rows that predate the first model. Only models whose serving period overlaps
    the input's time range are loaded, and each row is scored only by its assigned model.
    """
    sent_micros = unix_micros("sent_at")
    min_sent, max_sent = messages_df.agg(F.min(sent_micros), F.max(sent_micros)).first()
    period_filters = {
        model_id: sent_micros.between(start, end)
        for model_id, (start, end) in get_serving_periods(store).items()
        if min_sent is not None and start <= max_sent and end >= min_sent
    }
    model_id_cases = (
        when(in_period, model_id) for model_id, in_period in period_filters.items()
    )
    assigned_df = messages_df.withColumn(
        "model_id", coalesce(*model_id_cases, lit(None)).cast("bigint")
    )

    def classify(classifiers: dict[int, Classifier]) -> DataFrame:
        class_cases = (
            when(period_filters[model_id], col(f"class_{model_id}"))
            for model_id in classifiers
        )
        matched_df = assigned_df.filter(col("model_id").isin(list(classifiers)))
        prediction = class_name(coalesce(*class_cases, lit(None)).cast("int"))
        return score_with_models(matched_df, classifiers).select(
            *assigned_df.columns, prediction.alias("prediction")
        )

    unmatched_df = assigned_df.filter(col("model_id").isNull())
    classified_df = store.with_models(list(period_filters), classify)
    return classified_df.unionByName(unmatched_df, allowMissingColumns=True)


def get_serving_periods(store: ModelStore) -> dict[int, tuple[int, int]]:
    """Return each model's inclusive serving period in microseconds. Ties go to the highest id."""
    period_starts_df = (
        store.versions().groupBy(unix_micros("saved_at")).agg(F.max("model_id"))
    )
    timeline = [*sorted(period_starts_df.collect()), (_MAX_TIMESTAMP_MICROS, None)]
    return {
        model_id: (start, end - 1) for (start, model_id), (end, _) in pairwise(timeline)
    }
