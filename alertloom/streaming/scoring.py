"""Streaming classification of bus records and model accuracy monitoring."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertloom import schemas
from alertloom.functions.classes import is_valid_label
from alertloom.functions.times import utc_date
from alertloom.ml.evaluation import accuracy
from alertloom.ml.service import classify_as_of_sent_at
from alertloom.ml.store import ModelStore
from alertloom.ml.training import count_terms, fit_classifier
from alertloom.operators.geocoding import locate
from alertloom.operators.labels import filter_valid_labels
from alertloom.operators.messages import read_messages, with_tweet
from alertloom.scaling.reuse import cached
from alertloom.sinks.append_table import AppendTable
from alertloom.sinks.console import preview
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.tables import read_parquet
from alertloom.sources.versions import MergeRule
from alertloom.streaming.intake import good_messages
from alertloom.streaming.pairing import count_new_pairs
from alertloom.streaming.runner import CATCH_UP, Pace, StreamJob
from alertloom.streaming.state import merge_once

SCORED_MESSAGES_SCHEMA = (
    f"partition_no int, offset_no bigint, {schemas.MESSAGE}, lat double, lng double, "
    "tweet string, probability array<double>, prediction int"
)
SCORED_RECORDS_SCHEMA = (
    "partition_no int, offset_no bigint, id string, model_id bigint, prediction string"
)

_METRICS_SCHEMA = (
    "sent_day date, sentiment int, pair_count bigint, correct bigint, accuracy double"
)
_METRIC_AGGREGATES = {
    "pair_count": "sum(pair_count)",
    "correct": "sum(correct)",
    "accuracy": "sum(correct) / sum(pair_count)",
}
_PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


def train_and_score(
    spark: SparkSession,
    training_set: str,
    models: str,
    bus: str,
    gazetteer: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Fit and save a model, then geocode and score bus records, previewing each batch.

    A resumed job reuses its original model, so identical messages get identical scores.
    """
    job = StreamJob(spark, checkpoint, pace)
    store = ModelStore(spark, models)
    training_df = filter_valid_labels(
        read_parquet(spark, training_set, schemas.LABELS, spread=True)
    )
    with cached(count_terms(training_df)) as term_counts:
        model_id = job.remembered(
            "model-id", lambda: str(store.add(fit_classifier(term_counts)))
        )
        classifier = store.load(int(model_id))
        training_accuracy = accuracy(classifier.score(term_counts))

    places = read_gazetteer(spark, gazetteer).prepared()
    scores_table = AppendTable(spark, output, SCORED_MESSAGES_SCHEMA)

    def score_batch(batch: DataFrame, label: str) -> None:
        with good_messages(batch, quarantine, label) as messages:
            scored = classifier.classify(with_tweet(locate(messages, places)))
            scores_table.append(scored.withColumn("prediction", col("class_no")), label)
        preview(scores_table.read_batch(label), _PREVIEW_ROWS)
        log.info(
            "batch %s: model %s, training accuracy %s",
            label,
            model_id,
            training_accuracy,
        )

    job.follow_bus("score", bus, score_batch)
    return job


def score_with_model_in_service(
    spark: SparkSession,
    bus: str,
    models: str,
    output: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Classify each bus record with the model that was active when it was sent.

    The model list is refreshed for every batch, so new models are picked up without a restart.
    """
    store = ModelStore(spark, models)
    scores_table = AppendTable(spark, output, SCORED_RECORDS_SCHEMA)

    def score_batch(batch: DataFrame, label: str) -> None:
        required_cols = ["partition_no", "offset_no", "id", "sent_at", "tweet"]
        with cached(
            with_tweet(read_messages(batch)).select(*required_cols)
        ) as messages:
            scores_table.append(classify_as_of_sent_at(messages, store), label)

    job = StreamJob(spark, checkpoint, pace)
    job.follow_bus("score", bus, score_batch)
    return job


def watch_accuracy(
    spark: SparkSession,
    bus: str,
    labels: str,
    models: str,
    figures: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Track model accuracy per day and label by joining records to manual labels on id.

    Either side may arrive first, with any delay. Both are stored as counts per id in the state
    store, so a batch reads only the state for its own ids.
    """
    classifier = ModelStore(spark, models).newest()
    table = accuracy_figures(spark, figures)
    job = StreamJob(spark, checkpoint, pace)
    predictions = classifier.classify(with_tweet(read_messages(job.read_bus(bus))))
    pair_counts = count_new_pairs(
        predictions.withColumn("sent_day", utc_date(col("sent_at"))),
        job.read_folder(labels, schemas.LABELS).filter(
            is_valid_label(col("sentiment"))
        ),
    )
    is_correct = (col("class_no") == col("sentiment")).cast("int")
    increments = pair_counts.withColumns(
        {"correct": col("pair_count") * is_correct, "accuracy": is_correct}
    )
    job.start("match", increments, partial(merge_once, table))
    return job


def accuracy_figures(spark: SparkSession, location: str) -> VersionedTable:
    """Return the metrics table maintained by ``watch_accuracy``."""
    rule = MergeRule(["sent_day", "sentiment"], totals=_METRIC_AGGREGATES)
    return VersionedTable(spark, location, _METRICS_SCHEMA, rule)
