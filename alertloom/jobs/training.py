"""Jobs for training, saving and promoting models."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif, when

from alertloom import folders, schemas
from alertloom.functions.classes import class_name
from alertloom.functions.times import parse_time
from alertloom.ml.evaluation import accuracy
from alertloom.ml.features import TERM_COUNTS_COLUMN
from alertloom.ml.penalized import TrainingSet
from alertloom.ml.store import ModelStore
from alertloom.ml.training import (
    count_terms,
    fit_classifier,
    fit_pipeline,
    load_pipeline,
)
from alertloom.ml.vocabulary import bucket_idf
from alertloom.operators.labels import filter_valid_labels, with_validation_error
from alertloom.operators.preprocessing import KEPT
from alertloom.scaling.reuse import cached, materialize
from alertloom.sinks.append_table import AppendTable
from alertloom.sinks.console import preview
from alertloom.sinks.tables import create_small_dataframe, write_table
from alertloom.sinks.versioned_table import new_version
from alertloom.sources.label_files import read_label_folder
from alertloom.sources.preprocessing import read_preprocessor
from alertloom.sources.tables import read_parquet
from alertloom.sources.versions import resolve_latest_version

DECISIONS_SCHEMA = (
    "decided_at timestamp, candidate_id bigint, saved_id bigint, test_rows bigint, "
    "candidate_accuracy double, saved_accuracy double, promoted boolean"
)
_MODEL_ROLES = ("candidate", "saved")
_PREVIEW_ROWS = 10
_BALANCED_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    dataset: str,
    models: str,
    quarantine: str,
    clean: bool = False,
    english_from: str | None = None,
) -> DataFrame:
    """Train the standard model on labelled CSV files and save it as the active model.

    Invalid records, and those rejected by the optional cleaning and language filter, are
    quarantined in the ``unusable_labels`` table. Returns the remaining records as used for
    training, with the reloaded model's predictions and training accuracy.
    """
    records = with_validation_error(read_label_folder(spark, dataset))
    error = col("fault")
    if preprocessor := read_preprocessor(spark, clean, english_from):
        with preprocessor.judge(records, "tweet") as processed:
            tweet = coalesce(when(error.isNull(), col("clean_text")), "tweet")
            records = materialize(
                processed.withColumn(
                    "fault", coalesce(error, nullif("outcome", lit(KEPT)))
                )
                .withColumn("tweet", tweet)
                .select(*records.columns)
            )
    else:
        records = materialize(records)
    write_table(records.filter(error.isNotNull()), quarantine, "unusable_labels")
    labelled = records.filter(error.isNull()).drop("fault", "record_no")
    preview(labelled, _PREVIEW_ROWS)

    store = ModelStore(spark, models)
    with cached(
        count_terms(labelled, *labelled.drop("sentiment").columns)
    ) as term_counts:
        fitted = fit_classifier(term_counts)
        model_id = store.add(fitted)
        classifier = store.load(model_id)
        if not classifier.scores_like(fitted):
            raise RuntimeError(
                f"model {model_id} at {models} is not the one that was saved"
            )
        scored = materialize(classifier.score(term_counts).drop(TERM_COUNTS_COLUMN))
    training_accuracy = accuracy(scored)
    log.info("saved model %d with training accuracy %.4f", model_id, training_accuracy)
    return scored.withColumns(
        {"prediction": class_name(col("class_no")), "accuracy": lit(training_accuracy)}
    )


def train_balanced_model(
    spark: SparkSession, training_set: str, models: str, penalty: float = 0.01
) -> DataFrame:
    """Train and save a regularized, class-balanced model, then score the training set."""
    labelled = _read_valid_labels(spark, training_set)
    with cached(count_terms(labelled)) as term_counts:
        examples = TrainingSet.of(term_counts, balanced=True)
        with cached(examples.blocks):
            fit = examples.fit(penalty, _BALANCED_TOLERANCE)
    model_id = ModelStore(spark, models).add(fit.classifier)
    if fit.converged:
        log.info("model %d converged after %d iterations", model_id, fit.iterations)
    else:
        log.warning(
            "model %d had not converged after %d iterations", model_id, fit.iterations
        )
    return fit.classifier.classify(labelled)


def retrain_and_promote(
    spark: SparkSession, training_set: str, models: str, test_from: datetime
) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the active model on the test set.

    Rows created at or after ``test_from`` form the test set. Every candidate is saved to the
    ``candidates`` store and every decision is logged to the ``decisions`` table, both under
    ``models``. Returns both models' predictions for the test rows.
    """
    store = ModelStore(spark, models)
    active_id, active_model = store.in_service()
    is_test = coalesce(parse_time(col("created_at")) >= test_from, lit(False))
    labelled = _read_valid_labels(spark, training_set).withColumn("is_test", is_test)
    with cached(count_terms(labelled, "columnid", "is_test")) as term_counts:
        candidate = fit_classifier(term_counts.filter(~col("is_test")))
        scored = active_model.score(term_counts.filter("is_test"), "saved_class")
        scored = candidate.score(scored, "candidate_class")
        scored = materialize(scored.drop("is_test", "probability", TERM_COUNTS_COLUMN))

    correct = (
        count_if(col(f"{role}_class") == col("sentiment")) for role in _MODEL_ROLES
    )
    test_rows, candidate_correct, active_correct = scored.agg(
        count("*"), *correct
    ).first()
    promoted = candidate_correct > active_correct

    candidate_id = ModelStore(spark, folders.join_path(models, "candidates")).add(
        candidate
    )
    accuracies = (
        n / test_rows if test_rows else None
        for n in (candidate_correct, active_correct)
    )
    decision = (
        datetime.now(UTC),
        candidate_id,
        active_id,
        test_rows,
        *accuracies,
        promoted,
    )
    decision_df = create_small_dataframe(spark, DECISIONS_SCHEMA, [decision])
    get_decision_log_table(spark, models).append(
        decision_df, f"candidate-{candidate_id}"
    )
    if promoted:
        log.info(
            "candidate %d is in service as model %d", candidate_id, store.add(candidate)
        )
    else:
        log.info("candidate %d does not beat model %d", candidate_id, active_id)
    return scored.withColumn("promoted", lit(promoted))


def get_decision_log_table(spark: SparkSession, models: str) -> AppendTable:
    """Return the table where ``retrain_and_promote`` logs its promotion decisions."""
    return AppendTable(spark, folders.join_path(models, "decisions"), DECISIONS_SCHEMA)


def fit_idf(spark: SparkSession, training_set: str, output: str) -> DataFrame:
    """Write the inverse document frequency of each hash bucket to the ``bucket_idf`` table."""
    messages = read_parquet(spark, training_set, schemas.LABELS, spread=True).dropna(
        subset="tweet"
    )
    return write_table(bucket_idf(messages), output, "bucket_idf")


def export_mllib_model(spark: SparkSession, training_set: str, location: str) -> None:
    """Train the standard model and save it in MLlib format as a new version at ``location``."""
    with cached(count_terms(_read_valid_labels(spark, training_set))) as term_counts:
        pipeline = fit_pipeline(term_counts)
    with new_version(spark, location, "pipeline") as folder:
        pipeline.save(folder)
    log.info("the pipeline is at %s", resolve_latest_version(spark, location))


def import_mllib_model(spark: SparkSession, location: str, models: str) -> None:
    """Import a five-stage pipeline saved in MLlib format and make it the active model."""
    model_id = ModelStore(spark, models).add(
        load_pipeline(resolve_latest_version(spark, location))
    )
    log.info("%s is in service as model %d", location, model_id)


def copy_models(spark: SparkSession, models: str, folder: str) -> None:
    """Copy a model store to a new folder. The source may be read-only or stored as single files."""
    ModelStore(spark, models).copy_to(folder)


def _read_valid_labels(spark: SparkSession, training_set: str) -> DataFrame:
    return filter_valid_labels(
        read_parquet(spark, training_set, schemas.LABELS, spread=True)
    )
