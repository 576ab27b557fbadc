"""Queries for scoring with saved models, evaluating them and comparing model versions."""

from pyspark.sql import DataFrame, SparkSession

from alertloom.ml import evaluation, inspection
from alertloom.ml.store import ModelStore
from alertloom.operators.labels import filter_valid_labels
from alertloom.operators.messages import with_tweet
from alertloom.operators.posts import get_latest_fetches
from alertloom.sources.tables import read_table


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model's class probabilities and prediction for each indexed message."""
    documents = read_table(spark, data_dir, "index_docs", spread=True)
    return inspection.score_documents(documents, ModelStore(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's confusion matrix against the manual labels."""
    labelled = filter_valid_labels(
        read_table(spark, data_dir, "training_set", spread=True)
    )
    return evaluation.confusion_matrix(labelled, ModelStore(spark, data_dir).newest())


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for every saved model on the manual labels."""
    labelled = filter_valid_labels(
        read_table(spark, data_dir, "training_set", spread=True)
    )
    return evaluation.class_metrics(labelled, ModelStore(spark, data_dir))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's accuracy at each confidence level."""
    labelled = filter_valid_labels(
        read_table(spark, data_dir, "training_set", spread=True)
    )
    return evaluation.calibration(labelled, ModelStore(spark, data_dir).newest())


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction drift between consecutive model versions on the unlabelled archive."""
    posts = get_latest_fetches(read_table(spark, data_dir, "posts"), "text").dropna(
        subset="text"
    )
    return evaluation.version_drift(with_tweet(posts), ModelStore(spark, data_dir))


def uncertain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled indexed alerts with low-confidence predictions."""
    return inspection.find_uncertain_alerts(
        read_table(spark, data_dir, "index_docs"),
        read_table(spark, data_dir, "training_set"),
        ModelStore(spark, data_dir).newest(),
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term that contributes most to each indexed alert's predicted class."""
    documents = read_table(spark, data_dir, "index_docs", spread=True)
    return inspection.find_top_contributing_terms(
        documents, ModelStore(spark, data_dir)
    )
