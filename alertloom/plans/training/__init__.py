"""Queries for preparing manual labels and using them to train and validate models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertloom.functions.classes import CLASS_NAMES
from alertloom.jobs import labels, training
from alertloom.ml import validation
from alertloom.ml.store import ModelStore
from alertloom.operators.labels import audit, filter_valid_labels
from alertloom.plans.workspace import Workspace
from alertloom.sources.label_files import read_label_folder
from alertloom.sources.tables import read_table

# Labels from this timestamp onward are held out to evaluate a candidate model.
PROMOTION_TEST_FROM = datetime(2024, 3, 18, tzinfo=UTC)


def read_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the delivered CSV files, including multiline and malformed ones."""
    workspace = Workspace(spark, data_dir, "label-files")
    labels.land_deliveries(
        spark, workspace.table("label_files"), workspace.output("files")
    )
    return read_label_folder(spark, workspace.output("files")).drop("record_no")


def merge_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid records from the delivered files into the training set and return the result."""
    workspace = Workspace(spark, data_dir, "merge-labels")
    inputs = workspace.table("training_set"), workspace.table("label_files")
    merged = labels.merge_labels(
        spark, *inputs, **workspace.outputs("merged", "quarantine")
    )
    return merged.drop("columnid")


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each manual label as unusable, inconsistent, conflicting with another, or valid."""
    return audit(read_table(spark, data_dir, "training_set"))


def train_incident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the delivered labels, save and reload it, then score the training data."""
    workspace = Workspace(spark, data_dir, "train")
    labels.land_deliveries(
        spark, workspace.table("label_files"), workspace.output("dataset")
    )
    scored = training.train_model(
        spark, **workspace.outputs("dataset", "models", "quarantine")
    )
    return _with_numeric_prediction(scored).select(
        "file_id",
        "columnid",
        "tweet",
        "sentiment",
        "probability",
        "prediction",
        "accuracy",
    )


def train_on_cleaned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the cleaned English messages from the label files and score them."""
    workspace = Workspace(spark, data_dir, "train-cleaned")
    labels.land_deliveries(
        spark, workspace.table("label_files"), workspace.output("dataset")
    )
    paths = workspace.outputs("dataset", "models", "quarantine")
    scored = training.train_model(
        spark, **paths, english_from=workspace.table("training_set")
    )
    clean_tweet = col("tweet").alias("clean_tweet")
    return _with_numeric_prediction(scored).select(
        "file_id",
        "columnid",
        "sentiment",
        clean_tweet,
        "probability",
        "prediction",
        "accuracy",
    )


def fit_balanced_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to convergence with balanced class weights and score the training set."""
    workspace = Workspace(spark, data_dir, "balanced")
    scored = training.train_balanced_model(
        spark, workspace.table("training_set"), workspace.output("models")
    )
    return _with_numeric_prediction(scored).select(
        "columnid", "sentiment", "probability", "prediction"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a model in MLlib format, reimport it and score the training set."""
    workspace = Workspace(spark, data_dir, "export")
    training.export_mllib_model(
        spark, workspace.table("training_set"), workspace.output("exported")
    )
    training.import_mllib_model(
        spark, workspace.output("exported"), workspace.output("models")
    )
    scored = (
        ModelStore(spark, workspace.output("models"))
        .newest()
        .classify(_read_valid_labels(spark, data_dir))
    )
    return _with_numeric_prediction(scored).select(
        "columnid", "sentiment", "probability", "prediction"
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, test_from: datetime = PROMOTION_TEST_FROM
) -> DataFrame:
    """Compare a new model with the active one on recent labels and report if it is promoted."""
    workspace = Workspace(spark, data_dir, "promote")
    models_dir = workspace.output("models")
    training.copy_models(spark, data_dir, models_dir)
    return training.retrain_and_promote(
        spark, workspace.table("training_set"), models_dir, test_from
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's predictions and accuracy on a 20% holdout set."""
    return validation.holdout_evaluation(_read_valid_labels(spark, data_dir))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining by evaluating each model on the following week."""
    return validation.weekly_backtest(_read_valid_labels(spark, data_dir))


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated log loss per regularization strength and flag the best one."""
    return validation.tune_penalty(_read_valid_labels(spark, data_dir))


def _read_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_labels(read_table(spark, data_dir, "training_set", spread=True))


def _with_numeric_prediction(scored: DataFrame) -> DataFrame:
    """Set ``prediction`` to the class number to match the label encoding."""
    return scored.withColumn("prediction", col("class_no"))
