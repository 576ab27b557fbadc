"""Queries for inspecting text features: tokens, hashed counts, weights and vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from alertloom.jobs import training
from alertloom.ml import vocabulary
from alertloom.ml.features import with_terms
from alertloom.operators.labels import filter_valid_labels
from alertloom.plans.workspace import Workspace
from alertloom.sources.tables import read_table


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled message's tokens before and after stop word removal."""
    return with_terms(_read_training_messages(spark, data_dir)).select(
        "columnid", "tokens", "terms"
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms per hash bucket for each labelled message."""
    return vocabulary.bucket_counts(
        _read_training_messages(spark, data_dir), "columnid"
    )


def fit_bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the inverse document frequency of each hash bucket and save it for later scoring."""
    workspace = Workspace(spark, data_dir, "idf")
    return training.fit_idf(
        spark, workspace.table("training_set"), workspace.output("tables")
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled message's sparse TF-IDF vector."""
    return vocabulary.tfidf_vectors(
        _read_training_messages(spark, data_dir), "columnid"
    )


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and weights for each training term, unaffected by hash collisions."""
    return vocabulary.term_frequencies(_read_training_messages(spark, data_dir))


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-weighted words for each labelled class."""
    return vocabulary.top_words_per_class(
        filter_valid_labels(_read_training_messages(spark, data_dir))
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that the model cannot distinguish because they hash to the same bucket."""
    return vocabulary.hash_collisions(_read_training_messages(spark, data_dir))


def unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of indexed messages against the training set."""
    documents = read_table(spark, data_dir, "index_docs", spread=True)
    return vocabulary.unseen_word_rate(
        documents, filter_valid_labels(_read_training_messages(spark, data_dir))
    )


def _read_training_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_set", spread=True).dropna(
        subset="tweet"
    )
