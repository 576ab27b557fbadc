"""Train the standard classifier with MLlib."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame

from alertloom.ml.classifier import Classifier
from alertloom.ml.features import TERM_COUNTS_COLUMN, build_term_stages, with_terms

# The standard model is unregularized and relies on early stopping to prevent overfitting.
MAX_ITERATIONS = 10


def count_terms(labelled_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each message's label and term counts. Cache the result: fitting rereads it."""
    return with_terms(labelled_df).select(*keep_cols, "sentiment", TERM_COUNTS_COLUMN)


def fit_classifier(term_counts_df: DataFrame) -> Classifier:
    """Fit the IDF and logistic regression on labelled term counts."""
    return Classifier.from_stages(*_fit_stages(term_counts_df))


def fit_pipeline(term_counts_df: DataFrame) -> PipelineModel:
    """Fit the model as a five-stage MLlib pipeline over ``tweet``, usable without this package."""
    return PipelineModel([*build_term_stages(), *_fit_stages(term_counts_df)])


def load_pipeline(path: str) -> Classifier:
    """Load a classifier from any saved MLlib pipeline with the same stages as ``fit_pipeline``."""
    *_, idf, regression = PipelineModel.load(path).stages
    return Classifier.from_stages(idf, regression)


def _fit_stages(term_counts_df: DataFrame) -> list:
    if term_counts_df.isEmpty():
        raise ValueError("there is no usable label to learn from")
    idf = IDF(inputCol=TERM_COUNTS_COLUMN, outputCol="features", minDocFreq=1)
    regression = LogisticRegression(
        labelCol="sentiment", family="multinomial", maxIter=MAX_ITERATIONS
    )
    return (
        Pipeline(stages=[idf, regression])
        .fit(term_counts_df.select("sentiment", TERM_COUNTS_COLUMN))
        .stages
    )
