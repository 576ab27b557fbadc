"""A fitted classifier for scoring messages."""

from dataclasses import astuple, dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertloom.functions.classes import CLASS_NAMES, class_name
from alertloom.ml.features import NUM_BUCKETS, TERM_COUNTS_COLUMN, with_terms

# Intercept for a class with no training examples. It is finite but yields a probability of 0.
LOG_ZERO = -1e30


@dataclass(frozen=True, eq=False)
class Classifier:
    """Multinomial logistic regression over hashed TF-IDF features.

    The class and bucket counts fix the model size at about 2.6 MB, so it is serialized with the
    tasks. Scoring needs no join, shuffle or Python worker, and supports streaming DataFrames.
    ``intercepts`` is indexed by class, ``idf`` by hash bucket, and ``weights`` by (bucket, class).
    """

    intercepts: np.ndarray
    idf: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_stages(
        cls, idf_model: IDFModel, lr_model: LogisticRegressionModel
    ) -> Self:
        """Build a classifier from fitted MLlib stages, which may not cover every class."""
        coefficients = lr_model.coefficientMatrix.toArray()
        n_classes = lr_model.numClasses
        if coefficients.shape != (n_classes, NUM_BUCKETS) or n_classes > len(
            CLASS_NAMES
        ):
            raise ValueError(
                f"expected a multinomial model of {CLASS_NAMES} on {NUM_BUCKETS} buckets"
            )
        intercepts = np.full(len(CLASS_NAMES), LOG_ZERO)
        intercepts[:n_classes] = np.clip(
            lr_model.interceptVector.toArray(), LOG_ZERO, -LOG_ZERO
        )
        weights = np.zeros((NUM_BUCKETS, len(CLASS_NAMES)))
        weights[:, :n_classes] = coefficients.T
        return cls(intercepts, idf_model.idf.toArray(), weights)

    def scores_like(self, other: Self) -> bool:
        """Return whether both models have identical parameters, and therefore identical scores."""
        return all(map(np.array_equal, astuple(self), astuple(other)))

    def classify(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Add per-class ``probability``, the top ``class_no`` and its name as ``prediction``."""
        scored = self.score(with_terms(df, text_col))
        return scored.drop("tokens", "terms", TERM_COUNTS_COLUMN).withColumn(
            "prediction", class_name(col("class_no"))
        )

    def score(
        self,
        features: DataFrame,
        class_no: str = "class_no",
        probability_col: str = "probability",
    ) -> DataFrame:
        """Score term counts, adding probabilities and the predicted class (lowest on ties)."""
        output_columns = {
            probability_col: vector_to_array("_probability"),
            class_no: col("_class_no").cast("int"),
        }
        scored = self._mllib_model.transform(features).withColumns(output_columns)
        return scored.drop("_scores", "_probability", "_class_no")

    @cached_property
    def _mllib_model(self) -> LogisticRegressionModel:
        """Build an MLlib model with IDF-scaled weights; only the JVM class takes raw coefficients.

        The matrix is dense because MLlib scans every column of a sparse one for each message.
        """
        spark = SparkSession.active()
        scaled_weights = self.weights * self.idf[:, None]
        coefficients = DenseMatrix(
            len(CLASS_NAMES), NUM_BUCKETS, scaled_weights.ravel()
        )
        java_model = (
            spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
                "incident_classifier",
                _py2java(spark.sparkContext, coefficients),
                _py2java(spark.sparkContext, DenseVector(self.intercepts)),
                len(CLASS_NAMES),
                True,
            )
        )
        return (
            LogisticRegressionModel(java_model)
            .setFeaturesCol(TERM_COUNTS_COLUMN)
            .setRawPredictionCol("_scores")
            .setProbabilityCol("_probability")
            .setPredictionCol("_class_no")
        )
