"""Model registry backed by the ``saved_models`` and ``model_weights`` tables in one directory."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from alertloom import folders, schemas
from alertloom.functions.classes import CLASS_NUMBERS
from alertloom.ml.classifier import Classifier
from alertloom.ml.features import NUM_BUCKETS
from alertloom.scaling.reuse import materialize
from alertloom.sinks.tables import empty_table, create_small_dataframe
from alertloom.sources.tables import read_table, table_path

INTERCEPT_COLUMNS = [f"intercept_{class_no}" for class_no in CLASS_NUMBERS]
WEIGHT_COLUMNS = [f"weight_{class_no}" for class_no in CLASS_NUMBERS]

# Maximum number of models held in memory and sent to tasks at a time.
MODELS_AT_ONCE = 8


class ModelStore:
    """Single-writer store of versioned classifiers. The latest version is the serving model."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        # Saved models are immutable, so cache them to avoid reloading on every micro-batch.
        self._loaded = lru_cache(MODELS_AT_ONCE)(self._load)

    def versions(self) -> DataFrame:
        """Return one row per model currently in the store."""
        return self._read("saved_models")

    def weights(self) -> DataFrame:
        """Return each model's IDF and weights per hash bucket. Missing buckets have zero weight."""
        return self._read("model_weights")

    def model_ids(self) -> list[int]:
        """Return the saved model ids, oldest first."""
        return sorted(
            row.model_id for row in self.versions().select("model_id").collect()
        )

    def in_service(self) -> tuple[int, Classifier]:
        """Return the id and classifier of the serving (latest) model."""
        version = self._intercepts().orderBy(desc("model_id")).first()
        if version is None:
            raise LookupError(f"no model is saved at {self._location}")
        return version.model_id, self._classifier(version)

    def newest(self) -> Classifier:
        """Return the serving (latest) model."""
        return self.in_service()[1]

    def load(self, model_id: int) -> Classifier:
        """Load a model by id."""
        return self._loaded(model_id)

    def with_models(
        self,
        model_ids: Sequence[int],
        batch_fn: Callable[[dict[int, Classifier]], DataFrame],
        overlap: int = 0,
    ) -> DataFrame:
        """Apply ``batch_fn`` to batches of models that fit in memory and union the results.

        Consecutive batches share ``overlap`` models.
        """

        def process_batch(start: int) -> DataFrame:
            batch_ids = model_ids[start : start + MODELS_AT_ONCE]
            return batch_fn({model_id: self.load(model_id) for model_id in batch_ids})

        if len(model_ids) <= MODELS_AT_ONCE:
            return process_batch(0)
        starts = range(0, len(model_ids) - overlap, MODELS_AT_ONCE - overlap)
        return reduce(
            DataFrame.unionByName,
            (materialize(process_batch(start)) for start in starts),
        )

    def add(self, classifier: Classifier) -> int:
        """Save a model as the latest version and return its id.

        The ``saved_models`` row is written last, as a single file, so an interrupted save leaves
        the serving model unchanged. The id of an interrupted save is not reused.
        """
        used_ids_df = (
            self.weights().select("model_id").union(self.versions().select("model_id"))
        )
        model_id = (used_ids_df.agg(F.max("model_id")).first()[0] or 0) + 1
        model_id_col = lit(model_id).cast("bigint").alias("model_id")

        buckets = np.flatnonzero((classifier.idf != 0) | classifier.weights.any(axis=1))
        weights_table = pa.table(
            [
                buckets.astype(np.int32),
                classifier.idf[buckets],
                *classifier.weights[buckets].T,
            ],
            names=["bucket_no", "idf", *WEIGHT_COLUMNS],
        )
        self._append(
            "model_weights",
            self._spark.createDataFrame(weights_table).select(model_id_col, "*"),
        )

        version = model_id, datetime.now(UTC), *classifier.intercepts
        self._append(
            "saved_models",
            create_small_dataframe(self._spark, schemas.SAVED_MODELS, [version]),
        )
        return model_id

    def copy_to(self, location: str) -> None:
        """Copy all models to a new store at ``location``."""
        self.weights().write.parquet(table_path(location, "model_weights"))
        self.versions().write.parquet(table_path(location, "saved_models"))

    def _load(self, model_id: int) -> Classifier:
        version = self._intercepts().filter(col("model_id") == model_id).first()
        if version is None:
            raise LookupError(f"no model {model_id} is saved at {self._location}")
        return self._classifier(version)

    def _intercepts(self) -> DataFrame:
        return self.versions().select("model_id", *INTERCEPT_COLUMNS)

    def _classifier(self, version: Row) -> Classifier:
        """Build a classifier from its stored weights, collecting at most one row per bucket."""
        model_id, *intercepts = version
        weights_table = self.weights().filter(col("model_id") == model_id).toArrow()
        buckets = weights_table["bucket_no"].to_numpy()
        idf = np.zeros(NUM_BUCKETS)
        weights = np.zeros((NUM_BUCKETS, len(WEIGHT_COLUMNS)))
        idf[buckets] = weights_table["idf"].to_numpy()
        weights[buckets] = np.column_stack(
            [weights_table[name].to_numpy() for name in WEIGHT_COLUMNS]
        )
        return Classifier(np.array(intercepts), idf, weights)

    def _read(self, name: str) -> DataFrame:
        if not folders.exists(self._spark, table_path(self._location, name)):
            return empty_table(self._spark, schemas.TABLES[name])
        return read_table(self._spark, self._location, name)

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(table_path(self._location, name))
