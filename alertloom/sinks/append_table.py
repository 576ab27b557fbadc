"""Append-only Parquet tables with exactly-once writes per batch label."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from alertloom import folders, schemas
from alertloom.sinks.tables import empty_table, publish_atomically
from alertloom.sources.tables import read_parquet


class AppendTable:
    """A table with one ``batch=LABEL`` directory per batch.

    Any Parquet reader or file stream can read it. Batches are committed atomically and never
    rewritten, so streaming readers also see each row only once.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._spark = spark
        self._location = location
        self._schema = schema

    def append(self, df: DataFrame, label: str) -> bool:
        """Append a batch unless its label already exists. Return True if it was written."""
        if folders.exists(self._spark, self._batch_location(label)):
            return False
        projected_df = df.select(*schemas.column_names(self._schema))
        publish_atomically(projected_df, self._location, f"batch={label}")
        return True

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if no batch has been written."""
        if not folders.exists(self._spark, self._location):
            return empty_table(self._spark, self._schema)
        return read_parquet(self._spark, self._location, self._schema)

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows of a single batch."""
        return read_parquet(self._spark, self._batch_location(label), self._schema)

    def _batch_location(self, label: str) -> str:
        return folders.join_path(self._location, f"batch={label}")


class NumberedTable(AppendTable):
    """A single-writer append table that assigns each row a sequence number in ``column``.

    Numbers are unique but not consecutive. They increase across batches and follow row order
    within a batch. Each task assigns them independently. Only the first batch of a run scans the
    column; each batch's row count and maximum are collected as observed metrics during the write.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, column: str):
        super().__init__(spark, location, schema)
        self._column = column
        self._highest = 0
        self._last_added: str | None = None
        self._last_size = 0

    def append(self, df: DataFrame, label: str) -> bool:
        """Number and append a batch unless its label already exists. Return True if written."""
        if self._last_added is None:
            self._highest = max(0, self.read().agg(F.max(self._column)).first()[0] or 0)

        row_id = self._highest + 1 + monotonically_increasing_id()
        observation = Observation()
        metrics = count("*").alias("size"), F.max(self._column).alias("highest")
        numbered_df = df.withColumn(self._column, row_id).observe(observation, *metrics)
        appended = super().append(numbered_df, label)
        if appended:
            self._last_added, self._last_size = label, observation.get["size"]
            self._highest = observation.get["highest"] or self._highest
        return appended

    def batch_size(self, label: str) -> int:
        """Return a batch's row count, reusing the observed count for the batch just written."""
        return (
            self._last_size
            if label == self._last_added
            else self.read_batch(label).count()
        )
