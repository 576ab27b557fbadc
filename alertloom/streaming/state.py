"""Exact, skew-tolerant deduplication and counting in Spark's state store."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from alertloom import folders, schemas
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.reuse import cached
from alertloom.sinks.append_table import AppendTable
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.versions import MergeRule
from alertloom.streaming.runner import StreamJob, require_same_stream

# Timestamp column that aggregates passed to ``track_keys`` can use to identify a row's batch.
BATCH_TIME = "_batch_time"

# How far a producer's clock may be ahead of the cluster's.
_CLOCK_SKEW = timedelta(minutes=10)


def track_keys(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate a stream by key, setting ``is_new`` in the batch where a key first appears.

    Write the result in update mode. Unlike ``dropDuplicates``, an aggregate combines a key's rows
    before the shuffle, so a repeatedly sent post does not cause skew. A key is new while all its
    rows have the same batch timestamp, which Spark preserves when it retries a batch.
    """
    is_new = (F.min(BATCH_TIME) == F.max(BATCH_TIME)).alias("is_new")
    timestamped = df.withColumn(BATCH_TIME, current_timestamp())
    return timestamped.groupBy(*keys).agg(is_new, *aggregates)


def append_deduplicated(
    job: StreamJob, name: str, df: DataFrame, keys: Sequence[str], table: AppendTable
) -> None:
    """Deduplicate a stream, appending one row per key in the batch where the key first appears.

    Ties within that batch go to the smallest row, comparing the non-key columns in order.
    """

    def append_batch(batch: DataFrame, label: str) -> None:
        if not table.append(batch, label):
            _force_evaluation(batch)

    first_row = F.min(struct(*df.drop(*keys).columns)).alias("first")
    new_rows = track_keys(df, keys, first_row).filter("is_new").select(*keys, "first.*")
    job.start(name, new_rows, append_batch, output_mode="update")


def merge_once(table: VersionedTable, changes: DataFrame, label: str) -> None:
    """Idempotently merge a stateful query's batch into a table that no other stream writes to."""
    require_same_stream(table, label)
    if not table.merge(changes, label):
        _force_evaluation(changes)


class LiveCounts:
    """A table of per-key counters and distinct id counts (``alerts``), updated from a stream.

    ``key_schema`` is the DDL schema of the key columns, the first of which is the event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key_schema: str,
        counters: Sequence[str] = (),
    ):
        self._keys = schemas.column_names(key_schema)
        self._counters = counters
        schema = ", ".join(
            [key_schema, *(f"{name} bigint" for name in [*counters, "alerts"])]
        )
        # Counters arrive as running totals, and alerts as increments.
        aggregates = {name: f"max({name})" for name in counters} | {
            "alerts": "sum(alerts)"
        }
        self._table = VersionedTable(
            spark, location, schema, MergeRule(self._keys, totals=aggregates)
        )
        dropped_path = folders.join_path(location, "left_out")
        self._left_out = AppendTable(
            spark, dropped_path, f"{key_schema}, id string, records bigint"
        )

    def last_label(self) -> str | None:
        """Return the label of the last batch counted, or None before the first batch."""
        return self._table.last_label()

    def read(self) -> DataFrame:
        """Return the counts as of the last batch."""
        return self._table.read()

    def left_out(self) -> DataFrame:
        """Return the number of ``records`` per key and id dropped because of ``forget_after``."""
        return self._left_out.read()

    def follow(
        self, job: StreamJob, df: DataFrame, forget_after: str | None = None
    ) -> None:
        """Update the counts from a stream with the key columns, an ``id`` and counter increments.

        By default, counts are exact however late a row arrives. ``forget_after``, such as
        '7 days', bounds the state with a watermark instead: keys that far behind the newest expire.
        Their rows go to ``left_out``, as do future-dated rows, one of which could expire every
        key. This requires a ``records`` column with the number of records each row represents.
        """
        if forget_after:
            time_col = self._keys[0]
            max_event_time = current_timestamp() + _CLOCK_SKEW
            watermarked = df.filter(col(time_col) <= max_event_time).withWatermark(
                time_col, forget_after
            )
            input_rows = df.select(*self._keys, "id", "records")
            combined = self._changes(watermarked).unionByName(
                input_rows, allowMissingColumns=True
            )
            job.start("counts", combined, self._account_and_merge, output_mode="update")
        else:
            merge_batch = partial(merge_once, self._table)
            job.start("counts", self._changes(df), merge_batch, output_mode="update")

    def _changes(self, df: DataFrame) -> DataFrame:
        if self._counters:
            # Also track each row under a null id, which accumulates the totals for the whole key.
            df = df.withColumn("id", explode(array_distinct(array("id", lit(None)))))
        aggregates = (F.sum(name).alias(name) for name in self._counters)
        tracked = track_keys(df, [*self._keys, "id"], *aggregates)
        is_new_alert = col("is_new") & col("id").isNotNull()
        return tracked.withColumn("alerts", is_new_alert.cast("bigint"))

    def _account_and_merge(self, batch: DataFrame, label: str) -> None:
        """Merge a batch's changes and record the input rows that were dropped.

        Every counted row updates its key, so input rows with unchanged keys were not counted.
        """
        with cached(batch):
            changes = batch.filter(isnull("records"))
            input_rows = batch.filter(isnotnull("records"))
            merge_once(self._table, changes, label)
            totals = input_rows.groupBy(*self._keys, "id").agg(
                F.sum("records").alias("records")
            )
            changed_keys = changes.select(*self._keys).distinct()
            self._left_out.append(
                lookup_join(totals, changed_keys, self._keys, "left_anti"), label
            )


def _force_evaluation(batch: DataFrame) -> None:
    """Evaluate a batch the sink has already written, because state is only committed on evaluation."""
    batch.write.format("noop").mode("append").save()
