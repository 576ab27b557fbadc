"""Streaming counts of record-label pairs that share an id.

A stream-stream join on the raw rows would keep every row in state and emit every pair. Instead,
each batch is pre-aggregated and only the counts are joined: records per id, day and class, and
labels per id and class.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

# Number of Arrow batches a task buffers and aggregates at once: half a million rows by default.
_BATCHES_PER_CHUNK = 50

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_new_pairs(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Stream each batch's new pair counts, with ``sent_day``, ``class_no`` and ``sentiment``.

    ``records`` has ``id``, ``sent_day`` and ``class_no``, and ``labels`` has ``id`` and
    ``sentiment``. The join has no watermark, so counts stay in state indefinitely and can match
    arbitrarily late rows.
    """
    record_counts = _count_within_batch(
        records.select("id", "sent_day", "class_no"), "records"
    )
    label_counts = _count_within_batch(labels.select("id", "sentiment"), "labels")
    pair_count = (col("records") * col("labels")).alias("pair_count")
    return record_counts.join(label_counts, "id").select(
        "sent_day", "class_no", "sentiment", pair_count
    )


def _count_within_batch(df: DataFrame, count_col: str) -> DataFrame:
    """Count identical rows with a non-null id per batch; ``groupBy`` would count across batches.

    Aggregating before the shuffle prevents skew from a hot id. Aggregating again afterwards keeps
    that id's row count in the join from growing with the number of tasks.
    """
    increments = df.filter(isnotnull("id")).withColumn(count_col, lit(1).cast("bigint"))
    schema = increments.schema.toNullable()
    return (
        increments.mapInArrow(_sum_counts_by_key, schema)
        .repartition("id")
        .mapInArrow(_sum_counts_by_key, schema)
    )


def _sum_counts_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        *keys, count_col = table.column_names
        totals = table.group_by(keys, use_threads=False).aggregate([(count_col, "sum")])
        yield from totals.rename_columns({f"{count_col}_sum": count_col}).to_batches()
