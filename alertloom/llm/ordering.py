"""Process a corpus in ``doc_id`` order, in runs of consecutive documents handled in parallel."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from alertloom.llm.batches import (
    iter_groups,
    release_memory,
    unpack_binary_array,
    sanitized_text,
)
from alertloom.llm.rows import text_or_empty
from alertloom.scaling.reuse import materialize
from alertloom.sinks.tables import create_small_dataframe

# Limits the size of the broadcast range boundaries. Larger corpora get multiple runs per range.
MAX_RANGES = 2**20

# Fixed overhead added to each document's text size, so that runs of empty texts are bounded too.
DOCUMENT_BYTES = 16

_NUMBER_BITS = 40
_MAX_ID = 2**63 - 1

RunFunction = Callable[[int, pa.Array, pa.Array], pa.RecordBatch]


def map_ordered_runs(
    docs: DataFrame, process: RunFunction, schema: str, run_bytes: int
) -> DataFrame:
    """Apply ``process(first_id, doc_ids, texts)`` to each run of documents in ``doc_id`` order.

    Each run holds about ``run_bytes`` of text. If ``process`` numbers its output rows from
    ``first_id``, the numbers are unique and increase with ``doc_id``, but are not consecutive.
    Runs are independent of the input partitioning unless a single id has more than a run of data,
    in which case its rows are salted across ranges. Null ids sort last.
    """
    spark = docs.sparkSession
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    doc_size = octet_length(text_or_empty()).cast("bigint") + DOCUMENT_BYTES
    key_sizes = docs.groupBy(sort_key.alias("place")).agg(
        F.sum(doc_size).alias("bytes")
    )
    boundaries = spark.sparkContext.broadcast(_range_boundaries(key_sizes, run_bytes))

    @arrow_udf("int")
    def assign_range(sort_keys: pa.Array, salts: pa.Array) -> pa.Array:
        left = np.searchsorted(boundaries.value, sort_keys, "left")
        right = np.searchsorted(boundaries.value, sort_keys, "right")
        return pa.array(
            right - salts.to_numpy() % np.maximum(right - left, 1), pa.int32()
        )

    num_partitions = min(
        len(boundaries.value) + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        docs.select(
            assign_range(sort_key, xxhash64("text", spark_partition_id())).alias(
                "range"
            ),
            col("doc_id").cast("bigint"),
            sanitized_text().alias("text"),
        )
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("range", asc_nulls_last("doc_id"), "text")
        .mapInArrow(
            partial(_process_ranges, process=process, max_bytes=2 * run_bytes), schema
        )
    )


def with_running_total(
    rows: DataFrame, order_col: str, value: str, name: str
) -> tuple[DataFrame, int]:
    """Return ``rows`` with a running total of ``value`` in column ``name``, and the grand total.

    The running total is ordered by ``order_col`` and excludes the current row. Each range
    partition sums its own rows, and only the partition totals are collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(order_col).withColumn("part", spark_partition_id())
    )
    subtotals = sorted(partitioned.groupBy("part").sum(value).collect()) or [(0, 0)]
    *offsets, total = accumulate((subtotal for _, subtotal in subtotals), initial=0)
    offset_rows = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(subtotals, offsets, strict=True)
    ]
    partition_offsets = create_small_dataframe(
        rows.sparkSession, "part int, part_start bigint", offset_rows
    )

    window = (
        Window.partitionBy("part")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("part_start") + F.sum(value).over(window) - col(value)
    result = partitioned.join(broadcast(partition_offsets), "part").select(
        *rows.columns, running_total.alias(name)
    )
    return result, total


def _range_boundaries(key_sizes: DataFrame, run_bytes: int) -> np.ndarray:
    """Return the sorted ids at which the cumulative size reaches a multiple of the range size."""
    cumulative_sizes, total_bytes = with_running_total(
        key_sizes, "place", "bytes", "before"
    )
    range_bytes = max(run_bytes, -(-total_bytes // MAX_RANGES))
    num_boundaries = expr(
        f"(before + bytes) div {range_bytes} - before div {range_bytes}"
    )
    boundaries = cumulative_sizes.select(
        explode(array_repeat("place", num_boundaries.cast("int")))
    )
    return np.sort(boundaries.toArrow().column(0).to_numpy())


def _process_ranges(
    batches: Iterator[pa.RecordBatch], process: RunFunction, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for range_id, range_batches in iter_groups(batches, "range"):
        next_id = range_id << _NUMBER_BITS
        for run in _split_into_runs(range_batches, max_bytes):
            result = process(next_id, run["doc_id"], run["text"])
            next_id += len(result)
            yield result
    release_memory()


def _split_into_runs(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a range into runs wherever its cumulative size reaches a multiple of ``max_bytes``."""

    def assign_run_ids() -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        for batch in batches:
            offsets, _ = unpack_binary_array(batch["text"])
            offsets = total_bytes + offsets + DOCUMENT_BYTES * np.arange(len(offsets))
            total_bytes = offsets[-1]
            yield batch.append_column("run", pa.array(offsets[:-1] // max_bytes))

    return (
        pa.concat_batches(list(run_batches))
        for _, run_batches in iter_groups(assign_run_ids(), "run")
    )
