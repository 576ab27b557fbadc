"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100_000
STREAM_SALTS = 32

_WORD_BYTES = 8


def measure_table_bytes(table: DataFrame) -> int:
    """Measure a table's uncompressed size in bytes in a single pass."""
    row_bytes = sum(map(_field_bytes, table.schema), lit(_WORD_BYTES))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    ``table_bytes`` is a known upper bound on the table's size; if omitted, the size is measured.
    See ``salted_join`` for the other arguments.
    """
    if table_bytes is None:
        table_bytes = measure_table_bytes(table)
    if table_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(join_keys), how)
    return salted_join(rows, table, join_keys, how, rows_per_key)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its row count.

    ``how`` is inner, left, left_semi or left_anti. Rows of ``table`` are replicated only for hot
    keys. If ``table`` has one row per key and a column with that key's row count, pass the column
    name as ``rows_per_key`` to skip counting. Streams cannot be counted in advance, so all their
    keys get the same number of salts.

    Each row's salt is a hash of its content and source partition ID. This distributes even exact
    duplicates and keeps the salts deterministic across task retries.
    """
    if rows.select(*join_keys).dtypes != table.select(*join_keys).dtypes:
        raise TypeError(
            f"the keys {list(join_keys)} must have the same types on both sides"
        )
    if rows.isStreaming:
        left, right = (
            side.withColumn("_salts", lit(STREAM_SALTS)) for side in (rows, table)
        )
    else:
        if rows_per_key:
            counts = table.select(*join_keys, col(rows_per_key).alias("count"))
        else:
            counts = rows.groupBy(*join_keys).count()
        hot_keys = _hot_keys(counts, join_keys)
        left, right = (
            _with_salt_count(side, hot_keys, join_keys) for side in (rows, table)
        )

    row_hash = xxhash64(*rows.columns, spark_partition_id())
    left = left.withColumn("_salt", pmod(row_hash, "_salts").cast("int"))
    right = right.withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _hot_keys(counts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hashes and salt counts of the most frequent keys (a few megabytes at most).

    Any key beyond the limit has under 1 / ``MAX_SALTED_KEYS`` of the rows and is joined unsalted.
    """
    return (
        counts.filter(col("count") > ROWS_PER_SALT)
        .select(xxhash64(*join_keys).alias("_key_hash"), "count")
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .groupBy("_key_hash")
        .agg(ceil(F.max("count") / ROWS_PER_SALT).cast("int").alias("_salts"))
    )


def _with_salt_count(
    side: DataFrame, hot_keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    joined = side.join(
        broadcast(hot_keys), xxhash64(*join_keys) == col("_key_hash"), "left"
    )
    return joined.select(*side.columns, coalesce("_salts", lit(1)).alias("_salts"))


def _field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        content = to_json(field.name)
    else:
        return _WORD_BYTES
    return coalesce(octet_length(content), lit(0)) + 2 * _WORD_BYTES
