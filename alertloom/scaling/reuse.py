"""Helpers for reusing computed results while tolerating executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from alertloom import folders


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    folders.get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a lineage-free copy backed by Parquet files on shared storage, deleted on exit."""
    spark = rows.sparkSession
    temp_dir = folders.OwnedFolder(
        spark, folders.get_checkpoint_dir(spark), "alertloom-step"
    )
    try:
        rows.write.parquet(temp_dir.location)
        yield spark.read.schema(rows.schema).parquet(temp_dir.location)
    finally:
        temp_dir.remove()


def with_expensive_column(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection,
    but Spark cannot push a filter past the generator that produces the referenced column.
    """
    return rows.withColumn(col_name, explode(array(expr)))
