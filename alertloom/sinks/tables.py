"""Helpers for creating and writing plain Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from alertloom import folders, schemas


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from one or a few local rows. Reading it needs no Python worker."""
    arrow_table = pa.table(
        list(zip(*rows, strict=True)), names=schemas.column_names(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite table ``name`` in ``output_dir`` with ``df`` and read it back.

    Nothing else in the directory is modified. Partitioned tables are rebalanced first, so that
    a small partition becomes one file and a large one is written by many tasks.
    """
    location = folders.join_path(output_dir, name)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    (
        output_df.write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(*partition_by)
        .parquet(location)
    )
    return df.sparkSession.read.schema(df.schema).parquet(location).select(*df.columns)


def publish_atomically(
    df: DataFrame, table_dir: str, part_name: str
) -> folders.OwnedFolder:
    """Atomically write ``df`` to the subdirectory ``part_name`` of ``table_dir``.

    Data is staged in a hidden directory and then renamed. Like Spark's streaming checkpoints,
    this requires a file system with atomic renames.
    """
    staging_dir = folders.OwnedFolder(df.sparkSession, table_dir, "_writing")
    df.write.parquet(staging_dir.location)
    staging_dir.rename(folders.join_path(table_dir, part_name))
    return staging_dir


def create_table(spark: SparkSession, location: str, schema: str) -> None:
    """Create an empty table with the given schema, or validate the schema if the table exists."""
    if not folders.count_entries(spark, location):
        publish_atomically(empty_table(spark, schema), location, "batch=created")
        return
    stored_schema = (
        spark.read.option("recursiveFileLookup", "true").parquet(location).schema
    )
    if stored_schema.simpleString() != StructType.fromDDL(schema).simpleString():
        raise ValueError(
            f"{location} holds {stored_schema.simpleString()}, expected {schema}"
        )
