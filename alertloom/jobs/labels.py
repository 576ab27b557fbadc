"""Ingestion of newly delivered label files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from alertloom import folders, schemas
from alertloom.operators.labels import upsert_labels, with_validation_error
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.reuse import materialize
from alertloom.sinks.tables import write_table
from alertloom.sinks.versioned_table import VersionedTable, new_version
from alertloom.sources.label_files import land_label_files, read_label_folder
from alertloom.sources.tables import read_parquet

_MERGED_LABELS_SCHEMA = f"{schemas.LABELS}, origin string"


def land_deliveries(spark: SparkSession, label_files: str, folder: str) -> None:
    """Write each file in the deliveries table as CSV to a new version of the landing directory."""
    with new_version(spark, folder, "deliveries") as version_dir:
        land_label_files(
            read_parquet(spark, label_files, schemas.LABEL_FILES), version_dir
        )


def merge_labels(
    spark: SparkSession,
    training_set: str,
    label_files: str,
    merged: str,
    quarantine: str,
) -> DataFrame:
    """Upsert delivered labels into a versioned copy of the training set.

    The copy is initialized from ``training_set`` and each merge commits one new version, so an
    interrupted run loses no data. Its path can be passed to the training jobs as ``training_set``.
    Records missing an id, message or valid label are quarantined in the ``refused_labels`` table.
    """
    landing_dir = folders.new_work_dir_path(spark, "label-files")
    land_deliveries(spark, label_files, landing_dir)
    records_df = materialize(
        with_validation_error(read_label_folder(spark, landing_dir), needs_id=True)
    )
    write_table(
        records_df.filter(col("fault").isNotNull()), quarantine, "refused_labels"
    )

    delivery_times_df = read_parquet(spark, label_files, schemas.LABEL_FILES).select(
        "file_id", "delivered_at"
    )
    updates_df = lookup_join(
        records_df.filter(col("fault").isNull()), delivery_times_df, ["file_id"]
    )

    table = get_merged_labels_table(spark, merged)
    if table.last_label() is None:
        existing_df = read_parquet(spark, training_set, schemas.LABELS)
        existing_df = existing_df.withColumn("origin", lit("kept"))
    else:
        existing_df = table.read()
    table.replace(upsert_labels(existing_df, updates_df), "merge")
    return table.read()


def get_merged_labels_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the versioned table maintained by ``merge_labels``."""
    return VersionedTable(spark, location, _MERGED_LABELS_SCHEMA)
