"""Maintenance jobs for the search index and its derived tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_date

from alertloom import folders, schemas
from alertloom.functions.geo import is_geo_point
from alertloom.functions.times import utc_date
from alertloom.ml.store import ModelStore
from alertloom.operators import dashboard, heatmaps
from alertloom.operators.index import (
    check_field_types,
    class_changes,
    compact,
    numeric_id,
)
from alertloom.scaling.reuse import materialize, with_expensive_column
from alertloom.sinks.search_cluster import read_bulk_files, write_bulk_files
from alertloom.sinks.tables import create_table, write_table
from alertloom.sinks.versioned_table import VersionedTable, new_version
from alertloom.sources.tables import read_parquet
from alertloom.sources.versions import MergeRule, resolve_latest_version

TYPED_INDEX_SCHEMA = f"doc_no bigint, id bigint, {schemas.DOCUMENT_FIELDS}"
COMPACTED_INDEX_SCHEMA = f"{schemas.INDEX_DOCS}, copies bigint, variants bigint"
ARCHIVE_SCHEMA = f"{schemas.INDEX_DOCS}, archive_day date"


def refresh_dashboard(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Recompute and overwrite the ``class_panel``, ``hour_panel`` and ``cell_panel`` tables."""
    counts_df = materialize(
        dashboard.aggregate_panels(read_parquet(spark, index, schemas.INDEX_DOCS))
    )
    panel_dfs = [
        write_table(counts_df.filter(col("panel") == panel), output, f"{panel}_panel")
        for panel in dashboard.PANELS
    ]
    return reduce(DataFrame.unionByName, panel_dfs)


def build_tiles(
    spark: SparkSession, index: str, output: str, max_zoom: int = heatmaps.MAX_ZOOM
) -> DataFrame:
    """Write heatmap counts per map tile to the ``tiles`` table, partitioned by zoom level."""
    tiles_df = heatmaps.tiles(read_parquet(spark, index, schemas.INDEX_DOCS), max_zoom)
    return write_table(tiles_df, output, "tiles", partition_by=["zoom"])


def conform_index(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Write documents that conform to the declared field types to the ``documents`` table.

    Invalid documents are written unchanged to the ``misfits`` table with their validation status.
    """
    checked_df = check_field_types(read_parquet(spark, index, schemas.INDEX_DOCS))
    is_valid = col("status") == "ok"
    typed_id = numeric_id(col("id"))

    create_table(spark, folders.join_path(output, "documents"), TYPED_INDEX_SCHEMA)
    typed_df = checked_df.filter(is_valid).withColumn("id", typed_id).drop("status")
    valid_df = write_table(typed_df, output, "documents").withColumn(
        "status", lit("ok")
    )
    invalid_df = write_table(checked_df.filter(~is_valid), output, "misfits")
    return valid_df.unionByName(invalid_df.withColumn("id", typed_id))


def export_index(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Export the index as a field mapping and bulk requests for a search cluster.

    Each run creates a new version in the output directory. Documents with invalid coordinates,
    which the cluster would reject, are written to the ``refused`` table.
    """
    documents_df = read_parquet(spark, index, schemas.INDEX_DOCS, spread=True)
    has_valid_geo = is_geo_point(col("geo"))
    with new_version(spark, output, "export") as version_dir:
        write_bulk_files(documents_df.filter(has_valid_geo), version_dir)
        write_table(documents_df.filter(~has_valid_geo), version_dir, "refused")
    return read_bulk_files(spark, resolve_latest_version(spark, output))


def compact_index(spark: SparkSession, index: str, compacted: str) -> DataFrame:
    """Deduplicate the index and write it as a new version of the compacted table.

    Readers see the previous version until the new one is committed.
    """
    table = get_compacted_index_table(spark, compacted)
    table.replace(compact(read_parquet(spark, index, schemas.INDEX_DOCS)), "compaction")
    return table.read()


def get_compacted_index_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the versioned table written by ``compact_index``."""
    return VersionedTable(spark, location, COMPACTED_INDEX_SCHEMA)


def rescore_index(
    spark: SparkSession, documents: str, models: str, index: str
) -> DataFrame:
    """Rescore the index with the active model and report class changes against ``documents``.

    The first run initializes the index from ``documents``. Only documents whose class changes are
    upserted, all in a single version, so an interrupted run leaves the index unchanged.
    """
    original_df = read_parquet(spark, documents, schemas.INDEX_DOCS, spread=True)
    table = numbered_index(spark, index)
    if table.last_label() is None:
        table.replace(original_df, "load")

    model_id, classifier = ModelStore(spark, models).in_service()
    scored_df = classifier.classify(
        table.read().withColumnRenamed("prediction", "before")
    )
    changed_df = with_expensive_column(
        scored_df, "prediction", col("prediction")
    ).filter(col("prediction") != col("before"))
    table.merge(changed_df, f"model-{model_id}")
    return class_changes(original_df, table.read())


def archive_alerts(
    spark: SparkSession, documents: str, index: str, archive: str, cutoff: datetime
) -> None:
    """Move documents posted before the cutoff from the index to an archive partitioned by day.

    The first run initializes the index from ``documents``. Documents not yet archived are appended
    to the archive before any are removed from the index, so an interrupted run loses no data and
    reruns create no duplicates.
    """
    table = numbered_index(spark, index)
    if table.last_label() is None:
        table.replace(read_parquet(spark, documents, schemas.INDEX_DOCS), "load")
    folders.make_folder(spark, archive)

    is_expired = col("created_at") < cutoff
    day = col("archive_day")
    expired_df = (
        table.read()
        .filter(is_expired)
        .withColumn("archive_day", utc_date(col("created_at")))
    )
    first_day, last_day = expired_df.agg(
        F.min(unix_date(day)), F.max(unix_date(day))
    ).first()
    if first_day is None:
        return
    archived_df = read_parquet(spark, archive, ARCHIVE_SCHEMA)
    archived_in_range_df = archived_df.filter(
        unix_date(day).between(first_day, last_day)
    )
    unarchived_df = expired_df.join(archived_in_range_df, "doc_no", "left_anti").hint(
        "rebalance", "archive_day"
    )
    unarchived_df.write.mode("append").partitionBy("archive_day").parquet(archive)
    table.replace(table.read().filter(~is_expired | isnull("created_at")), "archiving")


def numbered_index(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table maintained by ``rescore_index`` and ``archive_alerts``, keyed by ``doc_no``."""
    return VersionedTable(spark, location, schemas.INDEX_DOCS, MergeRule(["doc_no"]))
