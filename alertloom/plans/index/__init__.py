"""Queries for building and maintaining the search index."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from alertloom import schemas
from alertloom.jobs import archive
from alertloom.jobs import index as upkeep
from alertloom.operators import bus_health
from alertloom.plans.workspace import Workspace
from alertloom.sinks.append_table import AppendTable
from alertloom.sources.tables import read_parquet, read_table
from alertloom.streaming import indexer

# Cutoffs for two weekly runs. The second appends to a day that the first partially archived.
ARCHIVE_CUTOFFS = (
    datetime(2024, 2, 26, 12, tzinfo=UTC),
    datetime(2024, 3, 4, 12, tzinfo=UTC),
)


def index_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing stream on the bus and return the geocoded, classified documents."""
    workspace = Workspace(spark, data_dir, "index")
    inputs = workspace.table("bus_records"), workspace.table("gazetteer"), data_dir
    indexer.index_alerts(
        spark, *inputs, **workspace.outputs("index", "quarantine", "checkpoint")
    )
    return _live_documents(spark, workspace.output("index"))


def index_cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing stream on the feed's cleaned English posts and return the documents."""
    workspace = Workspace(spark, data_dir, "index-feed")
    inputs = workspace.table("feed_records"), workspace.table("gazetteer"), data_dir
    outputs = workspace.outputs("index", "quarantine", "checkpoint")
    indexer.index_alerts(
        spark, *inputs, **outputs, english_from=workspace.table("training_set")
    )
    return _live_documents(spark, workspace.output("index"))


def index_free_form_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing stream with free-form geocoding enabled and return the documents."""
    workspace = Workspace(spark, data_dir, "index-free-form")
    inputs = workspace.table("bus_records"), workspace.table("gazetteer"), data_dir
    outputs = workspace.outputs("index", "quarantine", "checkpoint")
    indexer.index_alerts(spark, *inputs, **outputs, free_form=True)
    return (
        AppendTable(spark, workspace.output("index"), indexer.LIVE_INDEX_SCHEMA)
        .read()
        .drop("doc_no")
    )


def upsert_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bus records into the existing index and return the current document per post."""
    workspace = Workspace(spark, data_dir, "upsert")
    inputs = (
        workspace.table("index_docs"),
        workspace.table("bus_records"),
        workspace.table("gazetteer"),
        data_dir,
    )
    indexer.upsert_alerts(
        spark, *inputs, **workspace.outputs("index", "quarantine", "checkpoint")
    )
    documents = indexer.keyed_index(spark, workspace.output("index")).read()
    return documents.select(
        "id", *schemas.column_names(schemas.DOCUMENT_FIELDS), "origin"
    )


def backfill_index_from_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical index documents from the cleaned post archive."""
    workspace = Workspace(spark, data_dir, "backfill")
    inputs = workspace.table("posts"), workspace.table("gazetteer"), data_dir
    return archive.backfill_index(spark, *inputs, workspace.output("index"))


def conform_index_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents with numeric IDs and their schema validation status."""
    workspace = Workspace(spark, data_dir, "conform")
    validated = upkeep.conform_index(
        spark, workspace.table("index_docs"), workspace.output("tables")
    )
    return validated.select(
        "doc_no", "status", "id", *schemas.column_names(schemas.DOCUMENT_FIELDS)
    )


def export_search_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index as bulk-load files for a search cluster and return their documents."""
    workspace = Workspace(spark, data_dir, "bulk")
    return upkeep.export_index(
        spark, workspace.table("index_docs"), workspace.output("export")
    )


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index without the duplicates appended by polls and restarts."""
    workspace = Workspace(spark, data_dir, "compact")
    return upkeep.compact_index(
        spark, workspace.table("index_docs"), workspace.output("compacted")
    )


def rescore_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the index with the active model and report how the predictions change."""
    workspace = Workspace(spark, data_dir, "rescore")
    return upkeep.rescore_index(
        spark, workspace.table("index_docs"), data_dir, workspace.output("index")
    )


def archive_old_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old alerts and return every document with its storage location."""
    workspace = Workspace(spark, data_dir, "archive")
    table_paths = workspace.outputs("index", "archive")
    for cutoff in ARCHIVE_CUTOFFS:
        upkeep.archive_alerts(
            spark, workspace.table("index_docs"), **table_paths, cutoff=cutoff
        )
    indexed_docs, archived_docs = (
        read_parquet(spark, path, upkeep.ARCHIVE_SCHEMA).withColumn(
            "stored_in", lit(name)
        )
        for name, path in table_paths.items()
    )
    fields = schemas.column_names(schemas.DOCUMENT_FIELDS)
    return indexed_docs.union(archived_docs).select(
        "doc_no", "stored_in", "archive_day", "id", *fields
    )


def reconcile_bus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each post is missing, duplicated or has mismatched text in the index."""
    records = read_table(spark, data_dir, "bus_records", spread=True)
    return bus_health.reconcile(records, read_table(spark, data_dir, "index_docs"))


def _live_documents(spark: SparkSession, index: str) -> DataFrame:
    documents = AppendTable(spark, index, indexer.LIVE_INDEX_SCHEMA).read()
    fields = schemas.column_names(schemas.DOCUMENT_FIELDS)
    return documents.select("partition_no", "offset_no", "id", *fields)
