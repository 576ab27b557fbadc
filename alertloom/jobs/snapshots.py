"""Jobs that snapshot versioned tables and list their outdated versions."""

from pyspark.sql import DataFrame, SparkSession

from alertloom import folders
from alertloom.jobs.index import numbered_index
from alertloom.sinks.tables import write_table
from alertloom.sources.versions import list_current_parts, list_stored_parts
from alertloom.streaming import episodes, indexer, live_views, scoring

MAINTAINED_TABLES = {
    "accuracy_figures": scoring.accuracy_figures,
    "dashboard_counts": indexer.dashboard_counts,
    "episodes": episodes.episode_table,
    "heatmap_counts": live_views.heatmap_counts,
    "hourly_counts": live_views.hourly_counts,
    "keyed_index": indexer.keyed_index,
    "place_markers": live_views.place_markers,
    "rescored_index": numbered_index,
}


def snapshot_table(
    spark: SparkSession, kind: str, table: str, output: str
) -> DataFrame:
    """Write a versioned table's current rows to unversioned table KIND in the output directory."""
    if kind not in MAINTAINED_TABLES:
        raise ValueError(f"expected one of {', '.join(MAINTAINED_TABLES)}, got {kind}")
    versioned_table = MAINTAINED_TABLES[kind](spark, table)
    if versioned_table.last_label() is None:
        raise LookupError(f"no version of a table is stored at {table}")
    return write_table(versioned_table.read(), output, kind)


def list_outdated_versions(spark: SparkSession, table: str) -> None:
    """Print the directories of a versioned table that its current version no longer needs.

    Jobs do not delete directories from earlier runs, because readers may still be using them.
    """
    stored_parts = list_stored_parts(spark, table)
    current_parts = list_current_parts(spark, table)
    for part in stored_parts:
        if part not in current_parts:
            print(folders.join_path(table, part.name))
