"""Dashboard queries over the index: counts, maps, incidents and searches."""

from pyspark.sql import DataFrame, SparkSession

from alertloom.jobs import index as upkeep
from alertloom.operators import dashboard, heatmaps, incidents, search, sketches
from alertloom.plans.workspace import Workspace
from alertloom.sources.tables import read_table


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the class, time and map panels from the index."""
    workspace = Workspace(spark, data_dir, "panels")
    return upkeep.refresh_dashboard(
        spark, workspace.table("index_docs"), workspace.output("tables")
    )


def alerts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each class's share of the index, breaking out duplicates and unlocated alerts."""
    return dashboard.summarize_by_class(read_table(spark, data_dir, "index_docs"))


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per hour and class, filling empty hours with zero."""
    return dashboard.count_by_hour(read_table(spark, data_dir, "index_docs"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's distribution of alerts by local weekday and hour."""
    return dashboard.weekly_profile(read_table(spark, data_dir, "index_docs"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest alerts for each class."""
    return dashboard.get_latest_alerts(read_table(spark, data_dir, "index_docs"))


def heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by map cell, with their centroid and most frequent class."""
    return heatmaps.aggregate_by_cell(read_table(spark, data_dir, "index_docs"))


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per web map tile at every zoom level."""
    workspace = Workspace(spark, data_dir, "tiles")
    return upkeep.build_tiles(
        spark, workspace.table("index_docs"), workspace.output("tables")
    )


def heatmap_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density surface for each class."""
    return heatmaps.smooth_density(read_table(spark, data_dir, "index_docs"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-density map cells into hotspots."""
    return heatmaps.find_hotspots(read_table(spark, data_dir, "index_docs"))


def alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly alert spikes per map cell, relative to the preceding day."""
    return heatmaps.detect_spikes(read_table(spark, data_dir, "index_docs"))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts of the same class into incidents by proximity in space and time."""
    return incidents.find_incidents(read_table(spark, data_dir, "index_docs"))


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each saved search's term, class, bounding box and time filters."""
    documents = read_table(spark, data_dir, "index_docs", spread=True)
    return search.saved_search_hits(
        documents, read_table(spark, data_dir, "saved_searches")
    )


def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant messages for each saved search phrase."""
    documents = read_table(spark, data_dir, "index_docs", spread=True)
    return search.ranked_search(
        documents, read_table(spark, data_dir, "saved_searches")
    )


def approx_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct alerts and rolling seven-day distinct locations per day and class."""
    return sketches.estimate_distinct_alerts(read_table(spark, data_dir, "index_docs"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's most frequent words for the word cloud."""
    return sketches.estimate_frequent_words(
        read_table(spark, data_dir, "index_docs", spread=True)
    )
