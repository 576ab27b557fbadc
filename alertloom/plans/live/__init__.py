"""Queries that run the streaming jobs over all bus records and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from alertloom.plans.workspace import Workspace
from alertloom.sinks.append_table import AppendTable
from alertloom.streaming import episodes, indexer, live_views, notifications, scoring


def collect_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search responses through the bus and index, and return hourly counts per class."""
    workspace = Workspace(spark, data_dir, "chain")
    inputs = workspace.table("search_responses"), workspace.table("gazetteer"), data_dir
    outputs = workspace.outputs("bus", "index", "counts", "quarantine", "checkpoint")
    indexer.collect_to_dashboard(spark, *inputs, **outputs)
    counts = indexer.dashboard_counts(spark, workspace.output("counts")).read()
    return counts.select("hour_start", "prediction", "docs", "alerts", "located_docs")


def train_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the bus records and score them with a newly trained model."""
    workspace = Workspace(spark, data_dir, "train-and-score")
    scoring.train_and_score(
        spark,
        training_set=workspace.table("training_set"),
        bus=workspace.table("bus_records"),
        gazetteer=workspace.table("gazetteer"),
        **workspace.outputs("models", "output", "quarantine", "checkpoint"),
    )
    return AppendTable(
        spark, workspace.output("output"), scoring.SCORED_MESSAGES_SCHEMA
    ).read()


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bus record with the model that was active when it was sent."""
    workspace = Workspace(spark, data_dir, "model-switch")
    scoring.score_with_model_in_service(
        spark,
        workspace.table("bus_records"),
        data_dir,
        **workspace.outputs("output", "checkpoint"),
    )
    return AppendTable(
        spark, workspace.output("output"), scoring.SCORED_RECORDS_SCHEMA
    ).read()


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live predictions to manual labels and return the accuracy per day and label."""
    workspace = Workspace(spark, data_dir, "live-accuracy")
    inputs = workspace.table("bus_records"), workspace.table("training_set"), data_dir
    scoring.watch_accuracy(spark, *inputs, **workspace.outputs("figures", "checkpoint"))
    return scoring.accuracy_figures(spark, workspace.output("figures")).read()


def stream_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts per class, separating records sent more than an hour late."""
    workspace = Workspace(spark, data_dir, "hourly-counts")
    outputs = workspace.outputs("counts", "late_records", "checkpoint")
    live_views.count_classes_hourly(
        spark, workspace.table("bus_records"), data_dir, **outputs
    )
    return live_views.hourly_counts(spark, workspace.output("counts")).read()


def stream_sliding_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct alerts per map cell in one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, data_dir, "sliding-heatmap")
    inputs = workspace.table("bus_records"), workspace.table("gazetteer")
    live_views.slide_heatmap(
        spark, *inputs, **workspace.outputs("counts", "checkpoint")
    )
    return live_views.heatmap_counts(spark, workspace.output("counts")).read()


def stream_latest_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert per known place, for the live map's markers."""
    workspace = Workspace(spark, data_dir, "markers")
    inputs = workspace.table("bus_records"), workspace.table("gazetteer")
    live_views.mark_latest_per_place(
        spark, *inputs, **workspace.outputs("markers", "checkpoint")
    )
    markers = live_views.place_markers(spark, workspace.output("markers")).read()
    return markers.select("place_id", "lat", "lng", "id", "created_at", "tweet")


def stream_place_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each place's alerts into episodes using a 30-minute inactivity gap."""
    workspace = Workspace(spark, data_dir, "episodes")
    episodes.follow_episodes(
        spark,
        workspace.table("bus_records"),
        **workspace.outputs("episodes", "checkpoint"),
    )
    return episodes.episode_table(spark, workspace.output("episodes")).read()


def stream_search_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification per saved search and matching post on the bus."""
    workspace = Workspace(spark, data_dir, "notify")
    inputs = (
        workspace.table("bus_records"),
        workspace.table("gazetteer"),
        data_dir,
        workspace.table("saved_searches"),
    )
    notifications.notify_saved_searches(
        spark, *inputs, **workspace.outputs("notifications", "checkpoint")
    )
    sink = AppendTable(
        spark, workspace.output("notifications"), notifications.NOTIFICATIONS_SCHEMA
    )
    return sink.read().select("search_id", "id")
