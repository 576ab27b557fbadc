"""Live dashboard tables. Results are independent of arrival order, batch size and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from alertloom import folders, schemas
from alertloom.functions.times import SECONDS_PER_HOUR, hour_start, seconds_between
from alertloom.ml.store import ModelStore
from alertloom.operators.geocoding import locate
from alertloom.operators.heatmaps import cell_columns
from alertloom.operators.messages import read_timed_messages, with_tweet
from alertloom.scaling.reuse import cached
from alertloom.sinks.append_table import AppendTable
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.versions import MergeRule
from alertloom.streaming.runner import CATCH_UP, Pace, StreamJob
from alertloom.streaming.state import LiveCounts

_COUNTS_SCHEMA = (
    "hour_start timestamp, prediction string, id string, on_time bigint, late bigint, "
    "records bigint"
)
_MARKERS_SCHEMA = (
    "place_id bigint, lat double, lng double, id string, created_at timestamp, tweet string, "
    "sent_at timestamp, partition_no int, offset_no bigint"
)


def count_classes_hourly(
    spark: SparkSession,
    bus: str,
    models: str,
    counts: str,
    late_records: str,
    checkpoint: str,
    late_after_seconds: int = SECONDS_PER_HOUR,
    forget_after: str | None = None,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Maintain hourly counts per class, and copy late records to a side table.

    Lateness depends only on a record's own timestamps, so a replay gives the same counts. One
    query decodes, classifies and pre-aggregates each batch; a second sums the partial counts and
    detects new ids.
    """
    classifier = ModelStore(spark, models).newest()
    late_table = AppendTable(spark, late_records, schemas.BUS_RECORDS)
    staging_path = folders.join_path(checkpoint, "tallies")
    is_late = seconds_between(col("created_at"), col("sent_at")) > late_after_seconds

    def aggregate_batch(batch: DataFrame, label: str) -> None:
        messages = read_timed_messages(batch).withColumn(
            "payload", when(is_late, col("payload"))
        )
        with cached(messages):
            late_table.append(messages.filter(is_late), label)
            hour = hour_start(col("created_at"))
            on_time_id = when(~is_late, col("id"))
            partial_counts = (
                classifier.classify(with_tweet(messages))
                .groupBy(hour, "prediction", on_time_id)
                .agg(count_if(~is_late), count_if(is_late), count("*"))
                .toDF(*schemas.column_names(_COUNTS_SCHEMA))
            )
            AppendTable(spark, staging_path, _COUNTS_SCHEMA).append(
                partial_counts, label
            )

    job = StreamJob(spark, checkpoint, pace)
    folders.make_folder(spark, staging_path)
    job.follow_bus("tally", bus, aggregate_batch)
    hourly_counts(spark, counts).follow(
        job, job.read_folder(staging_path, _COUNTS_SCHEMA), forget_after
    )
    return job


def hourly_counts(spark: SparkSession, location: str) -> LiveCounts:
    """Return the counts table maintained by ``count_classes_hourly``."""
    key_schema = "hour_start timestamp, prediction string"
    return LiveCounts(spark, location, key_schema, ["on_time", "late"])


def slide_heatmap(
    spark: SparkSession,
    bus: str,
    gazetteer: str,
    counts: str,
    checkpoint: str,
    window: str = "1 hour",
    step: str = "15 minutes",
    forget_after: str | None = None,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Count distinct alerts per map cell over sliding windows on ``created_at``."""
    job = StreamJob(spark, checkpoint, pace)
    messages = read_timed_messages(job.read_bus(bus)).filter(col("id").isNotNull())
    increments = (
        locate(messages, read_gazetteer(spark, gazetteer).prepared())
        .filter("located")
        .withColumns({**cell_columns(), "records": lit(1).cast("bigint")})
        .withColumn("window_start", F.window("created_at", window, step).start)
    )
    heatmap_counts(spark, counts).follow(job, increments, forget_after)
    return job


def heatmap_counts(spark: SparkSession, location: str) -> LiveCounts:
    """Return the counts table maintained by ``slide_heatmap``."""
    return LiveCounts(spark, location, "window_start timestamp, cell_y int, cell_x int")


def mark_latest_per_place(
    spark: SparkSession,
    bus: str,
    gazetteer: str,
    markers: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Upsert the latest alert per known place. A late-arriving older post never replaces it."""
    places = read_gazetteer(spark, gazetteer).prepared()
    table = place_markers(spark, markers)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        alerts = locate(read_timed_messages(batch), places).filter("located")
        table.merge(with_tweet(alerts), label)

    job = StreamJob(spark, checkpoint, pace)
    job.follow_bus("markers", bus, upsert_batch)
    return job


def place_markers(spark: SparkSession, location: str) -> VersionedTable:
    """Return the markers table maintained by ``mark_latest_per_place``."""
    rule = MergeRule(["place_id"], newest_by=["created_at", *schemas.SENDING_ORDER])
    return VersionedTable(spark, location, _MARKERS_SCHEMA, rule)
