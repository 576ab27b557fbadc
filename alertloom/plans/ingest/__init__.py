"""Queries for publishing posts to the message bus and monitoring ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertloom import schemas
from alertloom.jobs import archive
from alertloom.operators import bus_health, responses
from alertloom.operators.messages import decode_records
from alertloom.plans.workspace import Workspace
from alertloom.sinks.append_table import AppendTable
from alertloom.sources.tables import read_table
from alertloom.streaming import collector

# The account that the collector follows.
FOLLOWED_ACCOUNT = "varnmoor_alerts_desk"


def publish_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one bus record per post in the search responses and return the records."""
    workspace = Workspace(spark, data_dir, "publish")
    collector.publish_responses(
        spark,
        workspace.table("search_responses"),
        **workspace.outputs("bus", "quarantine", "checkpoint")
    )
    bus = AppendTable(
        spark, workspace.output("bus"), collector.PUBLISHED_RECORDS_SCHEMA
    )
    payload = col("payload").cast("string")
    return decode_records(bus.read()).select(
        "response_id", "item_no", "topic", payload, "id", "created_at", "text"
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search responses that the collector quarantines, with rejection reasons."""
    parsed = responses.read_responses(
        read_table(spark, data_dir, "search_responses", spread=True)
    )
    return responses.bad_responses(parsed).select(
        *schemas.column_names(collector.BAD_RESPONSES_SCHEMA)
    )


def replay_account_posts(
    spark: SparkSession, data_dir: str, account: str = FOLLOWED_ACCOUNT
) -> DataFrame:
    """Replay an account's archived posts to the bus and return the records."""
    workspace = Workspace(spark, data_dir, "replay")
    archive.replay_account(
        spark, workspace.table("posts"), account, workspace.output("bus")
    )
    bus = AppendTable(spark, workspace.output("bus"), schemas.BUS_RECORDS)
    payload = col("payload").cast("string")
    return decode_records(bus.read()).select(
        "id", "created_at", "text", "topic", payload
    )


def decode_bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus record's decoded message fields, or the reason decoding failed."""
    workspace = Workspace(spark, data_dir, "decode")
    decoded = archive.decode_bus(
        spark, workspace.table("bus_records"), workspace.output("quarantine")
    )
    return decoded.select(
        "partition_no", "offset_no", "key_text", "status", "id", "created_at", "text"
    )


def stream_clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed's original English posts, publish them to a second bus and return them."""
    workspace = Workspace(spark, data_dir, "clean-bus")
    outputs = workspace.outputs("cleaned_bus", "quarantine", "checkpoint")
    english_corpus_path = workspace.table("training_set")
    collector.clean_bus(
        spark,
        workspace.table("feed_records"),
        **outputs,
        english_from=english_corpus_path
    )
    bus = AppendTable(spark, workspace.output("cleaned_bus"), schemas.BUS_RECORDS)
    return decode_records(bus.read()).select("sent_at", "id", "created_at", "text")


def stream_land_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bus into a landing table and summarize the offsets per partition."""
    workspace = Workspace(spark, data_dir, "land")
    collector.land_bus(
        spark,
        workspace.table("bus_records"),
        **workspace.outputs("output", "checkpoint")
    )
    landing_table = AppendTable(spark, workspace.output("output"), schemas.BUS_RECORDS)
    return bus_health.summarize_offsets(landing_table.read())


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bus stream and return one message per post."""
    workspace = Workspace(spark, data_dir, "deduplicate")
    collector.deduplicate_messages(
        spark,
        workspace.table("bus_records"),
        **workspace.outputs("output", "checkpoint")
    )
    return AppendTable(spark, workspace.output("output"), schemas.MESSAGE).read()


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the collector's poll outcomes by hour."""
    return responses.poll_health(
        read_table(spark, data_dir, "search_responses", spread=True)
    )


def poll_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many posts in each poll were new and where posts may have been missed."""
    return responses.poll_overlap(
        read_table(spark, data_dir, "search_responses", spread=True)
    )


def bus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak three-minute record count, for choosing a batch size limit."""
    return bus_health.daily_load(read_table(spark, data_dir, "bus_records"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of event-time lateness for each partition."""
    return bus_health.lateness_histogram(
        read_table(spark, data_dir, "bus_records", spread=True)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the latency from post creation to arrival on the bus."""
    return bus_health.delay_quantiles(
        read_table(spark, data_dir, "bus_records", spread=True)
    )
