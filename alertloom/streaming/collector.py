"""Ingestion jobs that publish search responses to the bus and write bus records to tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertloom import schemas
from alertloom.operators.messages import encode_messages, read_messages
from alertloom.operators.responses import (
    bad_responses,
    read_responses,
    response_payloads,
)
from alertloom.scaling.reuse import cached
from alertloom.sinks.append_table import AppendTable
from alertloom.sinks.bus import DEFAULT_TOPIC, send_records
from alertloom.sources.preprocessing import read_preprocessor
from alertloom.streaming.intake import good_messages
from alertloom.streaming.runner import CATCH_UP, Pace, StreamJob
from alertloom.streaming.state import append_deduplicated

PUBLISHED_RECORDS_SCHEMA = f"{schemas.BUS_RECORDS}, response_id bigint, item_no int"
BAD_RESPONSES_SCHEMA = f"{schemas.SEARCH_RESPONSES}, reason string"

log = logging.getLogger(__name__)


def publish_responses(
    spark: SparkSession,
    responses: str,
    bus: str,
    quarantine: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Publish every post in the polled search responses to the bus; quarantine bad responses."""
    job = StreamJob(spark, checkpoint, pace)
    start_publishing(job, responses, bus, quarantine, topic)
    return job


def start_publishing(
    job: StreamJob,
    responses: str,
    bus: str,
    quarantine: str,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Add the collector's streaming query to a job."""
    quarantine_table = AppendTable(job.spark, quarantine, BAD_RESPONSES_SCHEMA)

    def publish_batch(batch: DataFrame, label: str) -> None:
        with cached(read_responses(batch)) as parsed_df:
            quarantine_table.append(bad_responses(parsed_df), label)
            send_records(response_payloads(parsed_df), bus, label, topic)

    job.follow_folder(
        "publish", responses, schemas.SEARCH_RESPONSES, publish_batch, ["polled_at"]
    )


def clean_bus(
    spark: SparkSession,
    bus: str,
    cleaned_bus: str,
    quarantine: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    english_from: str | None = None,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Republish messages to ``cleaned_bus``, removing retweets, bare screen names and text noise.

    Any downstream job can consume ``cleaned_bus`` to process cleaned posts, as the backfill does.
    If ``english_from`` is set, only English posts are kept. Dropped records are quarantined.
    """
    preprocessor = read_preprocessor(spark, True, english_from)

    def clean_batch(batch: DataFrame, label: str) -> None:
        with good_messages(
            batch, quarantine, label, preprocessor=preprocessor
        ) as messages:
            send_records(encode_messages(messages), cleaned_bus, label, topic)

    job = StreamJob(spark, checkpoint, pace)
    job.follow_bus("clean", bus, clean_batch)
    return job


def land_bus(
    spark: SparkSession, bus: str, output: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamJob:
    """Copy raw bus records to a landing table to keep them beyond the bus's retention period."""
    landing_table = AppendTable(spark, output, schemas.BUS_RECORDS)

    def land_batch(batch: DataFrame, label: str) -> None:
        landing_table.append(batch, label)
        log.info(
            "batch %s: landed %d records",
            label,
            landing_table.read_batch(label).count(),
        )

    job = StreamJob(spark, checkpoint, pace)
    job.follow_bus("land", bus, land_batch)
    return job


def deduplicate_messages(
    spark: SparkSession, bus: str, output: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamJob:
    """Append bus posts to a table, deduplicating by ID no matter how late duplicates arrive."""
    job = StreamJob(spark, checkpoint, pace)
    messages = read_messages(job.read_bus(bus)).filter(col("id").isNotNull())
    posts = messages.select("id", "sent_at", "created_at", "text")
    append_deduplicated(
        job, "deduplicate", posts, ["id"], AppendTable(spark, output, schemas.MESSAGE)
    )
    return job
