"""Notifications for new alerts that match saved searches."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from alertloom import schemas
from alertloom.ml.store import ModelStore
from alertloom.operators.index import make_documents
from alertloom.operators.messages import read_messages
from alertloom.operators.search import match_searches
from alertloom.sinks.append_table import AppendTable
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.tables import read_parquet
from alertloom.streaming.runner import CATCH_UP, Pace, StreamJob
from alertloom.streaming.state import append_deduplicated

NOTIFICATIONS_SCHEMA = (
    "search_id bigint, id string, sent_at timestamp, partition_no int, offset_no bigint"
)


def notify_saved_searches(
    spark: SparkSession,
    bus: str,
    gazetteer: str,
    models: str,
    searches: str,
    notifications: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Append a notification the first time a post on the bus matches a saved search.

    Resent posts do not produce duplicate notifications. Each notification references the bus
    record that triggered it, whose document has the same partition and offset in the live index.
    """
    job = StreamJob(spark, checkpoint, pace)
    places = read_gazetteer(spark, gazetteer).prepared()
    classifier = ModelStore(spark, models).newest()
    messages = read_messages(job.read_bus(bus)).filter(col("id").isNotNull())
    matches = match_searches(
        make_documents(messages, places, classifier),
        read_parquet(spark, searches, schemas.SAVED_SEARCHES),
    ).select(*schemas.column_names(NOTIFICATIONS_SCHEMA))

    table = AppendTable(spark, notifications, NOTIFICATIONS_SCHEMA)
    append_deduplicated(job, "notify", matches, ["search_id", "id"], table)
    return job
