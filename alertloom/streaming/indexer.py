"""Streaming jobs that ingest bus records into the search index."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from alertloom import folders, schemas
from alertloom.functions.times import hour_start
from alertloom.ml.store import ModelStore
from alertloom.operators.geocoding import Gazetteer
from alertloom.operators.index import get_latest_documents, make_documents
from alertloom.operators.preprocessing import Preprocessor
from alertloom.scaling.ranking import get_latest_rows
from alertloom.schemas import SENDING_ORDER
from alertloom.sinks.append_table import AppendTable, NumberedTable
from alertloom.sinks.console import preview
from alertloom.sinks.search_cluster import send_documents
from alertloom.sinks.tables import create_table
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.kafka import KafkaTopic
from alertloom.sources.preprocessing import read_preprocessor
from alertloom.sources.tables import read_parquet
from alertloom.sources.versions import MergeRule
from alertloom.streaming.collector import start_publishing
from alertloom.streaming.intake import good_messages
from alertloom.streaming.runner import CATCH_UP, Pace, StreamJob
from alertloom.streaming.state import LiveCounts

# A superset of the ``index_docs`` schema, so every job and report over the index can read it.
LIVE_INDEX_SCHEMA = f"{schemas.INDEX_DOCS}, place string, located boolean, partition_no int, offset_no bigint"

# Documents from the initial load have a null bus position, so any bus record supersedes them.
_KEYED_INDEX_SCHEMA = (
    f"id string, {schemas.DOCUMENT_FIELDS}, "
    "sent_at timestamp, partition_no int, offset_no bigint, origin string"
)
_ORIGIN_EXPR = """CASE WHEN count(sent_at) = 0 THEN 'kept'
    WHEN bool_or(origin <> 'inserted') THEN 'updated' ELSE 'inserted' END"""

_PREVIEW_ROWS = 4

log = logging.getLogger(__name__)


def index_alerts(
    spark: SparkSession,
    bus: str,
    gazetteer: str,
    models: str,
    index: str,
    quarantine: str,
    checkpoint: str,
    search_url: str | None = None,
    free_form: bool = False,
    pace: Pace = CATCH_UP,
    clean: bool = False,
    english_from: str | None = None,
) -> StreamJob:
    """Decode, split, geocode and classify every bus record, and append it to the index.

    Records that fail to decode, or that the optional cleaning and language filter drop, are
    quarantined with a reason. Four documents from each batch are previewed. If ``search_url`` is
    set, the documents are also sent to that search cluster index.
    """
    job = StreamJob(spark, checkpoint, pace)
    places = read_gazetteer(spark, gazetteer, free_form)
    preprocessor = read_preprocessor(spark, clean, english_from)
    _start_indexing(
        job, bus, preprocessor, places, models, index, quarantine, search_url
    )
    return job


def collect_to_dashboard(
    spark: SparkSession,
    responses: str,
    gazetteer: str,
    models: str,
    bus: str,
    index: str,
    counts: str,
    quarantine: str,
    checkpoint: str,
    free_form: bool = False,
    pace: Pace = CATCH_UP,
    clean: bool = False,
    english_from: str | None = None,
) -> StreamJob:
    """Run the full pipeline: search responses to bus, bus to index, index to hourly class counts.

    Each stage consumes the previous stage's output and resumes from its own checkpoint.
    """
    job = StreamJob(spark, checkpoint, pace)
    places = read_gazetteer(spark, gazetteer, free_form)
    if KafkaTopic.at(bus) is None:
        folders.make_folder(spark, bus)
    start_publishing(job, responses, bus, folders.join_path(quarantine, "responses"))
    preprocessor = read_preprocessor(spark, clean, english_from)
    rejected_path = folders.join_path(quarantine, "records")
    _start_indexing(job, bus, preprocessor, places, models, index, rejected_path)

    documents = job.read_folder(index, LIVE_INDEX_SCHEMA).filter(
        col("created_at").isNotNull()
    )
    increments = documents.withColumns(
        {
            "hour_start": hour_start(col("created_at")),
            "docs": lit(1),
            "located_docs": col("located").cast("int"),
        }
    )
    dashboard_counts(spark, counts).follow(job, increments)
    return job


def dashboard_counts(spark: SparkSession, location: str) -> LiveCounts:
    """Return the counts table maintained by ``collect_to_dashboard``."""
    key_schema = "hour_start timestamp, prediction string"
    return LiveCounts(spark, location, key_schema, ["docs", "located_docs"])


def upsert_alerts(
    spark: SparkSession,
    documents: str,
    bus: str,
    gazetteer: str,
    models: str,
    index: str,
    quarantine: str,
    checkpoint: str,
    free_form: bool = False,
    pace: Pace = CATCH_UP,
) -> StreamJob:
    """Upsert bus records into an index keyed by id, keeping the latest document for each post.

    The first run seeds the index from ``documents``. The most recently sent record wins
    regardless of arrival order, so replaying the bus is idempotent.
    """
    table = keyed_index(spark, index)
    if table.last_label() is None:
        seed_docs = read_parquet(spark, documents, schemas.INDEX_DOCS)
        quarantine_table = AppendTable(
            spark, folders.join_path(quarantine, "documents"), schemas.INDEX_DOCS
        )
        quarantine_table.append(seed_docs.filter(col("id").isNull()), "load")
        latest_docs = get_latest_documents(seed_docs).withColumn("origin", lit("kept"))
        table.replace(
            table.read().unionByName(latest_docs, allowMissingColumns=True), "load"
        )

    places = read_gazetteer(spark, gazetteer, free_form).prepared()
    classifier = ModelStore(spark, models).newest()
    rejected_path = folders.join_path(quarantine, "records")

    def upsert_batch(batch: DataFrame, label: str) -> None:
        with good_messages(batch, rejected_path, label, needs_id=True) as messages:
            posts = messages.select("id", "created_at", "text", *SENDING_ORDER)
            latest_posts = get_latest_rows(posts, ["id"], SENDING_ORDER)
            with places.for_one_batch():
                changes = make_documents(latest_posts, places, classifier)
                table.merge(changes.withColumn("origin", lit("inserted")), label)

    job = StreamJob(spark, checkpoint, pace)
    job.follow_bus("upsert", bus, upsert_batch)
    return job


def keyed_index(spark: SparkSession, location: str) -> VersionedTable:
    """Return the ``upsert_alerts`` target table. ``origin`` is 'kept', 'inserted' or 'updated'."""
    rule = MergeRule(["id"], newest_by=SENDING_ORDER, totals={"origin": _ORIGIN_EXPR})
    return VersionedTable(spark, location, _KEYED_INDEX_SCHEMA, rule)


def _start_indexing(
    job: StreamJob,
    bus: str,
    preprocessor: Preprocessor | None,
    places: Gazetteer,
    models: str,
    index: str,
    quarantine: str,
    search_url: str | None = None,
) -> None:
    spark, places = job.spark, places.prepared()
    classifier = ModelStore(spark, models).newest()
    create_table(spark, index, LIVE_INDEX_SCHEMA)
    table = NumberedTable(spark, index, LIVE_INDEX_SCHEMA, "doc_no")

    def index_batch(batch: DataFrame, label: str) -> None:
        intake = good_messages(batch, quarantine, label, preprocessor=preprocessor)
        with intake as messages, places.for_one_batch():
            # The highest doc_no per id is current, so an edit must sort after its original.
            partitioned = messages.repartitionByRange(*SENDING_ORDER)
            documents = make_documents(partitioned, places, classifier)
            table.append(documents.orderBy(*SENDING_ORDER), label)
        indexed_docs = table.read_batch(label)
        if search_url:
            send_documents(indexed_docs, search_url)
        preview(indexed_docs, _PREVIEW_ROWS)
        log.info("batch %s: indexed %d documents", label, table.batch_size(label))

    job.follow_bus("index", bus, index_batch)
