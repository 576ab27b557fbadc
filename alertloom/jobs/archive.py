"""Batch jobs for the archive of scraped posts and for recorded message bus traffic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from alertloom import schemas
from alertloom.functions.times import parse_time, utc_date
from alertloom.ml.store import ModelStore
from alertloom.operators.cleaning import clean
from alertloom.operators.index import make_documents
from alertloom.operators.messages import (
    decode_records,
    encode_messages,
    filter_rejected,
)
from alertloom.operators.posts import get_latest_fetches
from alertloom.scaling.reuse import cached, materialize
from alertloom.sinks.bus import DEFAULT_TOPIC, send_records
from alertloom.sinks.tables import write_table
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.tables import read_parquet


def clean_archive(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Remove noise from original English posts and write them to the ``clean_posts`` table."""
    cleaned_df = clean(read_parquet(spark, posts, schemas.POSTS, spread=True))
    columns = "id", "author", "created_at", "fetched_at", "clean_text"
    return write_table(cleaned_df.select(*columns), output, "clean_posts")


def replay_account(
    spark: SparkSession, posts: str, account: str, bus: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish the latest fetch of each of an account's archived posts to the bus."""
    account_posts_df = read_parquet(spark, posts, schemas.POSTS).filter(
        col("author") == account
    )
    latest_df = get_latest_fetches(account_posts_df, "created_at", "text")
    payloads_df = encode_messages(latest_df.withColumnRenamed("fetched_at", "sent_at"))
    send_records(payloads_df, bus, f"replay-{uuid.uuid4().hex}", topic)


def backfill_index(
    spark: SparkSession,
    posts: str,
    gazetteer: str,
    models: str,
    index: str,
    free_form: bool = False,
) -> DataFrame:
    """Backfill the ``documents`` table from the cleaned archive, partitioned by post date.

    Only partitions covered by the archive are overwritten. Posts with unparseable timestamps have
    no partition date and are written to the ``unreadable_times`` table.
    """
    places = read_gazetteer(spark, gazetteer, free_form)
    classifier = ModelStore(spark, models).newest()
    latest_df = get_latest_fetches(
        read_parquet(spark, posts, schemas.POSTS), "lang", "created_at", "text"
    )
    cleaned_df = clean(latest_df).select(
        "id",
        "created_at",
        col("clean_text").alias("text"),
        utc_date(parse_time(col("created_at"))).alias("created_day"),
    )
    has_date = col("created_day").isNotNull()
    with cached(cleaned_df):
        write_table(
            cleaned_df.filter(~has_date).drop("created_day"), index, "unreadable_times"
        )
        documents_df = make_documents(
            cleaned_df.filter(has_date), places, classifier
        ).select("id", *schemas.column_names(schemas.DOCUMENT_FIELDS), "created_day")
        return write_table(
            documents_df,
            index,
            "documents",
            partition_by=["created_day"],
            keep_other_partitions=True,
        )


def decode_bus(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Decode recorded bus traffic and write invalid records to the ``rejected_records`` table."""
    decoded_df = decode_records(
        read_parquet(spark, records, schemas.BUS_RECORDS, spread=True)
    )
    rejected_payload = when(col("status") != "ok", col("payload"))
    decoded_df = materialize(decoded_df.withColumn("payload", rejected_payload))
    rejected_df = filter_rejected(decoded_df).select(
        *schemas.column_names(schemas.REJECTED_RECORDS)
    )
    write_table(rejected_df, output, "rejected_records")
    return decoded_df.drop("payload")
