"""Completeness and latency metrics for the message bus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    struct,
    timestamp_seconds,
    when,
)

from alertloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_index,
    seconds_between,
    utc_date,
)
from alertloom.operators.messages import read_messages, read_timed_messages, with_tweet
from alertloom.scaling.reuse import materialize
from alertloom.scaling.running import with_preceding_max

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_offsets(records: DataFrame) -> DataFrame:
    """Return the record count, offset range, missing offsets and payload bytes per partition."""
    count = F.count("*")
    min_offset = F.min("offset_no")
    max_offset = F.max("offset_no")
    return records.groupBy("partition_no").agg(
        count.alias("record_count"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset - count + 1).alias("missing_offsets"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )


def daily_load(
    records: DataFrame, interval_seconds: int = 3 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Return the record count and peak interval per day, for sizing streaming batch limits.

    Ties go to the earliest interval. Each interval is assigned to the day it starts in.
    """
    start = timestamp_seconds(
        period_index(col("sent_at"), interval_seconds) * interval_seconds
    )
    count = col("count")
    return (
        records.groupBy(start.alias("start"))
        .count()
        .groupBy(utc_date(col("start")).alias("sent_day"))
        .agg(
            F.sum(count).alias("record_count"),
            F.count("*").alias("busy_intervals"),
            min_by("start", struct(-count, "start")).alias("peak_start"),
            F.max(count).alias("peak_records"),
        )
    )


def lateness_histogram(records: DataFrame) -> DataFrame:
    """Bucket each partition's records by their lag behind the max event time at earlier offsets."""
    event_times = materialize(
        read_timed_messages(records).select("partition_no", "offset_no", "created_at")
    )
    lag = seconds_between(col("created_at"), greatest("earlier_max", "created_at"))
    lag_bucket = (
        when(lag == 0, "in_order")
        .when(lag <= SECONDS_PER_MINUTE, "minute")
        .when(lag <= SECONDS_PER_HOUR, "hour")
        .when(lag <= SECONDS_PER_DAY, "day")
        .otherwise("longer")
    )
    return (
        with_preceding_max(event_times, "partition_no", "offset_no", "created_at")
        .groupBy("partition_no", lag_bucket.alias("band"))
        .agg(F.count("*").alias("record_count"), F.max(lag).alias("max_lag_seconds"))
    )


def delay_quantiles(records: DataFrame) -> DataFrame:
    """Return approximate daily quantiles of the seconds from post creation to its first record."""
    first_records = (
        read_timed_messages(records)
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(struct("sent_at", "partition_no", "offset_no", "created_at")).alias(
                "first"
            )
        )
        .select("first.sent_at", "first.created_at")
    )
    delay = seconds_between(col("created_at"), col("sent_at"))
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), QUANTILE_ACCURACY)
    return first_records.groupBy(utc_date(col("sent_at")).alias("sent_day")).agg(
        F.count("*").alias("post_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def reconcile(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Report whether each id is indexed and all its indexed messages match a bus record.

    Both sides are unioned and counted by id and message, avoiding join fan-out on duplicates.
    """
    sent = with_tweet(read_messages(records)).select(
        "id", "tweet", lit(True).alias("sent")
    )
    indexed = documents.select("id", "tweet", lit(False).alias("sent"))
    message_counts = (
        sent.unionByName(indexed)
        .filter(col("id").isNotNull())
        .groupBy("id", "tweet")
        .agg(count_if("sent").alias("records"), count_if(~col("sent")).alias("docs"))
    )
    record_count = F.sum("records")
    doc_count = F.sum("docs")
    status = (
        when(doc_count == 0, "not_indexed")
        .when(record_count == 0, "index_only")
        .when(F.min("records") > 0, "agrees")
        .otherwise("differs")
    )
    return message_counts.groupBy("id").agg(
        record_count.alias("record_count"),
        doc_count.alias("doc_count"),
        status.alias("status"),
    )
