"""Decode message bus payloads into messages, and encode posts as payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from alertloom import schemas
from alertloom.functions.json_text import (
    parse_with_sentinel,
    extract_single_object,
    try_decode_utf8,
)
from alertloom.functions.text import extract_message_line
from alertloom.functions.times import parse_time
from alertloom.scaling.reuse import with_expensive_column


def decode_records(records: DataFrame, needs_id: bool = False) -> DataFrame:
    """Decode each record, adding the message's id, created_at and text, and a status.

    The status is 'no_payload', 'bad_json' (not exactly one JSON object in UTF-8), 'no_text',
    'no_id' (only if ``needs_id`` is set) or 'ok'. Malformed records never fail the job.
    """
    parsed = parse_with_sentinel(try_decode_utf8(col("payload")), schemas.MESSAGE)
    parsed_records = with_expensive_column(records, "parsed", parsed)
    status = (
        when(col("payload").isNull(), "no_payload")
        .when(col("message").isNull(), "bad_json")
        .when(col("message.text").isNull(), "no_text")
        .when(lit(needs_id) & col("message.id").isNull(), "no_id")
        .otherwise("ok")
    )
    return parsed_records.withColumn(
        "message", extract_single_object(col("parsed"))
    ).select(
        *records.columns,
        try_decode_utf8(col("record_key")).alias("key_text"),
        status.alias("status"),
        "message.id",
        "message.created_at",
        "message.text",
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded records whose status is 'ok'."""
    return decoded.filter(col("status") == "ok")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the records that failed validation, with ``status`` renamed to ``reason``."""
    return decoded.filter(col("status") != "ok").withColumnRenamed("status", "reason")


def read_messages(records: DataFrame) -> DataFrame:
    """Decode records and keep those that contain a message with non-null text."""
    return filter_accepted(decode_records(records))


def read_timed_messages(records: DataFrame) -> DataFrame:
    """Decode messages and parse ``created_at`` as a timestamp, dropping unparseable rows."""
    messages = with_expensive_column(
        read_messages(records), "posted", parse_time(col("created_at"))
    )
    timestamped = messages.filter(col("posted").isNotNull())
    return timestamped.drop("created_at").withColumnRenamed("posted", "created_at")


def with_tweet(messages: DataFrame) -> DataFrame:
    """Add ``tweet``: the line of the text that is classified and indexed."""
    return messages.withColumn("tweet", extract_message_line(col("text")))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Return each message as a JSON ``payload`` (keys sorted, nulls kept) with its ``sent_at``."""
    fields = struct(*sorted(schemas.column_names(schemas.MESSAGE)))
    payload = to_json(fields, {"ignoreNullFields": "false"})
    return messages.select(payload.alias("payload"), "sent_at")
