"""Validate, audit and upsert manually assigned labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, trim, when

from alertloom.functions.classes import CLASS_NAMES, class_name, is_valid_label
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.ranking import get_latest_rows
from alertloom.scaling.reuse import materialize

LABEL_FIELDS = ("id", "created_at", "tweet", "location", "type_incident", "sentiment")


def with_validation_error(labels: DataFrame, needs_id: bool = False) -> DataFrame:
    """Add ``fault``: the reason the row is invalid for training, or null if it is valid."""
    validation_error = (
        when(col("tweet").isNull(), "no_tweet")
        .when(col("sentiment").isNull(), "no_label")
        .when(~is_valid_label(col("sentiment")), "bad_label")
        .when(lit(needs_id) & col("id").isNull(), "no_id")
    )
    return labels.withColumn("fault", validation_error)


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the rows that have a message and a valid class number."""
    return labels.filter(col("tweet").isNotNull() & is_valid_label(col("sentiment")))


def audit(labels: DataFrame) -> DataFrame:
    """Return a ``verdict`` per row: its validation error, 'name_mismatch', 'conflict' or 'ok'."""
    sentiment = col("sentiment")
    conflicting_ids = materialize(
        labels.filter(col("id").isNotNull() & is_valid_label(sentiment))
        .groupBy("id")
        .agg((F.min(sentiment) != F.max(sentiment)).alias("disputed"))
        .filter("disputed")
    )
    entered_name = trim(lower("type_incident"))
    is_mismatch = entered_name.isin(*CLASS_NAMES) & (
        entered_name != class_name(sentiment)
    )
    row_error = coalesce("fault", when(is_mismatch, "name_mismatch")).alias("fault")
    validated = with_validation_error(labels).select(
        "columnid", "id", "sentiment", row_error
    )

    verdict = coalesce("fault", when(col("disputed"), "conflict"), lit("ok"))
    return lookup_join(validated, conflicting_ids, ["id"], "left").select(
        "columnid", "id", "sentiment", verdict.alias("verdict")
    )


def upsert_labels(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert labels by id, replacing all existing rows for an id with its latest incoming record.

    ``origin`` ('kept', 'updated' or 'inserted') is relative to the initial load, which makes the
    upsert idempotent. Record numbers restart in each file, so an incoming row's ``columnid`` is
    derived from its id, which is unique to that row.
    """
    delivery_order = ["delivered_at", "file_id", "record_no"]
    latest = materialize(
        get_latest_rows(
            incoming.select(*LABEL_FIELDS, *delivery_order), ["id"], delivery_order
        )
    )
    unchanged = lookup_join(existing, latest.select("id"), ["id"], "left_anti")

    initial_ids = existing.filter(col("origin") != "inserted").select("id").distinct()
    upserts = (
        latest.join(initial_ids.withColumn("origin", lit("updated")), "id", "left")
        .fillna({"origin": "inserted"})
        .withColumn("columnid", concat(lit("id:"), "id"))
    )
    columns = ["columnid", *LABEL_FIELDS, "origin"]
    return unchanged.select(*columns).unionByName(upserts.select(*columns))
