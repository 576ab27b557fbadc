"""Parse and summarize the search service's responses to the collector's polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from alertloom.functions.json_text import (
    parse_with_sentinel,
    escape_lossy_values,
    extract_single_object,
    to_sorted_json,
)
from alertloom.functions.times import hour_start
from alertloom.scaling.reuse import materialize, with_expensive_column

# Maximum number of posts that the search service returns per poll.
PAGE_SIZE = 100

_SUCCESS_OUTCOMES = ("ok", "empty")


def read_responses(responses: DataFrame, item_type: str | None = None) -> DataFrame:
    """Add ``outcome`` and ``items``. Items default to JSON strings with lossy values escaped."""
    status = col("http_status")
    body = col("body") if item_type else escape_lossy_values(col("body"))
    parsed = parse_with_sentinel(
        when(status == 200, body), f"data array<{item_type or 'string'}>"
    )
    parsed_responses = with_expensive_column(responses, "parsed", parsed)
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == 429, "rate_limited")
        .when(status != 200, "error")
        .when(col("answer").isNull(), "bad_body")
        .when(array_size("answer.data") > 0, "ok")
        .otherwise("empty")
    )
    return parsed_responses.withColumn(
        "answer", extract_single_object(col("parsed"))
    ).select(
        *responses.columns, outcome.alias("outcome"), col("answer.data").alias("items")
    )


def bad_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return failed or unparseable responses, with ``outcome`` renamed to ``reason``."""
    failed = parsed_responses.filter(~col("outcome").isin(*_SUCCESS_OUTCOMES))
    return failed.withColumnRenamed("outcome", "reason")


def response_payloads(parsed_responses: DataFrame) -> DataFrame:
    """Explode responses into one bus payload per post, with its response id and position."""
    items = parsed_responses.select(
        "response_id", "polled_at", posexplode("items").alias("item_no", "item")
    )
    return items.select(
        "response_id",
        "item_no",
        to_sorted_json(col("item")).alias("payload"),
        col("polled_at").alias("sent_at"),
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Count responses, distinct queries and posts per hour and outcome."""
    return (
        read_responses(responses, "struct<id string>")
        .groupBy(hour_start(col("polled_at")).alias("hour_start"), "outcome")
        .agg(
            count("*").alias("response_count"),
            count_distinct("search_query").alias("query_count"),
            F.sum(coalesce(array_size("items"), lit(0))).alias("item_count"),
        )
    )


def poll_overlap(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count the ids on each page that its query had not returned before.

    A full page with only new ids may indicate missed posts. Each id's first page is found by
    aggregation, so a high-volume query is never sorted in a single task.
    """
    pages = materialize(
        read_responses(responses, "struct<id string>")
        .filter(col("outcome") == "ok")
        .select(
            "response_id",
            "search_query",
            "polled_at",
            array_size("items").alias("item_count"),
            array_distinct(array_compact("items.id")).alias("ids"),
        )
    )
    # Append a null sentinel id to every page; its first occurrence marks the query's first page.
    exploded = pages.withColumn(
        "id", explode(array_append("ids", lit(None).cast("string")))
    )
    new_id_counts = (
        exploded.groupBy("search_query", "id")
        .agg(
            F.min(struct("polled_at", "response_id"))["response_id"].alias(
                "response_id"
            )
        )
        .groupBy("response_id")
        .agg(count("id").alias("new_ids"), bool_or(isnull("id")).alias("is_first"))
    )
    page_stats = pages.withColumn("id_count", array_size("ids")).join(
        new_id_counts, "response_id", "left"
    )
    all_new = col("new_ids") == col("id_count")
    maybe_gap = ~col("is_first") & (col("item_count") >= page_size) & all_new
    return page_stats.fillna({"new_ids": 0, "is_first": False}).select(
        "response_id",
        "search_query",
        "item_count",
        "id_count",
        col("new_ids").cast("int"),
        maybe_gap.alias("maybe_gap"),
    )
