"""Transformations on the archive of scraped posts, which has one row per post and fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by

from alertloom.functions.text import (
    line_count,
    extract_message_line,
    normalized,
    extract_place_line,
)
from alertloom.functions.times import parse_time
from alertloom.ml.classifier import Classifier
from alertloom.operators.responses import PAGE_SIZE
from alertloom.scaling.ranking import get_latest_rows, get_top_rows
from alertloom.scaling.reuse import with_expensive_column


def get_latest_fetches(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per id with the given columns from its latest fetch."""
    fetches = posts.select("id", "fetched_at", *columns)
    return get_latest_rows(fetches, ["id"], ["fetched_at"])


def get_timestamped_posts(posts: DataFrame) -> DataFrame:
    """Return each post's latest fetch with ``created_at`` parsed, dropping invalid timestamps."""
    latest = get_latest_fetches(posts, "author", "created_at", "text")
    timestamped = with_expensive_column(
        latest, "created_at", parse_time(col("created_at"))
    )
    return timestamped.filter(col("created_at").isNotNull())


def split_lines(posts: DataFrame) -> DataFrame:
    """Add ``line_count``, ``place`` and ``message`` columns derived from the text."""
    text = col("text")
    return posts.withColumns(
        {
            "line_count": line_count(text),
            "place": extract_place_line(text),
            "message": extract_message_line(text),
        }
    )


def get_latest_per_account(posts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the latest ``page_size`` posts per account, with their rank in ``item_no``."""
    with_author = get_timestamped_posts(posts).filter(col("author").isNotNull())
    page = get_top_rows(
        with_author, ["author"], [desc("created_at"), desc("id")], page_size, "item_no"
    )
    return page.select("author", "item_no", "id", "created_at", "text")


def edits(posts: DataFrame, classifier: Classifier) -> DataFrame:
    """Find posts whose text differs between the first and last fetch, and classify both versions.

    ``moved`` is true if the normalized place line changed. Fetches with null text are ignored.
    """
    old, new = col("old_text"), col("new_text")
    edited = (
        posts.filter(col("text").isNotNull())
        .groupBy("id")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            min_by("text", "fetched_at").alias("old_text"),
            max_by("text", "fetched_at").alias("new_text"),
        )
        .filter(old != new)
        .withColumn(
            "moved",
            normalized(extract_place_line(old)) != normalized(extract_place_line(new)),
        )
    )
    for version, text in (("old", old), ("new", new)):
        classified = classifier.classify(
            edited.withColumn("tweet", extract_message_line(text))
        )
        edited = classified.select(
            *edited.columns, col("prediction").alias(f"{version}_prediction")
        )
    return edited
