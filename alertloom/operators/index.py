"""Build search documents from posts, and validate and deduplicate stored documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, struct, when

from alertloom.functions.geo import is_geo_point
from alertloom.functions.times import parse_time
from alertloom.ml.classifier import Classifier
from alertloom.operators.geocoding import Gazetteer, locate
from alertloom.operators.messages import with_tweet
from alertloom.scaling.ranking import get_latest_rows


def make_documents(
    posts: DataFrame, gazetteer: Gazetteer, classifier: Classifier
) -> DataFrame:
    """Add search document fields to a batch or streaming DataFrame of posts or messages.

    All fields are derived per row, so the posts are not shuffled.
    """
    geocoded = locate(posts, gazetteer).withColumn(
        "created_at", parse_time(col("created_at"))
    )
    return classifier.classify(with_tweet(geocoded))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently written document for each id, excluding null ids."""
    return get_latest_rows(documents.filter(col("id").isNotNull()), ["id"], ["doc_no"])


def compact(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by id, keeping the latest. Documents with a null id are all kept.

    ``copies`` counts the documents merged into each row, and ``variants`` their distinct messages.
    """
    value_columns = [name for name in documents.columns if name not in ("id", "tweet")]
    variants = (
        documents.filter(col("id").isNotNull())
        .groupBy("id", "tweet")
        .agg(
            max_by(struct(*value_columns), "doc_no").alias("last"),
            count("*").alias("copies"),
        )
    )
    latest = max_by(col("last").withField("tweet", col("tweet")), "last.doc_no")
    deduplicated = (
        variants.groupBy("id")
        .agg(
            latest.alias("last"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        .select("id", "last.*", "copies", "variants")
    )
    one = lit(1).cast("long")
    without_id = documents.filter(col("id").isNull()).withColumns(
        {"copies": one, "variants": one}
    )
    return without_id.unionByName(deduplicated)


def numeric_id(stored_id: Column) -> Column:
    """Cast an all-digit id to bigint, returning null for other ids or on overflow."""
    return when(stored_id.rlike(r"\A\d+\z"), stored_id.try_cast("bigint"))


def check_field_types(documents: DataFrame) -> DataFrame:
    """Validate against the index's field types and add ``status``: 'bad_id', 'bad_geo' or 'ok'."""
    stored_id = col("id")
    status = (
        when(stored_id.isNotNull() & numeric_id(stored_id).isNull(), "bad_id")
        .when(is_geo_point(col("geo")), "ok")
        .otherwise("bad_geo")
    )
    return documents.withColumn("status", status)


def class_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count documents and distinct alerts per (old, new) class pair across two index snapshots."""
    old = before.select("doc_no", "id", col("prediction").alias("old_prediction"))
    new = after.select("doc_no", col("prediction").alias("new_prediction"))
    return (
        old.join(new, "doc_no")
        .groupBy("old_prediction", "new_prediction")
        .agg(count("*").alias("docs"), count_distinct("id").alias("alerts"))
    )
