"""Dashboard aggregations by class and time.

``docs`` counts documents, including duplicates; ``alerts`` counts distinct ids.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    from_utc_timestamp,
    grouping,
    sequence,
    timestamp_seconds,
    weekday,
    when,
)

from alertloom.functions.geo import has_valid_location
from alertloom.functions.times import (
    SECONDS_PER_HOUR,
    hour_of_day,
    hour_start,
    period_index,
    utc_date,
)
from alertloom.operators.heatmaps import cell_columns
from alertloom.operators.index import get_latest_documents
from alertloom.scaling.ranking import get_top_rows
from alertloom.scaling.reuse import materialize

PANELS = ("class", "hour", "cell")
CITY_TIME_ZONE = "America/New_York"


def aggregate_panels(documents: DataFrame) -> DataFrame:
    """Count documents per bucket for all three panels in a single scan of the index."""
    has_location = has_valid_location(col("lat"), col("lng"))
    dimensions = documents.select(
        "prediction",
        hour_start(col("created_at")).alias("hour"),
        *(
            when(has_location, cell).alias(name)
            for name, cell in cell_columns().items()
        ),
    )
    panel = (
        when(grouping("prediction") == 0, "class")
        .when(grouping("hour") == 0, "hour")
        .otherwise("cell")
    )
    grouping_sets = [["prediction"], ["hour"], ["cell_y", "cell_x"]]
    counts = dimensions.groupingSets(grouping_sets, *dimensions.columns).agg(
        panel.alias("panel"), count("*").alias("docs")
    )

    hour = col("hour")
    hour_label = format_string(
        "%s %02d", utc_date(hour).cast("string"), hour_of_day(hour)
    )
    bucket = (
        when(col("panel") == "class", col("prediction"))
        .when(hour.isNotNull(), hour_label)
        .when(col("panel") == "hour", "unknown")
        .when(col("cell_y").isNotNull(), format_string("%d,%d", "cell_y", "cell_x"))
        .otherwise("unlocated")
    )
    return counts.select("panel", bucket.alias("bucket"), "docs")


def summarize_by_class(documents: DataFrame) -> DataFrame:
    """Return the counts, share of all documents and time range for each class."""
    total_docs = documents.agg(count("*")).scalar()
    return (
        documents.groupBy("prediction")
        .agg(
            count("*").alias("docs"),
            count_distinct("id").alias("alerts"),
            count_if(has_valid_location(col("lat"), col("lng"))).alias("located_docs"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .withColumn("doc_share", col("docs") / total_docs)
        .select(
            "prediction",
            "docs",
            "alerts",
            "located_docs",
            "doc_share",
            "first_at",
            "last_at",
        )
    )


def count_by_hour(documents: DataFrame) -> DataFrame:
    """Return hourly counts per class, zero-filling missing hours on days that have documents."""
    counts = materialize(
        documents.filter(col("created_at").isNotNull())
        .groupBy(
            period_index(col("created_at"), SECONDS_PER_HOUR).alias("hour_no"),
            "prediction",
        )
        .agg(count("*").alias("docs"), count_distinct("id").alias("alerts"))
    )
    # collect_set is safe here: its size depends on the date range, not the document count.
    days = counts.agg(collect_set(floor(col("hour_no") / 24))).scalar()
    time_spine = (
        counts.select("prediction")
        .distinct()
        .withColumn("days", days)
        .withColumn("day", explode("days"))
        .withColumn("hour_no", explode(sequence(col("day") * 24, col("day") * 24 + 23)))
    )
    return (
        time_spine.join(counts, ["hour_no", "prediction"], "left")
        .fillna(0, ["docs", "alerts"])
        .withColumn("hour_start", timestamp_seconds(col("hour_no") * SECONDS_PER_HOUR))
        .select("hour_start", "prediction", "docs", "alerts")
    )


def weekly_profile(documents: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Return each class's distribution by local weekday (Monday is 1) and hour."""
    local_time = from_utc_timestamp("created_at", time_zone)
    counts = (
        documents.filter(col("created_at").isNotNull())
        .groupBy(
            "prediction",
            (weekday(utc_date(local_time)) + 1).alias("weekday_no"),
            hour_of_day(local_time).alias("hour_no"),
        )
        .agg(count("*").alias("docs"))
    )
    class_total = F.sum("docs").over(Window.partitionBy("prediction"))
    return counts.withColumn("class_share", col("docs") / class_total)


def get_latest_alerts(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` deduplicated alerts for each class."""
    output_cols = ["doc_no", "id", "created_at", "lat", "lng", "tweet"]
    alerts = get_latest_documents(documents.select("prediction", *output_cols)).filter(
        col("created_at").isNotNull()
    )
    ranked = get_top_rows(
        alerts, ["prediction"], [desc("created_at"), desc("doc_no")], limit
    )
    return ranked.select("prediction", "rank_no", *output_cols)


def top_places(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` geocoded places by document count for each class."""
    counts = (
        documents.filter("located")
        .groupBy("prediction", "place_id", "place_name")
        .agg(count("*").alias("alerts"))
    )
    ranked = get_top_rows(counts, ["prediction"], [desc("alerts"), "place_id"], limit)
    return ranked.select("prediction", "rank_no", "place_id", "place_name", "alerts")
