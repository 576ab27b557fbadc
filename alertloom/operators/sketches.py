"""Approximate aggregations using mergeable sketches, with fixed shuffle size per group and task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
    when,
    xxhash64,
)

from alertloom.functions.geo import has_valid_location
from alertloom.functions.times import utc_date
from alertloom.ml.features import with_words

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15

# The error in a word's count is at most 3.5 / _MAX_TRACKED_WORDS of all occurrences (under 0.05%).
_MAX_TRACKED_WORDS = 8_192
FREQUENT_SHARE = 0.009


def estimate_distinct_alerts(documents: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct alerts per day and class, and distinct locations over the last ``days``."""

    def build_sketch(condition: Column, *values: Column) -> Column:
        return hll_sketch_agg(when(condition, xxhash64(*values)), _HLL_LG_CONFIG_K)

    lat, lng = col("lat"), col("lng")
    daily = (
        documents.filter(col("created_at").isNotNull())
        .groupBy(utc_date(col("created_at")).alias("created_day"), "prediction")
        .agg(
            count("*").alias("docs"),
            hll_sketch_estimate(build_sketch(col("id").isNotNull(), col("id"))).alias(
                "alerts"
            ),
            build_sketch(has_valid_location(lat, lng), lat, lng).alias("spots"),
        )
    )
    rolling_window = (
        Window.partitionBy("prediction")
        .orderBy(unix_date("created_day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    location_count = hll_sketch_estimate(hll_union_agg("spots").over(rolling_window))
    return daily.withColumn(f"spots_{days}d", location_count).drop("spots")


def estimate_frequent_words(
    documents: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return each class's words with an estimated relative frequency of at least ``min_share``."""
    words = with_words(documents).select(
        "prediction", explode_outer("words").alias("word")
    )
    max_frequent_words = int(1 / min_share) + 1
    top_words = call_function(
        "approx_top_k", col("word"), lit(max_frequent_words), lit(_MAX_TRACKED_WORDS)
    )
    return (
        words.filter(col("word").isNotNull())
        .groupBy("prediction")
        .agg(top_words.alias("leaders"), count("*").alias("total_words"))
        .select(
            "prediction", inline("leaders").alias("word", "occurrences"), "total_words"
        )
        .filter(col("occurrences") >= col("total_words") * min_share)
    )
