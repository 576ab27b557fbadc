"""Top-N selection per group without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with nulls sorting lowest.

    Uses an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def get_top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``rank`` column.

    Spark reduces each task's output to ``limit`` rows per key before the shuffle, but only up to a
    configured threshold. Above it, ranking within salted groups first has the same effect.
    """

    def limit_per_group(
        candidates: DataFrame, partition_cols: Sequence[str | Column]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(spark.sparkContext.defaultParallelism))
        df = limit_per_group(df, [*keys, salt])
    return limit_per_group(df, keys)
