"""A running maximum over groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright

# Position bits covered by each block level; the top level covers a bigint's remaining 24 bits.
BLOCK_BITS = (16, 23)


def with_preceding_max(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``earlier_max``: the maximum value over preceding rows with the same key, or null.

    ``order_col`` must hold integer positions that are unique per key. Windows are partitioned into
    blocks of consecutive positions, and the maximum before each block is computed recursively from
    the block maxima. This bounds the window size regardless of the number or spacing of positions.
    ``df`` is read twice.
    """
    if not block_bits:
        return df.withColumn(
            "earlier_max",
            F.max(value_col).over(_preceding_rows_window([key_col], order_col)),
        )

    bucketed = df.withColumn("_block", shiftright(order_col, block_bits[0]))
    block_maxima = bucketed.groupBy(key_col, col("_block").alias(order_col)).agg(
        F.max(value_col).alias(value_col)
    )
    preceding_maxima = with_preceding_max(
        block_maxima, key_col, order_col, value_col, block_bits[1:]
    ).select(
        key_col,
        col(order_col).alias("_block"),
        col("earlier_max").alias("_before_block"),
    )
    in_block_max = F.max(value_col).over(
        _preceding_rows_window([key_col, "_block"], order_col)
    )
    return (
        bucketed.withColumn("_in_block", in_block_max)
        .join(preceding_maxima, [key_col, "_block"])
        .select(
            *df.columns, greatest("_in_block", "_before_block").alias("earlier_max")
        )
    )


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
