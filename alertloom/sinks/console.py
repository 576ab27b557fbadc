"""Console preview of a job's output."""

from pyspark.sql import DataFrame

_CELL_WIDTH = 100


def preview(df: DataFrame, num_rows: int) -> None:
    """Print ``num_rows`` rows as a table, truncating long values."""
    df.show(num_rows, truncate=_CELL_WIDTH)
