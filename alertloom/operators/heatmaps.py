"""Map layers built from the index. Documents are pre-aggregated by cell before any explode."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    grouping,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from alertloom.functions.geo import MAX_TILE_LATITUDE, grid_cell, tile_column, tile_row
from alertloom.functions.times import SECONDS_PER_HOUR, period_index
from alertloom.operators.spatial import filter_located
from alertloom.scaling.components import connected_components
from alertloom.scaling.joins import salted_join
from alertloom.scaling.reuse import materialize

COARSE_CELLS_PER_DEGREE = 100
FINE_CELLS_PER_DEGREE = 500
MAX_ZOOM = 16

_CELL = ["cell_y", "cell_x"]
_PARTITION_SIDE_CELLS = 256

# Cell ids are row-major. The stride exceeds the cell count around the globe, so rows never wrap.
_ROW_STRIDE = 1_000 * FINE_CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def cell_columns(cells_per_degree: int = COARSE_CELLS_PER_DEGREE) -> dict[str, Column]:
    """Return expressions that derive ``cell_y`` and ``cell_x`` from ``lat`` and ``lng``."""
    return {
        "cell_y": grid_cell(col("lat"), cells_per_degree),
        "cell_x": grid_cell(col("lng"), cells_per_degree),
    }


def aggregate_by_cell(documents: DataFrame) -> DataFrame:
    """Return each cell's document count, distinct alert count, centroid and most frequent class."""

    def when_class_group(value: Column) -> Column:
        return when(col("by_class"), value)

    doc_count = F.sum(when_class_group(col("docs")))
    sort_key = when_class_group(struct(-col("docs"), "prediction"))
    return (
        filter_located(documents)
        .withColumns(cell_columns())
        .groupingSets(
            [[*_CELL, "prediction"], [*_CELL, "id"]], *_CELL, "prediction", "id"
        )
        .agg(
            (grouping("prediction") == 0).alias("by_class"),
            F.count("*").alias("docs"),
            *(F.sum(axis).alias(axis) for axis in ("lat", "lng")),
        )
        .groupBy(*_CELL)
        .agg(
            doc_count.alias("docs"),
            F.count("id").alias("alerts"),
            (F.sum(when_class_group(col("lat"))) / doc_count).alias("center_lat"),
            (F.sum(when_class_group(col("lng"))) / doc_count).alias("center_lng"),
            min_by("prediction", sort_key).alias("top_class"),
        )
    )


def tiles(documents: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Count documents per web map tile, bit-shifting tile indices to roll up to each lower zoom."""
    max_zoom_counts = (
        filter_located(documents)
        .filter(col("lat").between(-MAX_TILE_LATITUDE, MAX_TILE_LATITUDE))
        .groupBy(
            tile_column(col("lng"), max_zoom).alias("tile_x"),
            tile_row(col("lat"), max_zoom).alias("tile_y"),
        )
        .count()
    )
    parent_tile_cols = (
        call_function("shiftright", col(axis), max_zoom - col("zoom")).alias(axis)
        for axis in ("tile_x", "tile_y")
    )
    return (
        max_zoom_counts.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy("zoom", *parent_tile_cols)
        .agg(F.sum("count").alias("docs"))
    )


def smooth_density(documents: DataFrame, radius: int = 2) -> DataFrame:
    """Compute a density surface per class using a triangular kernel on both axes."""
    counts = (
        filter_located(documents)
        .withColumns(cell_columns(FINE_CELLS_PER_DEGREE))
        .groupBy("prediction", *_CELL)
        .count()
    )
    offsets = sequence(lit(-radius), lit(radius))
    dy = col("dy")
    dx = col("dx")
    count = col("count")
    return (
        counts.withColumn("dy", explode(offsets))
        .withColumn("dx", explode(offsets))
        .withColumns({"cell_y": col("cell_y") + dy, "cell_x": col("cell_x") + dx})
        .groupBy("prediction", *_CELL)
        .agg(
            F.sum(when((dy == 0) & (dx == 0), count).otherwise(0)).alias("docs"),
            F.sum(count * (radius + 1 - F.abs(dy)) * (radius + 1 - F.abs(dx))).alias(
                "heat"
            ),
        )
    )


def find_hotspots(documents: DataFrame, min_docs: int = 3) -> DataFrame:
    """Cluster adjacent dense cells and label each with its region's anchor (first) cell and size."""
    dense_cells = materialize(
        filter_located(documents)
        .withColumns(cell_columns(FINE_CELLS_PER_DEGREE))
        .groupBy(*_CELL)
        .agg(F.count("*").alias("docs"))
        .filter(col("docs") >= min_docs)
        .withColumn("node", col("cell_y").cast("long") * _ROW_STRIDE + col("cell_x"))
    )
    edges = (
        dense_cells.withColumn("step", explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)))
        .select(
            col("node").alias("node_a"),
            (col("node") + col("step")).alias("node_b"),
            *(floor(col(axis) / _PARTITION_SIDE_CELLS).alias(axis) for axis in _CELL),
        )
        .join(dense_cells.select(col("node").alias("node_b")), "node_b", "left_semi")
    )
    members = materialize(
        dense_cells.join(
            connected_components(edges, near=_CELL), "node", "left"
        ).select(
            *_CELL, "docs", "node", coalesce("component", "node").alias("component")
        )
    )
    regions = members.groupBy("component").agg(
        min_by("cell_y", "node").alias("anchor_y"),
        min_by("cell_x", "node").alias("anchor_x"),
        F.count("*").alias("region_cells"),
        F.sum("docs").alias("region_docs"),
    )
    with_regions = salted_join(
        members, regions, ["component"], rows_per_key="region_cells"
    )
    return with_regions.drop("component", "node")


def detect_spikes(
    documents: DataFrame,
    min_alerts: int = 5,
    spike_factor: int = 3,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find hours when a cell's distinct alerts exceed ``spike_factor`` times its trailing mean."""
    hourly_counts = (
        filter_located(documents)
        .filter(col("id").isNotNull() & col("created_at").isNotNull())
        .withColumns(cell_columns())
        .groupBy(
            *_CELL, period_index(col("created_at"), SECONDS_PER_HOUR).alias("hour_no")
        )
        .agg(count_distinct("id").alias("alerts"))
    )
    # Window partitions stay small: each cell has one row per hour regardless of document count.
    window = (
        Window.partitionBy(*_CELL).orderBy("hour_no").rangeBetween(-lookback_hours, -1)
    )
    alerts = col("alerts")
    prior_alerts = col("prior_alerts")
    return hourly_counts.select(
        *_CELL,
        timestamp_seconds(col("hour_no") * SECONDS_PER_HOUR).alias("hour_start"),
        alerts,
        coalesce(F.sum(alerts).over(window), lit(0)).alias("prior_alerts"),
    ).filter(
        (alerts >= min_alerts) & (alerts * lookback_hours > prior_alerts * spike_factor)
    )
