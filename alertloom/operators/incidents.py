"""Cluster alerts into incidents by spatiotemporal proximity, without an all-pairs comparison.

Space is bucketed into cubes whose diagonal is the linking distance, and time into slots of
``LINK_SECONDS``. Alerts with the same class, cube and slot are always linked, so they collapse
into one graph node, a *box*. Most neighbouring boxes can be resolved from their bounds or a
single pair of alerts. The rest are compared point by point, after dense boxes have been
subdivided. Incidents are the connected components of the box graph.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from alertloom.functions.geo import AXES, haversine_meters, to_cartesian
from alertloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_index,
)
from alertloom.operators.spatial import TOLERANCE_METERS, cells_covering, filter_located
from alertloom.scaling.components import connected_components
from alertloom.scaling.joins import salted_join
from alertloom.scaling.reuse import materialize

LINK_METERS = 300.0
LINK_SECONDS = 30 * SECONDS_PER_MINUTE

# Box pairs that would need more point comparisons than this are subdivided first.
MAX_SPOT_PAIRS = 4_096

_CUBE_METERS = (LINK_METERS - TOLERANCE_METERS) / math.sqrt(3)
_SEARCH_RADIUS_METERS = LINK_METERS + TOLERANCE_METERS
_BLOCK_METERS = 8 * _CUBE_METERS
_SPLITS_PER_AXIS = 4
_MAX_DEPTH = 12
_SLOTS_PER_PARTITION = 48
_LINK_COLUMNS = ["node_a", "node_b", "share"]


def find_incidents(documents: DataFrame) -> DataFrame:
    """Return the incident number, size, start and end for each geocoded, timestamped document."""
    alerts = (
        filter_located(documents)
        .filter(col("created_at").isNotNull())
        .select("doc_no", "prediction", "lat", "lng", "created_at")
        .withColumn("slot", period_index(col("created_at"), LINK_SECONDS))
    )
    created_micros = unix_micros("created_at")
    points = materialize(
        alerts.groupBy("prediction", "slot", "lat", "lng").agg(
            F.min("doc_no").alias("node"),
            count("*").alias("docs"),
            F.min(created_micros).alias("first"),
            F.max(created_micros).alias("last"),
        )
    )
    boxes = materialize(_build_boxes(points, depth=0))
    members = materialize(
        boxes.select("key", "box.node", "box.docs", "box.first", "box.last")
        .join(_find_components(points, boxes), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    incidents = members.groupBy("component").agg(
        F.min("node").alias("incident_no"),
        F.sum("docs").alias("incident_docs"),
        timestamp_micros(F.min("first.time")).alias("started_at"),
        timestamp_micros(F.max("last.time")).alias("ended_at"),
    )
    keyed_alerts = alerts.select("doc_no", _box_key(depth=0).alias("key"))
    doc_components = salted_join(
        keyed_alerts,
        members.select("key", "docs", "component"),
        ["key"],
        rows_per_key="docs",
    ).select("doc_no", "component")
    return salted_join(
        doc_components, incidents, ["component"], rows_per_key="incident_docs"
    ).drop("component")


def _box_key(depth: int) -> Column:
    side = _CUBE_METERS / _SPLITS_PER_AXIS**depth
    position = to_cartesian(col("lat"), col("lng"))
    return struct(
        "prediction", "slot", *(floor(position[a] / side).alias(a) for a in AXES)
    )


def _build_boxes(points: DataFrame, depth: int) -> DataFrame:
    """Return a (key, parent, box) row per non-empty box, with bounds and first and last alerts."""
    position = to_cartesian(col("lat"), col("lng"))
    box = struct(
        F.min("node").alias("node"),
        F.sum("docs").alias("docs"),
        count("*").alias("spots"),
        F.min(struct(col("first").alias("time"), "lat", "lng")).alias("first"),
        F.max(struct(col("last").alias("time"), "lat", "lng")).alias("last"),
        struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    keys = _box_key(depth).alias("key"), _box_key(max(depth - 1, 0)).alias("parent")
    return points.groupBy(*keys).agg(box.alias("box"))


def _find_components(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each box that has at least one edge.

    Dense pairs are subdivided only while their boxes are still in different components.
    """
    edges, dense_pairs = _resolve_pairs(_neighbouring_pairs(boxes), points, depth=0)
    depth = 0
    while dense_pairs is not None:
        edges = materialize(edges.distinct())
        components = connected_components(edges, near=["share"])
        unresolved = materialize(_in_different_components(dense_pairs, components))
        if unresolved.isEmpty():
            return components
        depth += 1
        new_edges, dense_pairs = _resolve_pairs(
            _subdivide_pairs(unresolved, _build_boxes(points, depth)), points, depth
        )
        edges = edges.union(new_edges)
    return connected_components(edges, near=["share"])


def _resolve_pairs(
    pairs: DataFrame, points: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges between paired boxes, and the pairs that need subdividing (or None).

    In each pair, box ``a`` must not be in a later slot than box ``b``.
    """
    is_dense = col("a.spots").cast("double") * col("b.spots") > MAX_SPOT_PAIRS
    status = (
        when(_are_linked(col("a.last"), col("b.first")), "linked")
        .when(is_dense & lit(depth < _MAX_DEPTH), "cut")
        .otherwise("compare")
    )
    candidates = materialize(
        pairs.filter(_may_be_linked(col("a"), col("b"))).select(
            *_LINK_COLUMNS, "key_a", "key_b", status.alias("verdict")
        )
    )
    pairs_by_status = {
        name: candidates.filter(col("verdict") == name)
        for name in candidates.agg(collect_set("verdict")).first()[0]
    }
    edges = candidates.filter(col("verdict") == "linked").select(*_LINK_COLUMNS)
    if "compare" in pairs_by_status:
        edges = edges.union(_compare_points(pairs_by_status["compare"], points, depth))
    return edges, pairs_by_status.get("cut")


def _in_different_components(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            components.toDF(f"node_{side}", f"root_{side}"), f"node_{side}", "left"
        )
    roots_differ = coalesce("root_a", "node_a") != coalesce("root_b", "node_b")
    return pairs.filter(roots_differ).drop("root_a", "root_b")


def _neighbouring_pairs(boxes: DataFrame) -> DataFrame:
    """Pair boxes in the same or next slot by self-joining on spatial blocks of bounded size."""
    left = boxes.select(
        col("key").alias("key_a"),
        col("box").alias("a"),
        "key.prediction",
        explode(array("key.slot", col("key.slot") + 1)).alias("slot"),
    )
    for axis in AXES:
        low = col("a.low")[axis] - _SEARCH_RADIUS_METERS - _CUBE_METERS
        high = col("a.high")[axis] + _SEARCH_RADIUS_METERS
        left = left.withColumn(axis, cells_covering(low, high, _BLOCK_METERS))
    right = boxes.select(
        col("key").alias("key_b"),
        col("box").alias("b"),
        "key.prediction",
        "key.slot",
        *(floor(col("box.low")[axis] / _BLOCK_METERS).alias(axis) for axis in AXES),
    )
    partition_key = xxhash64("prediction", floor(col("slot") / _SLOTS_PER_PARTITION))
    return (
        left.join(right, ["prediction", "slot", *AXES])
        .filter(col("key_a") < col("key_b"))
        .withColumns(
            {"node_a": col("a.node"), "node_b": col("b.node"), "share": partition_key}
        )
    )


def _subdivide_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each box pair into all pairs of its child boxes. The fan-out per box is bounded."""
    pairs = pairs.withColumnsRenamed({"key_a": "parent_a", "key_b": "parent_b"})
    for side in ("a", "b"):
        pairs = pairs.join(
            child_boxes.toDF(f"key_{side}", f"parent_{side}", side), f"parent_{side}"
        )
    return pairs


def _compare_points(pairs: DataFrame, points: DataFrame, depth: int) -> DataFrame:
    for side, time_col in (("a", "last"), ("b", "first")):
        alert = struct(col(time_col).alias("time"), "lat", "lng").alias(side)
        pairs = pairs.join(
            points.select(_box_key(depth).alias(f"key_{side}"), alert), f"key_{side}"
        )
    linked_pairs = pairs.filter(_are_linked(col("a"), col("b")))
    return linked_pairs.select(*_LINK_COLUMNS).distinct()


def _are_linked(earlier: Column, later: Column) -> Column:
    """Check the distance and time limits. Same-slot alerts pass the time check in either order."""
    is_nearby = (
        haversine_meters(earlier.lat, earlier.lng, later.lat, later.lng) <= LINK_METERS
    )
    return _within_link_window(earlier, later) & is_nearby


def _may_be_linked(a: Column, b: Column) -> Column:
    gaps = (
        greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], lit(0.0))
        for axis in AXES
    )
    return (
        sum(gap * gap for gap in gaps) <= _SEARCH_RADIUS_METERS**2
    ) & _within_link_window(a.last, b.first)


def _within_link_window(earlier: Column, later: Column) -> Column:
    return later.time - earlier.time <= LINK_SECONDS * MICROS_PER_SECOND
