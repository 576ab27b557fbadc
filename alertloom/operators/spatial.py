"""Spatial joins from indexed points to their nearest places and containing districts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from alertloom.functions.classes import CLASS_NAMES
from alertloom.functions.geo import (
    AXES,
    has_valid_location,
    haversine_meters,
    to_cartesian,
)
from alertloom.operators.geocoding import Gazetteer
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.reuse import materialize

NEAREST_PLACE_METERS = 500.0

# Added to the search radius so that floating-point error cannot exclude a neighbour.
TOLERANCE_METERS = 0.001

# A district's grid has between this many and twice as many cells along its longer side.
_CELLS_ACROSS_DISTRICT = 4
_SMALLEST_DISTRICT_DEGREES = 1e-6

_POINT = ["lat", "lng"]


def filter_located(documents: DataFrame) -> DataFrame:
    """Return the documents that have valid coordinates."""
    return documents.filter(has_valid_location(col("lat"), col("lng")))


def cells_covering(low: Column, high: Column, cell_size: float | Column) -> Column:
    """Explode an interval into one row per grid cell that it intersects along one axis."""
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))


def nearest_places(
    documents: DataFrame, gazetteer: Gazetteer, max_meters: float = NEAREST_PLACE_METERS
) -> DataFrame:
    """Return the nearest place within ``max_meters`` of each geocoded document, or nulls if none.

    Many documents share the same coordinates, so the search runs once per distinct point.
    """
    points = filter_located(documents).select("doc_no", *_POINT)
    nearest = materialize(
        _with_nearest(points.groupBy(*_POINT).count(), gazetteer, max_meters)
    )
    joined = lookup_join(points, nearest, _POINT, "left", rows_per_key="count")
    return joined.select("doc_no", "place_id", "place_name", "meters")


def within_districts(documents: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per geocoded document and ``district_id`` whose polygon contains it.

    Each district is covered by a few grid cells at a resolution suited to its size. Points are
    joined to their cell at each resolution in use, then tested by ray casting against only the
    edges that an eastward ray from that cell can intersect.
    """
    district_cells = materialize(_district_cover(districts))
    cell_sizes = district_cells.agg(collect_set("side")).first()[0]
    points = (
        filter_located(documents)
        .withColumn("side", explode(lit(cell_sizes).cast("array<double>")))
        .withColumn("row", floor(col("lat") / col("side")))
        .withColumn("column", floor(col("lng") / col("side")))
    )
    crossings = array_size(F.filter("edges", _is_crossed_by_eastward_ray))
    return (
        lookup_join(points, district_cells, ["side", "row", "column"])
        .filter(crossings % 2 == 1)
        .select(*documents.columns, "district_id")
    )


def district_class_counts(documents: DataFrame, districts: DataFrame) -> DataFrame:
    """Count documents and distinct alerts per district and class, including zero counts."""
    counts = (
        within_districts(
            documents.select("doc_no", "id", "prediction", "lat", "lng"), districts
        )
        .groupBy("district_id", "prediction")
        .agg(count("*").alias("docs"), count_distinct("id").alias("alerts"))
    )
    all_pairs = districts.select(
        "district_id",
        explode(lit(list(CLASS_NAMES))).alias("prediction"),
        "district_name",
    )
    return all_pairs.join(counts, ["district_id", "prediction"], "left").fillna(
        0, ["docs", "alerts"]
    )


def _with_nearest(
    points: DataFrame, gazetteer: Gazetteer, max_meters: float
) -> DataFrame:
    """Add the nearest place's ``meters``, ``place_id`` and ``place_name`` to distinct points.

    Each place is indexed in every 3D grid cell that its search radius overlaps, up to two per
    axis, so a point only needs to probe its own cell. Ties between places with the same
    coordinates go to the lowest id, so only that place is indexed.
    """
    radius = max_meters + TOLERANCE_METERS
    cell_size = 2 * radius + TOLERANCE_METERS
    position = to_cartesian(col("lat"), col("lng"))
    place = F.min(struct("place_id", "place_name", *_POINT)).alias("place")
    place_index = gazetteer.places.groupBy(*_POINT).agg(place)
    for axis in AXES:
        axis_cells = cells_covering(
            position[axis] - radius, position[axis] + radius, cell_size
        )
        place_index = place_index.withColumn(axis, axis_cells)
    place_index = place_index.select(xxhash64(*AXES).alias("cube"), "place")

    probes = points.withColumn(
        "cube", xxhash64(*(floor(position[a] / cell_size) for a in AXES))
    )
    distance = haversine_meters(
        col("lat"), col("lng"), col("place.lat"), col("place.lng")
    )
    candidates = (
        gazetteer.join(probes, place_index, ["cube"], rows_per_place=2 ** len(AXES))
        .withColumn("meters", distance)
        .filter(col("meters") <= max_meters)
        .withColumn("candidate", struct("meters", "place.place_id", "place.place_name"))
    )
    return (
        candidates.select(*points.columns, "candidate")
        .unionByName(points, allowMissingColumns=True)
        .groupBy(*points.columns)
        .agg(F.min("candidate").alias("nearest"))
        .select(*points.columns, "nearest.*")
    )


def _district_cover(districts: DataFrame) -> DataFrame:
    """Cover each district's bounding box with power-of-two cells, each with its candidate edges."""

    def clamp(degrees: Column, limit: float) -> Column:
        return greatest(lit(-limit), least(lit(limit), degrees))

    outline = col("outline")
    edges = transform(
        outline,
        lambda vertex, i: struct(
            vertex.alias("a"), outline[(i + 1) % array_size(outline)].alias("b")
        ),
    )
    bounding_boxes = districts.select(
        "district_id",
        edges.alias("edges"),
        clamp(array_min("outline.lat"), 90.0).alias("south"),
        clamp(array_max("outline.lat"), 90.0).alias("north"),
        clamp(array_min("outline.lng"), 180.0).alias("west"),
        clamp(array_max("outline.lng"), 180.0).alias("east"),
    )
    height = col("north") - col("south")
    width = col("east") - col("west")
    extent = greatest(height, width, lit(_SMALLEST_DISTRICT_DEGREES))
    cell_size = col("side")
    row = col("row")
    column = col("column")

    def is_candidate_edge(edge: Column) -> Column:
        return (
            (greatest(edge.a.lat, edge.b.lat) >= row * cell_size)
            & (least(edge.a.lat, edge.b.lat) <= (row + 1) * cell_size)
            & (greatest(edge.a.lng, edge.b.lng) >= column * cell_size)
        )

    return (
        bounding_boxes.withColumn(
            "side", F.pow(2.0, floor(log2(extent / _CELLS_ACROSS_DISTRICT)))
        )
        .withColumn("row", cells_covering(col("south"), col("north"), cell_size))
        .withColumn("column", cells_covering(col("west"), col("east"), cell_size))
        .select(
            "district_id",
            "side",
            "row",
            "column",
            F.filter("edges", is_candidate_edge).alias("edges"),
        )
    )


def _is_crossed_by_eastward_ray(edge: Column) -> Column:
    a = edge.a
    b = edge.b
    lat = col("lat")
    lng = col("lng")
    crossing_lng = a.lng + try_divide((b.lng - a.lng) * (lat - a.lat), b.lat - a.lat)
    return ((a.lat > lat) != (b.lat > lat)) & (lng < crossing_lng)
