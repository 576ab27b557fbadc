"""Geospatial expressions for points, grid cells, map tiles and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asin,
    coalesce,
    cos,
    floor,
    get,
    least,
    lit,
    log,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

EARTH_RADIUS_METERS = 6_371_000.0
MAX_TILE_LATITUDE = 85.05
AXES = ("x", "y", "z")


def geo_point(lat: Column, lng: Column) -> Column:
    """Build a point in the search index format: [lng, lat] as floats."""
    return array(lng.cast("float"), lat.cast("float"))


def is_geo_point(geo: Column) -> Column:
    """Check whether an array is exactly [lng, lat] with both values in range."""
    lng, lat = get(geo, 0), get(geo, 1)
    is_valid = (array_size(geo) == 2) & lng.between(-180, 180) & lat.between(-90, 90)
    return coalesce(is_valid, lit(False))


def has_valid_location(lat: Column, lng: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the unknown-location placeholder."""
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return the row index (for a latitude) or column index (for a longitude) in a square grid."""
    return floor(degrees * cells_per_degree).cast("int")


def haversine_meters(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    return (
        2
        * EARTH_RADIUS_METERS
        * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert a point to Earth-centered x, y and z coordinates in meters.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian, and the
    distance between two points along any axis never exceeds their great-circle distance.
    """
    xy_radius = EARTH_RADIUS_METERS * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lng)),
        "y": xy_radius * sin(radians(lng)),
        "z": EARTH_RADIUS_METERS * sin(radians(lat)),
    }


def tile_column(lng: Column, zoom: int) -> Column:
    """Return the Web Mercator tile column for a longitude, clamping 180 degrees to the last one."""
    num_tiles = 2**zoom
    return least(floor((lng + 180) / 360 * num_tiles), lit(num_tiles - 1)).cast("int")


def tile_row(lat: Column, zoom: int) -> Column:
    """Return the Web Mercator tile row for a latitude within ``MAX_TILE_LATITUDE``."""
    lat_rad = radians(lat)
    normalized_y = (1 - log(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2
    return floor(normalized_y * 2**zoom).cast("int")
