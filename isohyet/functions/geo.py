"""Geometry on a spherical Earth. Angles are in degrees and lengths in kilometers."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are valid. False for null, NaN and out-of-range values."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & in_range


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def great_circle_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    cos_product = F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude))
    angle_haversine = _haversine(to_latitude - latitude) + cos_product * _haversine(
        to_longitude - longitude
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(angle_haversine, F.lit(1.0))))


def xyz_struct(component: Callable[[str], Column]) -> Column:
    """Build an (x, y, z) struct by calling ``component`` for each axis."""
    return F.struct(*(component(axis).alias(axis) for axis in AXES))


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to Earth-centered coordinates, which avoid grid discontinuities at the antimeridian and the poles."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return F.struct(
        (parallel_radius * F.cos(F.radians(longitude))).alias("x"),
        (parallel_radius * F.sin(F.radians(longitude))).alias("y"),
        (EARTH_RADIUS_KM * F.sin(F.radians(latitude))).alias("z"),
    )


def grid_cell(point: Column, side_km: Column | float) -> Column:
    """Return the index of the cell containing a point, in a cubic grid with the given side length."""
    return xyz_struct(lambda axis: F.floor(point[axis] / side_km))


def norm(component: Callable[[str], Column]) -> Column:
    """Compute the Euclidean norm of a vector, calling ``component`` for each axis."""
    return F.sqrt(sum(F.pow(component(axis), 2) for axis in AXES))


def chord_km(point: Column, other: Column) -> Column:
    """Compute the Euclidean distance between two points, which ranks pairs the same as great-circle distance."""
    return norm(lambda axis: point[axis] - other[axis])


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
