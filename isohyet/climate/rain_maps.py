"""Spatial precipitation analysis: grid interpolation and storm detection."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_valid_coordinates,
)
from isohyet.functions.measures import HEAVY_RAIN_MM, clamp, is_finite
from isohyet.operators.components import connected_components
from isohyet.operators.frames import with_column_computed_once
from isohyet.sources.scratch import materialize

CELLS_PER_DEGREE = 2
# Prevents an infinite weight when a reading lies exactly on a grid node.
_MIN_DISTANCE_KM = 1.0

# Strides for encoding (day, row, column) as a single node id. They are padded beyond the coordinate range so that
# adding an offset never wraps around.
_ROW_STEP = 2 * 360 * CELLS_PER_DEGREE
_DAY_STEP = 2 * 180 * CELLS_PER_DEGREE * _ROW_STEP
# East, the three cells to the north, and the next day. Edges are undirected, so the opposite offsets are implied.
_ADJACENT_CELL_OFFSETS = [1, _ROW_STEP - 1, _ROW_STEP, _ROW_STEP + 1, _DAY_STEP]


def interpolate_precipitation_grid(
    silver_df: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Interpolate daily precipitation onto a half-degree grid using inverse distance weighting (power 2).

    Each reading is exploded to the few grid nodes within ``radius_km``, which avoids a join with the full grid.
    """
    precipitation = F.col("precipitation_sum")
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    antimeridian_index = 180 * CELLS_PER_DEGREE
    max_row = 90 * CELLS_PER_DEGREE - 1
    angular_radius = radius_km / EARTH_RADIUS_KM * (1 + 1e-9)
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(
        F.asin(
            F.least(math.sin(angular_radius) / F.cos(F.radians(latitude)), F.lit(1.0))
        )
    )
    covers_pole = F.abs(latitude) + lat_delta >= 90
    column_indices = F.when(
        covers_pole,
        F.sequence(F.lit(-antimeridian_index), F.lit(antimeridian_index - 1)),
    ).otherwise(_grid_lines(longitude - lon_delta, longitude + lon_delta))
    wrapped_column = (
        F.pmod(F.col("column") + antimeridian_index, 2 * antimeridian_index)
        - antimeridian_index
    )
    nodes_df = (
        silver_df.filter(
            is_finite(precipitation) & (precipitation >= 0) & has_valid_coordinates()
        )
        .withColumn("column", F.explode(column_indices))
        .withColumn(
            "row", F.explode(_grid_lines(latitude - lat_delta, latitude + lat_delta))
        )
        .filter(F.abs("row") <= max_row)
        .withColumn("grid_latitude", F.col("row") / CELLS_PER_DEGREE)
        .withColumn("grid_longitude", wrapped_column / CELLS_PER_DEGREE)
    )
    distance = great_circle_km(
        latitude, longitude, F.col("grid_latitude"), F.col("grid_longitude")
    )
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(_MIN_DISTANCE_KM)), 2)
    weighted_mean = F.sum(weight * precipitation) / F.sum(weight)
    return (
        with_column_computed_once(nodes_df, "distance_km", distance)
        .filter(F.col("distance_km") <= radius_km)
        .groupBy("weather_date", "grid_latitude", "grid_longitude")
        .agg(
            F.count("*").alias("reading_count"),
            clamp(weighted_mean, F.min(precipitation), F.max(precipitation)).alias(
                "precipitation_mm"
            ),
        )
    )


def _grid_lines(min_degrees: Column, max_degrees: Column) -> Column:
    min_index = F.ceil(min_degrees * CELLS_PER_DEGREE)
    max_index = F.floor(max_degrees * CELLS_PER_DEGREE)
    return F.when(min_index <= max_index, F.sequence(min_index, max_index))


def detect_storms(
    silver_df: DataFrame, threshold_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Detect storms as connected components of half-degree cells with heavy rain.

    Edges connect adjacent cells on the same day, and the same cell on consecutive days.
    """
    precipitation = F.col("precipitation_sum")
    grid_row, grid_column = (
        F.floor(F.col(name) * CELLS_PER_DEGREE).cast("int")
        for name in ("latitude", "longitude")
    )
    node_id = (
        F.unix_date("weather_date").cast("bigint") * _DAY_STEP
        + grid_row * _ROW_STEP
        + grid_column
    )
    heavy_rain_df = silver_df.filter(
        is_finite(precipitation)
        & (precipitation >= threshold_mm)
        & has_valid_coordinates()
    ).select(
        node_id.alias("node"),
        "weather_date",
        grid_row.alias("row"),
        grid_column.alias("column"),
        "location_id",
        precipitation,
    )
    heavy_rain_df = materialize(heavy_rain_df, "heavy-rain")

    nodes_df = heavy_rain_df.select("node").distinct()
    candidate_edges_df = nodes_df.withColumn(
        "other",
        F.explode(
            F.array(*(F.col("node") + offset for offset in _ADJACENT_CELL_OFFSETS))
        ),
    )
    components_df = connected_components(
        candidate_edges_df.join(nodes_df.toDF("other"), "other", "left_semi")
    )
    return (
        heavy_rain_df.join(components_df, "node", "left")
        .groupBy(F.coalesce("root", "node").alias("storm"))
        .agg(
            F.min("weather_date").alias("start_date"),
            F.min_by("row", "node").alias("cell_row"),
            F.min_by("column", "node").alias("cell_column"),
            F.max("weather_date").alias("end_date"),
            F.count_distinct("node").alias("cell_days"),
            F.count("*").alias("readings"),
            F.count_distinct("location_id").alias("locations"),
            F.max(precipitation).alias("peak_mm"),
        )
        .drop("storm")
    )
