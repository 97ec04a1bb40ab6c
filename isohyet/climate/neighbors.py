"""Exact k-nearest-neighbor search that avoids all-pairs comparisons in dense areas."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import (
    AXES,
    chord_km,
    grid_cell,
    great_circle_km,
    has_valid_coordinates,
    to_cartesian,
)
from isohyet.operators.frames import union_by_name
from isohyet.operators.locations import COORDINATE_COLUMNS
from isohyet.operators.ordering import first_rows
from isohyet.sources.scratch import materialize

# Distances are ranked in whole meters, so a site up to a meter farther away can still win the tie-break on id.
_TIE_TOLERANCE_KM = 0.001
# At this cell size, sites in the same or adjacent cells are under half a meter apart, which rounds to zero.
_CELL_KM = 0.00014
_OTHER_ALIASES = {
    name: f"other_{name}" for name in ("location_id", *COORDINATE_COLUMNS, "point")
}


def find_nearest_neighbors(
    locations_df: DataFrame, k: int = 5, radius_km: float = 100.0
) -> DataFrame:
    """Return up to ``k`` neighbors per site within ``radius_km``, ranked by distance in whole meters, then by id.

    Co-located sites share one query point, and only the first ``k + 1`` of them by id are neighbor candidates.
    The search radius of each query point is bounded by the local site density.
    """
    sites_df = locations_df.filter(has_valid_coordinates()).select(
        "location_id", *COORDINATE_COLUMNS
    )
    candidates_df = first_rows(
        sites_df, COORDINATE_COLUMNS, ["location_id"], k + 1, "spot_rank"
    ).withColumn("point", to_cartesian(F.col("latitude"), F.col("longitude")))
    distance = great_circle_km(
        *map(F.col, (*COORDINATE_COLUMNS, "other_latitude", "other_longitude"))
    )
    in_range_df = (
        _find_candidate_neighbors(candidates_df, k + 1, radius_km)
        .select(
            *COORDINATE_COLUMNS,
            F.col("other_location_id").alias("neighbor_id"),
            distance.alias("distance_km"),
        )
        .filter(F.col("distance_km") <= radius_km)
        .withColumn("meters", F.floor(F.col("distance_km") * 1000 + 0.5))
    )
    # Keep one extra candidate per query point, because each site is excluded from its own neighbor list.
    nearest_df = (
        first_rows(in_range_df, COORDINATE_COLUMNS, ["meters", "neighbor_id"], k + 1)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("meters", "neighbor_id", "distance_km"))
            ).alias("shortlist")
        )
    )
    neighbors = F.filter(
        "shortlist", lambda candidate: candidate["neighbor_id"] != F.col("location_id")
    )
    return (
        sites_df.join(nearest_df, COORDINATE_COLUMNS)
        .select(
            "location_id",
            F.posexplode(F.slice(neighbors, 1, k)).alias("index", "neighbor"),
        )
        .withColumn("neighbor_rank", F.col("index") + 1)
        .select(
            "location_id",
            "neighbor_rank",
            "neighbor.neighbor_id",
            "neighbor.distance_km",
        )
    )


def _find_candidate_neighbors(
    candidates_df: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Pair each query point with a superset of its ``k`` nearest sites within range.

    Uses a hierarchical 3D grid whose cell size halves at each level. The search radius is bounded by the diagonal
    of the smallest enclosing cell with at least ``k`` sites. Points that need a given radius are sparse at that
    scale, so each site is a candidate for only a constant number of query points per level.
    """
    max_level = max(math.floor(math.log2(radius_km / _TIE_TOLERANCE_KM)), 0)

    def cell_size_km(level: Column) -> Column:
        return radius_km / F.pow(F.lit(2), level)

    level, point = F.col("level"), F.col("point")
    grid_df = candidates_df.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    grid_df = grid_df.withColumn("cube", grid_cell(point, cell_size_km(level))).select(
        "*", "cube.*"
    )
    cell_keys = ["level", *AXES]
    eligible_cells_df = (
        grid_df.groupBy(*cell_keys).count().filter((F.col("count") >= k) | (level == 0))
    )

    queries_df = (
        grid_df.filter(F.col("spot_rank") == 1)
        .join(eligible_cells_df, cell_keys, "left_semi")
        .groupBy(*COORDINATE_COLUMNS, "point")
        .agg(F.max(level).alias("level"))
        .withColumn(
            "reach_km",
            F.least(math.sqrt(3) * cell_size_km(level), F.lit(radius_km))
            + _TIE_TOLERANCE_KM,
        )
        .withColumn("level", F.greatest(level - 1, F.lit(0)))
    )
    queries_df = materialize(queries_df, "neighbor-searches")
    query_levels = [
        query_level for (query_level,) in queries_df.select(level).distinct().collect()
    ]
    dense_pairs_df = None
    if radius_km >= _TIE_TOLERANCE_KM and max(max_level - 1, 0) in query_levels:
        dense_candidates_df = materialize(
            _find_dense_cell_candidates(candidates_df, k), "crowd-shortlists"
        )
        query_cells_df = queries_df.withColumn(
            "cell", grid_cell(point, F.lit(_CELL_KM))
        )
        dense_pairs_df, queries_df = query_cells_df.join(
            dense_candidates_df, "cell"
        ), query_cells_df.join(dense_candidates_df, "cell", "left_anti")

    for axis in AXES:
        min_index, max_index = (
            F.floor((point[axis] + sign * F.col("reach_km")) / cell_size_km(level))
            for sign in (-1, 1)
        )
        queries_df = queries_df.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    other_sites_df = grid_df.filter(level.isin(query_levels)).select(
        *cell_keys, *_alias_as_other()
    )
    grid_pairs_df = queries_df.join(other_sites_df.hint("merge"), cell_keys).filter(
        chord_km(point, F.col("other_point")) <= F.col("reach_km")
    )
    return union_by_name(
        df.select(*COORDINATE_COLUMNS, *_OTHER_ALIASES.values())
        for df in (grid_pairs_df, dense_pairs_df)
        if df is not None
    )


def _find_dense_cell_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the neighbor candidates for each ``cell`` of size ``_CELL_KM`` that contains at least ``k`` sites.

    Nearest-neighbor distances in these cells round to zero, so ranking depends only on id. All sites in the same or
    an adjacent cell are at zero distance, so ids above the ``k``-th smallest in any of those cells can be pruned.
    """
    sites_df = candidates_df.select(
        grid_cell(F.col("point"), F.lit(_CELL_KM)).alias("cell"),
        "location_id",
        *_alias_as_other(),
    )
    dense_cells_df = first_rows(sites_df, ["cell"], ["location_id"], k, "rank").filter(
        F.col("rank") == k
    )
    dense_cells_df = dense_cells_df.select(
        "cell", F.col("location_id").alias("last_id")
    )
    adjacent_df = _explode_nearby_cells(dense_cells_df.drop("last_id"), 1).join(
        dense_cells_df.withColumnRenamed("cell", "near"), "near"
    )
    id_bounds_df = adjacent_df.groupBy("cell").agg(F.min("last_id").alias("last_id"))
    return (
        _explode_nearby_cells(id_bounds_df, math.ceil(_TIE_TOLERANCE_KM / 2 / _CELL_KM))
        .join(sites_df.withColumnRenamed("cell", "near"), "near")
        .filter(F.col("location_id") <= F.col("last_id"))
        .select("cell", *_OTHER_ALIASES.values())
    )


def _explode_nearby_cells(cells_df: DataFrame, max_offset: int) -> DataFrame:
    """Explode each row into one row per ``near`` cell within ``max_offset`` cells of its own along each axis."""
    for axis in AXES:
        cells_df = cells_df.withColumn(
            axis,
            F.explode(
                F.sequence(
                    F.col("cell")[axis] - max_offset, F.col("cell")[axis] + max_offset
                )
            ),
        )
    return cells_df.withColumn("near", F.struct(*AXES)).drop(*AXES)


def _alias_as_other() -> list[Column]:
    return [F.col(name).alias(alias) for name, alias in _OTHER_ALIASES.items()]
