"""Spatial clustering of sites that are close enough to be considered duplicates."""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import (
    AXES,
    chord_km,
    arc_to_chord_km,
    grid_cell,
    norm,
    has_valid_coordinates,
    xyz_struct,
    to_cartesian,
)
from isohyet.operators.components import connected_components
from isohyet.operators.frames import union_by_name
from isohyet.sources.scratch import materialize

# Subdivisions per axis at each refinement level. A power of two keeps the grids nested exactly.
_SPLIT_FACTOR = 8
_CELL_PAIR = ["cell", "other_cell"]


def cluster_colocated_sites(locations_df: DataFrame, link_km: float = 5.0) -> DataFrame:
    """Group locations by single-linkage clustering, linking sites that are at most ``link_km`` apart.

    Sites are bucketed into grid cells whose diagonal is the link distance, so sites in the same cell share a
    cluster without pairwise comparison. Only pairs of nearby cells then need to be checked for a link.
    """
    max_chord_km = arc_to_chord_km(link_km)
    side_km = max_chord_km / math.sqrt(3) * (1 - 1e-9)
    point = to_cartesian(F.col("latitude"), F.col("longitude"))
    gridded_df = locations_df.select(
        "location_id", F.when(has_valid_coordinates(), point).alias("point")
    )
    gridded_df = gridded_df.withColumn(
        "cell", F.when(F.isnotnull("point"), grid_cell(F.col("point"), side_km))
    )
    sites_df = gridded_df.filter(F.isnotnull("point"))

    cell_nodes_df = sites_df.groupBy("cell").agg(F.min("location_id").alias("node"))
    edges_df = (
        _find_linked_cells(sites_df, side_km, max_chord_km)
        .join(cell_nodes_df, "cell")
        .join(cell_nodes_df.toDF("other_cell", "other_node"), "other_cell")
        .select("node", "other_node")
    )
    cell_groups_df = cell_nodes_df.join(connected_components(edges_df), "node", "left")
    members_df = gridded_df.join(cell_groups_df, "cell", "left").select(
        "location_id", F.coalesce("root", "node", "location_id").alias("group_id")
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return members_df.join(group_sizes_df, "group_id").select(
        "location_id", "group_id", "group_size"
    )


def _find_linked_cells(
    sites_df: DataFrame, side_km: float, max_chord_km: float
) -> DataFrame:
    """Find cell pairs where a site in one cell is within ``max_chord_km`` of a site in the other.

    Bounding box pairs are subdivided until they are either pruned as too far apart or linked by their
    representative sites. Single-point boxes always resolve, which guarantees termination. One link is enough
    to resolve a cell pair, so dense cells rarely need subdividing.
    """
    min_distance = norm(
        lambda axis: F.greatest(
            _axis_gap("box", "other", axis), _axis_gap("other", "box", axis), F.lit(0.0)
        )
    )
    link_columns = [
        F.col("box.cube").alias("cube"),
        F.col("other.cube").alias("other_cube"),
        (chord_km(F.col("box.example"), F.col("other.example")) <= max_chord_km).alias(
            "linked"
        ),
    ]
    pairs_df = _find_nearby_cell_pairs(
        _compute_bounding_boxes(sites_df, side_km, side_km)
    )
    linked_dfs = []
    for depth in count(1):
        checked_df = materialize(
            pairs_df.filter(min_distance <= max_chord_km).select(
                *_CELL_PAIR, *link_columns
            ),
            "box-pairs",
        )
        linked_dfs.append(checked_df.filter("linked").select(*_CELL_PAIR).distinct())
        unresolved_df = checked_df.join(linked_dfs[-1], _CELL_PAIR, "left_anti")
        if unresolved_df.isEmpty():
            return union_by_name(linked_dfs)
        child_boxes_df = _compute_bounding_boxes(
            sites_df,
            side_km / _SPLIT_FACTOR ** (depth - 1),
            side_km / _SPLIT_FACTOR**depth,
        )
        pairs_df = unresolved_df.join(child_boxes_df, "cube").join(
            child_boxes_df.toDF("other_cube", "other"), "other_cube"
        )


def _axis_gap(box: str, other: str, axis: str) -> Column:
    return F.col(f"{box}.low.{axis}") - F.col(f"{other}.high.{axis}")


def _compute_bounding_boxes(
    sites_df: DataFrame, parent_side_km: float, side_km: float
) -> DataFrame:
    """Compute each non-empty cube's bounding ``box`` and representative site, keyed by its parent ``cube``."""
    point = F.col("point")
    return (
        sites_df.groupBy(
            grid_cell(point, parent_side_km).alias("outer"),
            grid_cell(point, side_km).alias("cube"),
        )
        .agg(
            xyz_struct(lambda axis: F.min(point[axis])).alias("low"),
            xyz_struct(lambda axis: F.max(point[axis])).alias("high"),
            F.min(point).alias("example"),
        )
        .select(
            F.col("outer").alias("cube"),
            F.struct("cube", "low", "high", "example").alias("box"),
        )
    )


def _find_nearby_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Return the unique cell pairs at most two cells apart on each axis, the furthest a link can span."""
    offsets = [
        offset
        for offset in product(range(-2, 3), repeat=len(AXES))
        if offset > (0, 0, 0)
    ]
    offsets_array = F.expr(
        "array(" + ", ".join(f"array{offset}" for offset in offsets) + ")"
    )
    neighbor_cell = xyz_struct(
        lambda axis: F.col("cell")[axis] + F.col("step")[AXES.index(axis)]
    )
    return (
        cells_df.toDF("cell", "box")
        .withColumn("step", F.explode(offsets_array))
        .withColumn("other_cell", neighbor_cell)
        .join(cells_df.toDF("other_cell", "other"), "other_cell")
    )
