"""Daily state temperatures, adjusted for bias caused by changes in which locations report.

This is a two-way fixed effects model: each reading is a day level plus a location offset, and either set of
unknowns can be eliminated from the normal equations. A state with few locations is solved in a single task, with one
equation per location. Larger states use one equation per day, to which each location contributes additively. Batches
of locations compute partial sums in parallel, Spark aggregates them, and the size of the resulting system does not
depend on the number of locations. Both methods are exact and single-pass, however weakly the days are connected.
"""

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.measures import is_finite
from isohyet.operators.components import find_component_roots
from isohyet.operators.frames import join_null_safe
from isohyet.operators.silver import partition_by_location
from isohyet.schemas import REGION
from isohyet.sources.scratch import materialize

# A task needs about 400 MB of memory for 30 years of data from this many locations.
FEW_LOCATIONS = 512

# Partial sums are shuffled as square tiles of this many days per side, calendar-aligned so they match across batches.
# Diagonal tiles have three extra rows: each day's count, sum, and sum of values centered on their location's mean.
_TILE = 32
_PARTIAL_TILES_SCHEMA = (
    "state string, country string, tile_row int, tile_column int, tile array<double>"
)
_LEVELS_SCHEMA = "state string, country string, day int, locations bigint, raw_celsius double, adjusted_celsius double"


def adjusted_temperatures(
    silver: DataFrame,
    location_threshold: int = FEW_LOCATIONS,
    reading_count: int | None = None,
) -> DataFrame:
    """Return each state's raw daily mean and fitted day level. Offsets average 0 over each connected component's rows.

    If ``silver`` comes directly from ``to_silver``, pass ``reading_count`` to avoid a count and a shuffle.
    """
    series = (
        partition_by_location(
            silver.where(is_finite("temperature_2m_mean")), reading_count
        )
        .select(
            "location_id",
            *REGION,
            F.unix_date("weather_date").alias("day"),
            "temperature_2m_mean"
        )
        .groupBy("location_id", *REGION)
        .agg(F.collect_list(F.struct("day", "temperature_2m_mean")).alias("series"))
        .select(
            *REGION,
            F.col("series.day").alias("days"),
            F.col("series.temperature_2m_mean").alias("celsius")
        )
    )
    series = materialize(series, "temperature-series")
    large_states = (
        series.groupBy(*REGION).count().where(F.col("count") > location_threshold)
    )
    small_state_series = join_null_safe(series, large_states, REGION, "left_anti")
    levels = small_state_series.groupBy(*REGION).applyInPandas(
        solve_by_locations, _LEVELS_SCHEMA
    )
    if not large_states.isEmpty():
        levels = levels.union(
            _solve_by_days(join_null_safe(series, large_states, REGION, "left_semi"))
        )
    day = F.date_from_unix_date("day").alias("weather_date")
    return levels.select(day, *REGION, "locations", "raw_celsius", "adjusted_celsius")


def solve_by_locations(locations: pd.DataFrame) -> pd.DataFrame:
    """Solve one state's day levels from each location's ``days`` and ``celsius``, in O(locations * days) memory."""
    lengths = locations["days"].map(len).to_numpy()
    loc_idx = np.repeat(np.arange(len(locations)), lengths)
    days, day_idx = np.unique(
        np.concatenate(locations["days"].tolist()), return_inverse=True
    )
    celsius = np.concatenate(locations["celsius"].tolist())
    counts = np.bincount(day_idx)
    means = np.bincount(day_idx, celsius) / counts

    incidence = np.zeros((len(locations), len(days)))
    incidence[loc_idx, day_idx] = 1 / np.sqrt(counts)[day_idx]
    offsets = _solve_constrained(
        incidence @ incidence.T, lengths, np.bincount(loc_idx, celsius - means[day_idx])
    )
    result = {"day": days, "locations": counts, "raw_celsius": means}
    levels = means - np.bincount(day_idx, offsets[loc_idx]) / counts
    return pd.DataFrame(result).assign(
        adjusted_celsius=levels, **locations[list(REGION)].iloc[0]
    )


def _solve_by_days(series: DataFrame) -> DataFrame:
    partial_tiles = (
        series.hint("rebalance", *REGION)
        .sortWithinPartitions(*REGION)
        .mapInPandas(_compute_partial_tiles, _PARTIAL_TILES_SCHEMA)
    )
    equations = partial_tiles.groupBy(*REGION, "tile_row", "tile_column").agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("tile")))).alias("tile")
    )
    return equations.groupBy(*REGION).applyInPandas(_solve_day_levels, _LEVELS_SCHEMA)


def _tile_slice(index: int) -> slice:
    return slice(index * _TILE, (index + 1) * _TILE)


def _compute_partial_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, locations in batch.groupby(list(REGION), dropna=False):
            tiles = pd.DataFrame(
                _iter_tiles(locations), columns=["tile_row", "tile_column", "tile"]
            )
            yield tiles.assign(**locations[list(REGION)].iloc[0])


def _iter_tiles(locations: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray]]:
    lengths = locations["days"].map(len).to_numpy()
    loc_idx = np.repeat(np.arange(len(locations)), lengths)
    days = np.concatenate(locations["days"].tolist())
    celsius = np.concatenate(locations["celsius"].tolist())
    tile_numbers, tile_idx = np.unique(days // _TILE, return_inverse=True)
    day_idx = tile_idx * _TILE + days % _TILE
    matrix_size = len(tile_numbers) * _TILE

    incidence = np.zeros((len(locations), matrix_size))
    incidence[loc_idx, day_idx] = 1 / np.sqrt(lengths)[loc_idx]
    overlap = incidence.T @ incidence
    centered = celsius - (np.bincount(loc_idx, celsius) / lengths)[loc_idx]
    sums = np.stack(
        [
            np.bincount(day_idx, weights, matrix_size)
            for weights in (None, celsius, centered)
        ]
    )

    for row, column in combinations_with_replacement(range(len(tile_numbers)), 2):
        tile = overlap[_tile_slice(row), _tile_slice(column)]
        if row == column:
            tile = np.vstack([tile, sums[:, _tile_slice(row)]])
        if tile.any():
            yield tile_numbers[row], tile_numbers[column], tile.ravel()


def _solve_day_levels(tiles: pd.DataFrame) -> pd.DataFrame:
    days, overlap, (counts, totals, centered_sums) = _assemble_system(tiles)
    levels = _solve_constrained(overlap, counts, centered_sums, totals)
    result = {
        "day": days,
        "locations": counts.round().astype("int64"),
        "raw_celsius": totals / counts,
    }
    return pd.DataFrame(result).assign(
        adjusted_celsius=levels, **tiles[list(REGION)].iloc[0]
    )


def _solve_constrained(
    overlap: np.ndarray,
    counts: np.ndarray,
    centered_sums: np.ndarray,
    totals: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Solve for effects with ``counts`` observations each. Overwrites ``overlap`` in place.

    Effects in a connected component are only identified up to an additive constant. Constraining their
    count-weighted sum to equal the sum of the component's ``totals`` makes the system nonsingular.
    """
    component = find_component_roots(len(counts), *np.nonzero(np.triu(overlap > 0)))
    component_counts = np.bincount(component, counts)[component]
    component_totals = np.bincount(component, np.broadcast_to(totals, len(counts)))[
        component
    ]
    for index, row in enumerate(overlap):
        row[:] = (component == component[index]) * counts * (
            counts[index] / component_counts[index]
        ) - row
        row[index] += counts[index]
    return np.linalg.solve(
        overlap, centered_sums + counts * component_totals / component_counts
    )


def _assemble_system(tiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assemble tiles into the observed days, their symmetric overlap matrix and the three rows of daily sums."""
    tile_numbers = np.unique(tiles["tile_row"])
    matrix_size = len(tile_numbers) * _TILE
    overlap = np.zeros((matrix_size, matrix_size))
    sums = np.zeros((3, matrix_size))
    rows, columns = (
        np.searchsorted(tile_numbers, tiles[axis])
        for axis in ("tile_row", "tile_column")
    )
    for row, column, flat_tile in zip(rows, columns, tiles["tile"]):
        tile = flat_tile.reshape(-1, _TILE)
        overlap[_tile_slice(row), _tile_slice(column)] = tile[:_TILE]
        overlap[_tile_slice(column), _tile_slice(row)] = tile[:_TILE].T
        if row == column:
            sums[:, _tile_slice(row)] = tile[_TILE:]
    days = (tile_numbers[:, None] * _TILE + np.arange(_TILE)).ravel()
    observed = sums[0] > 0
    return days[observed], overlap[np.ix_(observed, observed)], sums[:, observed]


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
