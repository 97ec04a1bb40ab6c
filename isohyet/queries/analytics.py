"""Climate analytics and models built on the daily series."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.climate import neighbor_checks, rain_maps, regions, series
from isohyet.climate.neighbors import find_nearest_neighbors
from isohyet.climate.site_groups import cluster_colocated_sites
from isohyet.models import curves, day_levels, forecasts, zones
from isohyet.operators import sketches
from isohyet.operators.silver import to_silver
from isohyet.sources.datasets import Dataset

log = logging.getLogger(__name__)

HOLDOUT_START = date(2025, 7, 1)


def monthly_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the by-city metrics per month, flagging months with no missing days."""
    return series.monthly_summary(_build_silver(spark, data_dir))


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day temperature and wind, and 30-day and year-to-date precipitation, for each day."""
    return series.rolling_metrics(_build_silver(spark, data_dir))


def precipitation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of consecutive dry or rainy days for each location."""
    return series.find_precipitation_spells(_build_silver(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days that were unusually hot for their location."""
    return series.heat_waves(_build_silver(spark, data_dir))


def weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days that broke their location's record for heat, cold, precipitation or wind."""
    return series.find_record_breaking_days(_build_silver(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's mean temperature with its location's normal for that month."""
    return series.anomalies(_build_silver(spark, data_dir))


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual hot days, frost days, degree days and wettest periods per location."""
    return series.annual_indices(_build_silver(spark, data_dir))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily temperature series per location, with short gaps interpolated and flagged."""
    return series.interpolate_temperature_gaps(_build_silver(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly metrics by state, by country and overall."""
    return regions.monthly_rollup(_build_silver(spark, data_dir))


def wettest_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wettest location-days per state and year."""
    return regions.wettest_days(_build_silver(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like-for-like year-over-year change per state and month."""
    return regions.year_over_year(_build_silver(spark, data_dir))


def rain_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition probabilities between precipitation classes per state."""
    return regions.class_transitions(_build_silver(spark, data_dir))


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of heat, precipitation and wind per state, for warning thresholds."""
    return sketches.state_quantiles(_build_silver(spark, data_dir))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbors within 100 km."""
    return find_nearest_neighbors(Dataset(spark, data_dir).locations())


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations that are close enough to be double-counted in state totals."""
    return cluster_colocated_sites(Dataset(spark, data_dir).locations())


def gridded_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each day's precipitation readings onto a regular half-degree grid."""
    return rain_maps.interpolate_precipitation_grid(_build_silver(spark, data_dir))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy-rain readings into storms by proximity in space and time."""
    return rain_maps.detect_storms(_build_silver(spark, data_dir))


def neighbor_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a location's temperature is an outlier relative to its neighbors."""
    return neighbor_checks.find_spatial_outliers(
        _build_silver(spark, data_dir), nearest_locations(spark, data_dir)
    )


def temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and size of level shifts in each location's temperatures relative to its neighbors."""
    return neighbor_checks.detect_level_shifts(
        _build_silver(spark, data_dir), nearest_locations(spark, data_dir)
    )


def homogenize_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove persistent artificial level shifts from each location's temperature series."""
    return neighbor_checks.homogenize_temperatures(
        _build_silver(spark, data_dir), temperature_shifts(spark, data_dir)
    )


def adjusted_state_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's daily temperature, adjusted for which locations reported that day."""
    readings = Dataset(spark, data_dir).readings()
    return day_levels.adjusted_temperatures(
        to_silver(readings), reading_count=readings.count()
    )


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve for each location."""
    return curves.fit_seasonal_curves(_build_silver(spark, data_dir))


def heavy_rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2-year and 10-year return levels of daily precipitation for each location."""
    return curves.estimate_return_levels(_build_silver(spark, data_dir))


def forecast_next_day_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast next-day temperature for dates on or after ``cutoff``, training on earlier dates."""
    return _report_predictions(
        forecasts.next_day_temperature(_build_silver(spark, data_dir), cutoff)
    )


def predict_rain_tomorrow(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict rain probabilities for dates on or after ``cutoff``, training on earlier dates."""
    return _report_predictions(
        forecasts.rain_tomorrow(_build_silver(spark, data_dir), cutoff)
    )


def impute_mean_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Estimate the mean temperature for rows where it is missing, and for dates on or after ``cutoff``."""
    return _report_predictions(
        forecasts.missing_mean_temperature(_build_silver(spark, data_dir), cutoff)
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations into four climate zones."""
    return zones.cluster_climate_zones(_build_silver(spark, data_dir))


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(Dataset(spark, data_dir).readings())


def _report_predictions(backtest: forecasts.Backtest) -> DataFrame:
    log.info("Held-out scores: %s", backtest.scores.first().asDict())
    return backtest.predictions
