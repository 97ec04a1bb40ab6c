"""Audits and plausibility checks for the historical readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isohyet.climate import plausibility, regions, series
from isohyet.operators import audits, gold, sketches
from isohyet.operators.payloads import validate_responses
from isohyet.operators.quality import (
    AcceptedValues,
    AcceptedValuesFrom,
    NotNull,
    Rule,
    Unique,
    find_violations,
)
from isohyet.operators.silver import to_silver
from isohyet.plans import layers
from isohyet.queries.workspace import Workspace
from isohyet.sources.datasets import Dataset
from isohyet.sources.tables import BY_CITY, Table

INPUT_RULES = (
    *(
        NotNull("weather_readings", column)
        for column in ("weather_date", "location_id", "batch_id", "state")
    ),
    Unique("weather_locations", "city"),
    Unique(BY_CITY.name, "location_id"),
    AcceptedValues("api_responses", "http_status", (200,)),
    AcceptedValuesFrom(
        "weather_readings", "location_id", "weather_locations", "location_id"
    ),
)

DAILY_COVERAGE = Table("gold", "daily_coverage", sketches.COVERAGE_SUMMARY)


def quality_rule_violations(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = INPUT_RULES
) -> DataFrame:
    """Return the values that violate the given quality rules in the input tables and the by-city summary."""
    data = Dataset(spark, data_dir)
    tables = {
        name: data.table(name)
        for name in ("weather_readings", "weather_locations", "api_responses")
    }
    return find_violations(
        {**tables, BY_CITY.name: gold.summarize_by_city(to_silver(data.readings()))},
        rules,
    )


def run_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's date window and batch ID, and the requested days missing from bronze."""
    data = Dataset(spark, data_dir)
    return audits.audit_runs(data.runs(), data.readings())


def response_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unrequested days in each run's well-formed responses."""
    data = Dataset(spark, data_dir)
    return audits.audit_responses(validate_responses(data.responses()), data.runs())


def legacy_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check by month and measure whether the legacy feed matches silver closely enough to backfill its gaps."""
    data = Dataset(spark, data_dir)
    return audits.compare_feeds(to_silver(data.readings()), data.legacy_readings())


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows each batch loaded and how many are still current in silver."""
    data = Dataset(spark, data_dir)
    return audits.audit_batch_lineage(data.readings(), data.runs())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and reconcile their daily row counts against bronze."""
    bronze = Dataset(spark, data_dir).readings()
    lakehouse = Workspace(spark).lakehouse
    silver = layers.publish_silver(lakehouse, bronze)
    return audits.reconcile_layers(
        bronze, silver, layers.publish_daily_state(lakehouse)
    )


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location as current, stale, never fetched or no longer listed."""
    data = Dataset(spark, data_dir)
    return audits.check_freshness(data.readings(), data.locations())


def location_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each location's name, state or coordinates, to explain cities with multiple rows in gold."""
    return series.build_location_history(to_silver(Dataset(spark, data_dir).readings()))


def missing_precipitation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much missing precipitation totals inflate each state's count of heavy-rain days."""
    return regions.missing_precipitation(to_silver(Dataset(spark, data_dir).readings()))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with inconsistent values or implausible jumps."""
    return plausibility.find_rule_violations(
        to_silver(Dataset(spark, data_dir).readings())
    )


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures and wind speeds that stayed constant for five or more consecutive days."""
    return plausibility.find_stuck_values(
        to_silver(Dataset(spark, data_dir).readings())
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six measures: missing values, range, spread and exact percentiles."""
    return plausibility.profile_measures(to_silver(Dataset(spark, data_dir).readings()))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations and location-days fetched per month and overall, from stored daily sketches."""
    daily_sketches = sketches.daily_coverage(Dataset(spark, data_dir).readings())
    return sketches.coverage_by_month(
        Workspace(spark).lakehouse.replace(DAILY_COVERAGE, daily_sketches)
    )


def approx_most_refetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently refetched locations (heavy hitters) in each month of bronze."""
    return sketches.find_most_refetched(Dataset(spark, data_dir).readings())
