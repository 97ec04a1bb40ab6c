"""Queries over versioned readings: upserts, change history, rollback and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators import audits, history
from isohyet.operators.bronze import to_bronze
from isohyet.operators.gold import daily_state
from isohyet.operators.locations import restate_location_attributes
from isohyet.operators.silver import merge_versions, to_silver
from isohyet.plans import incremental, layers, maintenance
from isohyet.plans.concurrency import run_concurrently
from isohyet.queries.workspace import Workspace
from isohyet.sources.datasets import Dataset
from isohyet.sources.scratch import materialize
from isohyet.sources.tables import DAILY_STATE


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fetched versions per location and date, newest first."""
    return history.ranked_versions(Dataset(spark, data_dir).readings())


def reading_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that changed each daily reading's values, with their validity intervals."""
    return history.change_history(Dataset(spark, data_dir).readings())


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of silver, flagging rows revised after ``as_of``."""
    return history.series_as_of(Dataset(spark, data_dir).readings(), as_of)


def revision_size_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revision size by the reading's age at fetch time, to help size the lookback window."""
    return history.compute_revision_sizes(Dataset(spark, data_dir).readings())


def attach_current_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate silver with each location's current name, state and coordinates."""
    data = Dataset(spark, data_dir)
    return restate_location_attributes(to_silver(data.readings()), data.locations())


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed rows into the silver table and report the merge action for each row."""
    data = Dataset(spark, data_dir)
    lakehouse = Workspace(spark).lakehouse
    _, updates = run_concurrently(
        spark,
        lambda: layers.publish_silver(lakehouse, data.readings()),
        lambda: _landed_readings(data),
    )
    return incremental.merge_into_silver(lakehouse, updates)


def gold_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily state table with the landed rows, overwriting only the affected monthly partitions."""
    data = Dataset(spark, data_dir)
    lakehouse = Workspace(spark).lakehouse
    baseline = daily_state(to_silver(data.readings()))
    _, updates = run_concurrently(
        spark,
        lambda: lakehouse.replace(DAILY_STATE, baseline),
        lambda: _landed_readings(data),
    )
    affected = incremental.TouchedDays.of(updates)
    incremental.refresh_daily_state(
        lakehouse, merge_versions(data.readings(), updates), affected
    )
    return lakehouse.read(DAILY_STATE).withColumn("refreshed", affected.days)


def gold_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the published daily state metrics that will change once the landed rows are loaded."""
    data = Dataset(spark, data_dir)
    return incremental.preview_restatements(data.readings(), _landed_readings(data))


def batch_rollback(
    spark: SparkSession, data_dir: str, run_kind: str = "manual"
) -> DataFrame:
    """Roll back all batches of the given ``run_kind`` and list the silver rows that are reverted or deleted."""
    data = Dataset(spark, data_dir)
    lakehouse = Workspace(spark).lakehouse
    layers.publish_silver(lakehouse, data.readings())
    rollback_batches = audits.run_windows(
        data.runs().filter(F.col("run_kind") == run_kind)
    )
    return maintenance.roll_back(
        lakehouse, data.readings(), rollback_batches, rollback_id=f"{run_kind}-runs"
    )


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze without duplicates or expired superseded versions, and report row counts by month."""
    return maintenance.apply_retention(
        Workspace(spark).lakehouse, Dataset(spark, data_dir).readings()
    )


def _landed_readings(data: Dataset) -> DataFrame:
    return materialize(to_bronze(data.raw_lines()), "landed-readings")
