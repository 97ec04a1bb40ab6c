"""Queries that build, validate and report on the bronze, silver and gold tables."""

import logging
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.json_text import is_blank
from isohyet.operators import gold, quality
from isohyet.operators.frames import create_local_df
from isohyet.operators.silver import to_silver
from isohyet.plans import layers, releases, schedule
from isohyet.plans.ingest import Ingest
from isohyet.plans.refresh import Refresh, RefreshReport, RefreshStep
from isohyet.queries.workspace import Workspace
from isohyet.sources import landing
from isohyet.sources.datasets import Dataset
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import materialize
from isohyet.sources.service import RecordedResponses
from isohyet.sources.tables import BRONZE, BY_CITY, DAILY_STATE, SILVER

log = logging.getLogger(__name__)


def bronze_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed bronze table from the landing files, quarantining lines that fail to parse or cast."""
    workspace = Workspace.with_landed(
        Dataset(spark, data_dir).landing_lines(), in_order=False
    )
    return layers.publish_bronze(workspace.lakehouse, workspace.landing_folder)


def silver_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver table: the latest reading per location and date, with its precipitation class."""
    return _build_silver_lakehouse(spark, data_dir).read(SILVER)


def gold_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-city aggregates over the full history."""
    return layers.publish_by_city(_build_silver_lakehouse(spark, data_dir))


def gold_weather_daily_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily aggregates per state."""
    return layers.publish_daily_state(_build_silver_lakehouse(spark, data_dir))


def report_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the by-city table and return it sorted from warmest to coldest city."""
    lakehouse = Workspace(spark).lakehouse
    lakehouse.replace(
        BY_CITY, gold.summarize_by_city(to_silver(Dataset(spark, data_dir).readings()))
    )
    return gold.warmest_cities_first(lakehouse.read(BY_CITY))


def report_daily_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily state table and return it sorted by date descending, then by state."""
    lakehouse = Workspace(spark).lakehouse
    lakehouse.replace(
        DAILY_STATE, gold.daily_state(to_silver(Dataset(spark, data_dir).readings()))
    )
    return gold.newest_days_first(lakehouse.read(DAILY_STATE))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from historical readings, run the ten data quality checks and log the result."""
    lakehouse = _build_silver_lakehouse(spark, data_dir)
    layers.publish_gold(lakehouse)
    tables = {
        table.name: lakehouse.read(table) for table in (SILVER, BY_CITY, DAILY_STATE)
    }
    tables[BRONZE.name] = Dataset(spark, data_dir).readings()
    report = materialize(
        quality.build_check_report(tables, layers.LAYER_RULES), "check-report"
    )
    try:
        log.info("All %d checks passed", len(layers.require_checks_passed(report)))
    except layers.ChecksFailedError as error:
        log.warning("The tables are published but did not pass. %s", error)
    return report


def rebuild_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four tables from the landing files twice, to exercise idempotency. Return the daily state table."""
    workspace = Workspace.with_landed(
        Dataset(spark, data_dir).landing_lines(), in_order=False
    )
    for _ in range(2):
        layers.rebuild(workspace.lakehouse, workspace.landing_folder)
    return workspace.lakehouse.read(DAILY_STATE)


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, archive, rebuild and validate. Return the by-city table with the number of failed checks."""
    lakehouse, report = _run_refresh(spark, data_dir)
    return lakehouse.read(BY_CITY).withColumn(
        "failed_checks", F.lit(len(report.failed_checks)).cast("bigint")
    )


def refresh_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and list each run with its first bad response and the exit status for the scheduler."""
    _, report = _run_refresh(spark, data_dir)
    status = (report.verdict.name.lower(), report.verdict.value)
    no_error = (None, None, None)
    return create_local_df(
        spark,
        [
            (
                run.run_id,
                run.bad_responses,
                *(run.first_bad or no_error),
                run.record_count,
                *status,
            )
            for run in report.runs
        ],
        "run_id bigint, bad_responses bigint, stop_response_id bigint, stop_location_id string, stop_reason string, "
        "record_count bigint, verdict string, exit_status int",
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt the refresh after its first batch and after bronze, rerun it, and summarize outputs."""
    data = Dataset(spark, data_dir)
    workspace = _prepare_workspace(data)
    for stop_after, batches_per_write in (
        (RefreshStep.LANDING, 1),
        (RefreshStep.BRONZE, None),
    ):
        with closing(
            _create_refresh(data, workspace).steps(data.runs(), batches_per_write)
        ) as steps:
            for step in steps:
                if step == stop_after:
                    break
    _create_refresh(data, workspace).run(data.runs())

    folders = {"landing": workspace.landing_folder, "archive": workspace.archive.folder}
    lines = {
        name: landing.read_lines(spark, folder).filter(~is_blank("line_text"))
        for name, folder in folders.items()
    }
    return layers.summarize_table_extents(
        lines | layers.read_layer_tables(workspace.lakehouse)
    )


def daily_refresh_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded runs in order on top of the historical readings and return a log of what each added."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    schedule.import_history(workspace.lakehouse, data.readings())
    schedule.run_schedule(
        _create_ingest(data, workspace), workspace.lakehouse, data.runs()
    )
    return workspace.lakehouse.read(schedule.RUN_LOG)


def restore_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver in an empty workspace using only the archive."""
    original = Workspace.with_landed(Dataset(spark, data_dir).landing_lines())
    restored = Workspace(spark)
    original.archive.store(spark, original.landing_folder)
    original.archive.restore(spark, restored.landing_folder)
    bronze = layers.publish_bronze(restored.lakehouse, restored.landing_folder)
    return layers.publish_silver(restored.lakehouse, bronze)


def publish_lakehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the four tables, commit them to the session catalog, and summarize the published tables."""
    lakehouse = Workspace(spark).lakehouse
    releases.commit_release(lakehouse, Dataset(spark, data_dir).readings())
    return layers.summarize_table_extents(layers.read_layer_tables(lakehouse))


def _build_silver_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Workspace(spark).lakehouse
    layers.publish_silver(lakehouse, Dataset(spark, data_dir).readings())
    return lakehouse


def _create_ingest(data: Dataset, workspace: Workspace) -> Ingest:
    return Ingest(
        RecordedResponses(data.responses()),
        data.locations(),
        workspace.landing_folder,
        compress=True,
    )


def _create_refresh(data: Dataset, workspace: Workspace) -> Refresh:
    return Refresh(
        _create_ingest(data, workspace), workspace.lakehouse, workspace.archive
    )


def _prepare_workspace(data: Dataset) -> Workspace:
    data.size_tasks_for("landing_lines", "api_responses")
    return Workspace.with_landed(data.landing_lines(), compress=True)


def _run_refresh(spark: SparkSession, data_dir: str) -> tuple[Lakehouse, RefreshReport]:
    data = Dataset(spark, data_dir)
    refresh = _create_refresh(data, _prepare_workspace(data))
    return refresh.lakehouse, refresh.run(data.runs())
