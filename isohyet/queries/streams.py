"""Streaming jobs over a folder of input tables. Each query returns its job's output table.

Readings and responses are streamed in place, and a job stops once it has processed all available data. When rerun
with the same ``workspace``, it resumes from its checkpoint and processes only new files.
Landing files arrive in three batches, and the job is restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession

from isohyet.plans import incremental
from isohyet.queries.workspace import Workspace
from isohyet.sources.datasets import Dataset
from isohyet.sources.tables import BRONZE, BY_CITY, SILVER
from isohyet.streaming import alerts, layers, monitors, readings


def incremental_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze incrementally from the landing folder, processing each file exactly once."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    for lines in workspace.land_in_deliveries(data.landing_lines()):
        layers.stream_lines_to_bronze(lines, workspace.lakehouse, workspace.runner)
    return workspace.lakehouse.read_stored(BRONZE).drop("piece")


def stream_gold_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the by-city summary from historical readings and update it as files land."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    incremental.initialize_from_history(
        workspace.lakehouse, data.readings(), marts=[BY_CITY]
    )
    for lines in workspace.land_in_deliveries(data.landing_lines(), compress=True):
        layers.stream_lines_to_gold(
            lines, workspace.lakehouse, workspace.runner, marts=[BY_CITY]
        )
    return workspace.lakehouse.read(BY_CITY)


def stream_responses_to_silver(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream API responses directly into silver."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    responses = data.stream("api_responses")
    layers.responses_to_silver(
        responses, data.runs(), data.locations(), workspace.lakehouse, workspace.runner
    )
    return workspace.lakehouse.read(layers.RESPONSE_SILVER).select(*SILVER.columns)


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate readings from a source with at-least-once delivery."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    readings.drop_redelivered(
        data.stream("weather_readings"), workspace.lakehouse, workspace.runner
    )
    return workspace.lakehouse.read(readings.DEDUPLICATED_READINGS)


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track the latest weather conditions for each location."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    readings.latest_conditions(
        data.stream("weather_readings"), workspace.lakehouse, workspace.runner
    )
    return workspace.lakehouse.read(readings.LATEST_CONDITIONS)


def stream_heavy_rain_alerts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return one alert, active or retracted, per location and day of heavy rain."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    alerts.heavy_rain_alerts(
        data.stream("weather_readings"), workspace.lakehouse, workspace.runner
    )
    return alerts.current_alerts(workspace.lakehouse)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count null keys and incomplete rows per ingestion date."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    monitors.monitor_quality(
        data.stream("weather_readings"), workspace.lakehouse, workspace.runner
    )
    return workspace.lakehouse.read(monitors.INGEST_QUALITY)


def stream_fetch_error_rate(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the weather API's error rate over 30-minute sliding windows."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    monitors.monitor_error_rate(
        data.stream("api_responses"), workspace.lakehouse, workspace.runner
    )
    return workspace.lakehouse.read(monitors.ERROR_RATE)


def stream_fetch_outages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Group failed requests into outages per country."""
    data = Dataset(spark, data_dir)
    workspace = workspace or Workspace(spark)
    monitors.monitor_outages(
        data.stream("api_responses"),
        data.locations(),
        workspace.lakehouse,
        workspace.runner,
    )
    return workspace.lakehouse.read(monitors.OUTAGES)
