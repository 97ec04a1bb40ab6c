"""Plan requests to the weather service."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import (
    DEFAULT_DAYS_BACK,
    DEFAULT_WINDOW_DAYS,
    days_inclusive,
    window_end,
    window_start,
)
from isohyet.functions.geo import has_valid_coordinates
from isohyet.functions.urls import plain_decimal, build_url
from isohyet.operators.frames import create_single_row_df
from isohyet.operators.locations import validate_locations
from isohyet.operators.silver import has_day_key, latest_day
from isohyet.schemas import DAY_KEY, MEASURES


@dataclass(frozen=True)
class ServiceConfig:
    """Weather service settings: the endpoint, the variables to request and the time zone for day boundaries."""

    endpoint: str = "https://archive.weather.example/v1/archive"
    variables: Sequence[str] = MEASURES
    time_zone: str = "America/Sao_Paulo"

    def request_url(self) -> Column:
        """Build the request URL from a row's coordinates, ``start_date`` and ``end_date``."""
        return build_url(
            self.endpoint,
            {
                "latitude": plain_decimal(F.col("latitude")),
                "longitude": plain_decimal(F.col("longitude")),
                "start_date": F.col("start_date").cast("string"),
                "end_date": F.col("end_date").cast("string"),
                "daily": F.lit(",".join(self.variables)),
                "timezone": F.lit(self.time_zone),
            },
        )


def create_single_run(
    spark: SparkSession,
    run_date: date | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Create a run calendar with one run starting at ``run_date`` (a date or UTC datetime, defaulting to now).

    The run ID and batch are derived from the start time, so passing the same ``run_date`` resumes the same run.
    """
    start = run_date or datetime.now(UTC)
    if isinstance(start, datetime) and start.tzinfo:
        start = start.astimezone(UTC).replace(tzinfo=None)
    started_at = F.lit(start.isoformat()).cast("timestamp_ntz")
    return create_single_row_df(
        spark,
        run_id=int(f"{start:%Y%m%d%H%M%S}"),
        started_at=started_at,
        days_back=days_back,
    )


def plan_requests(
    runs: DataFrame, locations: DataFrame, service: ServiceConfig = ServiceConfig()
) -> DataFrame:
    """Return one request per run and location with valid coordinates, covering the run's lookback window.

    The calendar has only a few runs per day, so its windows are attached to the locations as a scalar subquery.
    """
    started_at = F.col("started_at")
    window = F.struct(
        "run_id",
        window_start(started_at, F.col("days_back")).alias("start_date"),
        window_end(started_at).alias("end_date"),
    )
    windows = runs.agg(F.collect_list(window)).scalar()
    return (
        validate_locations(locations)
        .filter(has_valid_coordinates())
        .withColumn("windows", windows)
        .select("*", F.inline("windows"))
        .select(
            "run_id",
            "location_id",
            "start_date",
            "end_date",
            service.request_url().alias("request_url"),
        )
    )


def plan_gap_requests(
    runs: DataFrame,
    readings: DataFrame,
    locations: DataFrame,
    service: ServiceConfig = ServiceConfig(),
) -> DataFrame:
    """Return one request per ``plan_backfill`` window with valid coordinates, assigned to the latest run."""
    return (
        plan_backfill(readings, locations)
        .join(
            validate_locations(locations).filter(has_valid_coordinates()), "location_id"
        )
        .withColumn("run_id", runs.agg(F.max_by("run_id", "started_at")).scalar())
        .filter(F.isnotnull("run_id"))
        .select(
            "run_id",
            "location_id",
            "start_date",
            "end_date",
            service.request_url().alias("request_url"),
        )
    )


def plan_backfill(
    readings: DataFrame, locations: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Return request windows that cover exactly the missing days of each location in ``locations``.

    Each series is expected to span from its own first day to the latest day across all locations. A location
    with no readings gets a single window.
    """
    location_ids = locations.select("location_id")
    day = F.col("weather_date")
    after_horizon = F.date_add("horizon", 1)
    next_day = F.lead(day).over(Window.partitionBy("location_id").orderBy(day))
    # Add a sentinel row with a null date for each location, which sorts first. If no row follows the sentinel,
    # the location has never been fetched.
    days = (
        readings.filter(has_day_key())
        .select(*DAY_KEY)
        .distinct()
        .unionByName(location_ids, allowMissingColumns=True)
    )
    gaps = (
        days.withColumn("next_day", next_day)
        .filter(F.isnull("next_day") | (F.datediff("next_day", day) > 1))
        .withColumn("horizon", latest_day(readings))
        .select(
            "location_id",
            F.coalesce(
                F.date_add(day, 1), F.date_sub(after_horizon, window_days)
            ).alias("gap_start"),
            F.date_sub(F.coalesce("next_day", after_horizon), 1).alias("gap_end"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .join(location_ids, "location_id", "left_semi")
    )
    offsets = F.sequence(
        F.lit(0), F.datediff("gap_end", "gap_start"), F.lit(window_days)
    )
    return (
        gaps.withColumn("offset", F.explode(offsets))
        .withColumn("start_date", F.date_add("gap_start", "offset"))
        .withColumn(
            "end_date", F.least(F.date_add("start_date", window_days - 1), "gap_end")
        )
        .select(
            "location_id",
            "start_date",
            "end_date",
            days_inclusive("start_date", "end_date").alias("missing_days"),
        )
    )
