"""Completeness, lineage, reconciliation and freshness audits for ingestion runs.

Each audit pre-aggregates by day and location, so skewed batches or locations are reduced before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import (
    DEFAULT_WINDOW_DAYS,
    batch_id_of,
    format_batch_name,
    days_inclusive,
    format_file_name,
    month_start,
    parse_date,
    window_end,
    window_start,
)
from isohyet.functions.measures import finite_or_null
from isohyet.operators.frames import join_null_safe, union_by_name
from isohyet.operators.ordering import count_by_range
from isohyet.operators.payloads import is_usable
from isohyet.operators.silver import (
    has_day_key,
    latest_day,
    newest_versions,
    version_stamp,
)
from isohyet.schemas import DAY_KEY, FETCH_ORDER, MEASURES, VERSION


def run_windows(runs: DataFrame) -> DataFrame:
    """Return each run's batch ID, file name and lookback window."""
    started_at = F.col("started_at")
    batch_id = batch_id_of(started_at)
    start = window_start(started_at, F.col("days_back"))
    end = window_end(started_at)
    return runs.select(
        "run_id",
        batch_id.alias("batch_id"),
        format_file_name(format_batch_name(batch_id)).alias("file_name"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.greatest(days_inclusive(start, end), F.lit(0)).alias("window_days"),
    )


def audit_runs(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Report each run's window, load counts and number of requested location-days missing from bronze."""
    windows = run_windows(runs)
    requested_day = F.when(
        F.col("weather_date").between(F.col("start_date"), F.col("end_date")),
        F.col("weather_date"),
    )
    load_counts = (
        readings.join(windows, "batch_id")
        .groupBy("run_id", "location_id")
        .agg(F.count("*").alias("rows"), F.count_distinct(requested_day).alias("days"))
        .groupBy("run_id")
        .agg(
            F.sum("rows").alias("loaded_rows"),
            F.count("location_id").alias("locations"),
            F.sum(F.when(F.isnotnull("location_id"), F.col("days"))).alias(
                "loaded_days"
            ),
        )
    )
    return (
        windows.join(load_counts, "run_id", "left")
        .fillna(0, ["loaded_rows", "locations", "loaded_days"])
        .withColumn(
            "missing_days",
            F.col("locations") * F.col("window_days") - F.col("loaded_days"),
        )
        .drop("loaded_days")
    )


def audit_responses(validated_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Report, per run, whether the usable responses cover the requested dates.

    A well-formed response can still be incomplete, which does not fail the run. ``stray_days`` counts entries
    whose date is unparseable, outside the window or a duplicate.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    covered_days = F.col("answered")
    dates_in_window = F.filter(
        F.transform("days", parse_date), lambda day: day.between(start, end)
    )
    return (
        validated_responses.filter(is_usable())
        .join(run_windows(runs), "run_id")
        .withColumn(
            "answered",
            F.coalesce(F.array_size(F.array_distinct(dates_in_window)), F.lit(0)),
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(covered_days < F.col("window_days")).alias("short_responses"),
            F.sum("window_days").alias("requested_days"),
            F.sum(F.col("window_days") - covered_days).alias("missing_days"),
            F.sum(F.col("day_count") - covered_days).alias("stray_days"),
        )
    )


def compare_feeds(silver: DataFrame, other_feed: DataFrame) -> DataFrame:
    """Compare another feed's latest values with silver, reporting differences and fillable gaps by month and measure."""
    measures = [measure for measure in MEASURES if measure in other_feed.columns]
    # The other feed's version stamps may not be unique, so use its measures as tiebreakers.
    other_latest = newest_versions(other_feed, version=[*VERSION, *measures]).select(
        *DAY_KEY, *measures
    )
    silver_measures = silver.select(*DAY_KEY, F.struct(*measures).alias("ours"))

    def compare_measure(measure: str) -> Column:
        other_value = finite_or_null(measure)
        silver_value = finite_or_null(f"ours.{measure}")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(other_value - silver_value).alias("shared_days"),
            F.count_if(other_value == silver_value).alias("equal_days"),
            F.avg(other_value - silver_value).alias("mean_difference"),
            F.avg(F.abs(other_value - silver_value)).alias("mean_absolute_difference"),
            F.count_if(other_value.isNotNull() & silver_value.isNull()).alias(
                "fillable_days"
            ),
        )

    return (
        other_latest.join(silver_measures, list(DAY_KEY), "left")
        .groupBy(month_start("weather_date").alias("weather_month"))
        .agg(F.array(*map(compare_measure, measures)).alias("agreements"))
        .select("weather_month", F.inline("agreements"))
    )


def audit_batch_lineage(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each batch's loaded rows, rows retained in silver, and location-days found in no other batch."""
    batch_stats = readings.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("location_id").alias("locations"),
        F.min("weather_date").alias("first_weather_date"),
        F.max("weather_date").alias("last_weather_date"),
    )
    non_null_ids = F.count("batch_id")
    is_single_batch = (non_null_ids == 0) | (
        (non_null_ids == F.count("*")) & (F.min("batch_id") == F.max("batch_id"))
    )
    silver_counts = (
        readings.filter(has_day_key())
        .groupBy(*DAY_KEY)
        .agg(
            F.max(version_stamp())["batch_id"].alias("batch_id"),
            is_single_batch.alias("sole"),
        )
        .groupBy("batch_id")
        .agg(F.count("*").alias("silver_rows"), F.count_if("sole").alias("sole_rows"))
    )
    first_runs = (
        run_windows(runs).groupBy("batch_id").agg(F.min("run_id").alias("run_id"))
    )
    return (
        join_null_safe(batch_stats, silver_counts, ["batch_id"], "left")
        .fillna(0, ["silver_rows", "sole_rows"])
        .join(first_runs, "batch_id", "left")
        .select(
            "batch_id", "run_id", *batch_stats.columns[1:], "silver_rows", "sole_rows"
        )
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, state_days: DataFrame
) -> DataFrame:
    """Break down daily bronze row counts by outcome and reconcile them with the silver and gold layers."""
    has_key = has_day_key()
    bronze_counts = (
        count_by_range(bronze, FETCH_ORDER, "rows")
        .groupBy(*DAY_KEY)
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("versions"))
        .select(
            "weather_date",
            F.col("rows").alias("bronze_rows"),
            F.when(~has_key, F.col("rows")).alias("null_key_rows"),
            F.when(has_key, F.col("rows") - F.col("versions")).alias("copy_rows"),
            F.when(has_key, F.col("versions") - 1).alias("superseded_rows"),
        )
    )
    silver_counts = silver.select("weather_date", F.lit(1).alias("silver_rows"))
    gold_counts = state_days.select(
        "weather_date", F.col("monitored_locations").alias("gold_locations")
    )
    outcomes = ("null_key_rows", "copy_rows", "superseded_rows", "silver_rows")
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("bronze_rows", *outcomes, "gold_locations")
    ]
    balanced = (F.col("bronze_rows") == sum(map(F.col, outcomes))) & (
        F.col("gold_locations") == F.col("silver_rows")
    )
    return (
        union_by_name([bronze_counts, silver_counts, gold_counts])
        .groupBy("weather_date")
        .agg(*totals)
        .withColumn("balanced", balanced)
    )


def check_freshness(
    readings: DataFrame,
    locations: DataFrame,
    stale_after_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Classify each location as ``fresh``, ``stale``, ``never_seen`` or ``unlisted`` and report its completeness."""
    coverage = (
        readings.filter(has_day_key())
        .groupBy("location_id")
        .agg(
            F.count_distinct("weather_date").alias("days_present"),
            F.min("weather_date").alias("first_weather_date"),
            F.max("weather_date").alias("last_weather_date"),
        )
    )
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("days_present"), "never_seen")
        .when(F.col("lag_days") > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return (
        coverage.join(
            locations.select("location_id", F.lit(True).alias("listed")),
            "location_id",
            "full",
        )
        .withColumn("lag_days", F.datediff(latest_day(readings), "last_weather_date"))
        .select(
            "location_id",
            status.alias("freshness"),
            F.coalesce("days_present", F.lit(0)).alias("days_present"),
            "last_weather_date",
            "lag_days",
            (
                F.col("days_present")
                / days_inclusive("first_weather_date", "last_weather_date")
            ).alias("completeness"),
        )
    )
