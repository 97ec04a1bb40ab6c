"""Temperature quality checks that compare each site with its neighbors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.climate.shifts import ShiftTest
from isohyet.functions.dates import month_start
from isohyet.functions.measures import is_finite
from isohyet.operators.frames import with_column_computed_once

_MAX_DAYS_IN_MONTH = 31


def _collect_monthly_neighbor_series(
    silver_df: DataFrame, neighbors_df: DataFrame
) -> DataFrame:
    """For each site and month, return one row for the site itself (``neighbor_rank`` 0) and one per neighbor.

    Each row contains an array of daily mean ``temperatures`` and that location's climate ``normal`` for the
    calendar month. Joining at monthly rather than daily grain shuffles about 30 times fewer rows.
    """
    temperature = F.col("temperature_2m_mean")
    calendar_month_window = Window.partitionBy("location_id", "calendar_month")
    daily_values = [
        F.sum(F.when(F.col("day") == day, temperature))
        for day in range(1, _MAX_DAYS_IN_MONTH + 1)
    ]
    monthly_df = (
        silver_df.where(is_finite(temperature))
        .withColumns(
            {
                "calendar_month": F.month("weather_date"),
                "day": F.dayofmonth("weather_date"),
            }
        )
        .groupBy(
            "location_id",
            "calendar_month",
            month_start("weather_date").alias("weather_month"),
        )
        .agg(
            F.array(*daily_values).alias("temperatures"),
            F.sum(temperature).alias("total"),
            F.count("*").alias("days"),
        )
        .select(
            F.col("location_id").alias("neighbor_id"),
            "weather_month",
            "temperatures",
            (
                F.sum("total").over(calendar_month_window)
                / F.sum("days").over(calendar_month_window)
            ).alias("normal"),
        )
    )
    pairs_df = neighbors_df.select("location_id", "neighbor_rank", "neighbor_id")
    sites_df = pairs_df.where(F.col("neighbor_rank") == 1)
    self_pairs_df = sites_df.withColumns(
        {"neighbor_rank": F.lit(0), "neighbor_id": F.col("location_id")}
    )
    return (
        pairs_df.union(self_pairs_df)
        .join(monthly_df, "neighbor_id")
        .drop("neighbor_id")
    )


def find_spatial_outliers(
    silver_df: DataFrame,
    neighbors_df: DataFrame,
    threshold_celsius: float = 5,
    min_neighbors: int = 3,
) -> DataFrame:
    """Return days when a site's temperature anomaly differs from its neighbors' median by more than the threshold."""
    is_target_site = F.col("neighbor_rank") == 0
    anomalies = F.transform("temperatures", lambda value: value - F.col("normal"))
    monthly_df = (
        _collect_monthly_neighbor_series(silver_df, neighbors_df)
        .groupBy("location_id", "weather_month")
        .agg(
            F.first(F.when(is_target_site, anomalies), ignorenulls=True).alias("own"),
            F.collect_list(F.when(~is_target_site, anomalies)).alias("others"),
        )
    )
    neighbor_anomalies = F.sort_array(
        F.array_compact(F.transform("others", lambda series: series[F.col("offset")]))
    )
    neighbor_count = F.size("seen")
    median = (
        F.get("seen", F.shiftright(neighbor_count - 1, 1))
        + F.get("seen", F.shiftright(neighbor_count, 1))
    ) / 2
    daily_df = monthly_df.select(
        "*", F.posexplode("own").alias("offset", "departure")
    ).where(F.isnotnull("departure"))
    return (
        with_column_computed_once(daily_df, "seen", neighbor_anomalies)
        .where(
            (neighbor_count >= min_neighbors)
            & (F.abs(F.col("departure") - median) > threshold_celsius)
        )
        .select(
            F.date_add("weather_month", "offset").alias("weather_date"),
            "location_id",
            "departure",
            median.alias("neighbor_departure"),
            neighbor_count.alias("neighbor_count"),
        )
    )


def detect_level_shifts(
    silver_df: DataFrame, neighbors_df: DataFrame, shift_test: ShiftTest = ShiftTest()
) -> DataFrame:
    """Detect change points where a site's temperature shifts persistently relative to its neighbors.

    Each task processes only one site and its few neighbors at a time.
    """
    monthly_df = _collect_monthly_neighbor_series(silver_df, neighbors_df).select(
        "location_id",
        "neighbor_rank",
        F.unix_date("weather_month").alias("first_day"),
        "temperatures",
    )
    shifts_df = monthly_df.groupBy("location_id").applyInPandas(
        lambda site_pdf: shift_test.shifts_of_site(site_pdf),
        "location_id string, day int, shift_celsius double, score double",
    )
    return shifts_df.select(
        "location_id",
        F.date_from_unix_date("day").alias("shift_date"),
        "shift_celsius",
        "score",
    )


def homogenize_temperatures(silver_df: DataFrame, shifts_df: DataFrame) -> DataFrame:
    """Adjust each finite mean temperature to its site's current baseline by adding all later level shifts."""
    site_shifts_df = shifts_df.groupBy("location_id").agg(
        F.sort_array(F.collect_list(F.struct("shift_date", "shift_celsius"))).alias(
            "shifts"
        )
    )
    later_shifts = F.filter(
        F.coalesce("shifts", F.array()),
        lambda shift: shift["shift_date"] > F.col("weather_date"),
    )
    adjustment = F.aggregate(
        later_shifts, F.lit(0.0), lambda acc, shift: acc + shift["shift_celsius"]
    )
    return (
        silver_df.where(is_finite("temperature_2m_mean"))
        .join(site_shifts_df, "location_id", "left")
        .select(
            "weather_date",
            "location_id",
            "temperature_2m_mean",
            F.size(later_shifts).alias("later_shifts"),
            adjustment.alias("adjustment_celsius"),
        )
        .withColumn(
            "homogenized_celsius",
            F.col("temperature_2m_mean") + F.col("adjustment_celsius"),
        )
    )
