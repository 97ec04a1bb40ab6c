"""Metrics derived from each location's daily time series. Each transform shuffles silver once, by location."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import month_start
from isohyet.functions.days import (
    location_date_window,
    day_number,
    trailing_days_window,
    streak_id,
)
from isohyet.functions.measures import (
    HEAVY_RAIN_MM,
    MODERATE_RAIN_MM,
    is_distinct_from,
    is_finite,
)
from isohyet.operators.ordering import number_small_groups
from isohyet.operators.silver import nullify_non_finite_measures
from isohyet.schemas import LOCATION_ATTRIBUTES

HOT_DAY_CELSIUS = 30
FROST_CELSIUS = 0
DEGREE_DAY_BASE_CELSIUS = 18

_RECORD_SPECS = {
    "hottest": ("temperature_2m_max", F.max, operator.gt),
    "coldest": ("temperature_2m_min", F.min, operator.lt),
    "wettest": ("precipitation_sum", F.max, operator.gt),
    "windiest": ("wind_speed_10m_max", F.max, operator.gt),
}


def _date_range_aggs() -> list[Column]:
    return [
        F.min("weather_date").alias("start_date"),
        F.max("weather_date").alias("end_date"),
    ]


def monthly_summary(silver_df: DataFrame) -> DataFrame:
    """Aggregate daily weather by location and month, using the latest city name in each month."""
    precipitation = F.col("precipitation_sum")
    return (
        nullify_non_finite_measures(silver_df)
        .withColumn("weather_month", month_start("weather_date"))
        .groupBy("location_id", "weather_month")
        .agg(
            F.max_by("city", "weather_date").alias("city"),
            F.count("*").alias("total_days"),
            (F.count("*") == F.dayofmonth(F.last_day("weather_month"))).alias(
                "complete"
            ),
            F.avg("temperature_2m_mean").alias("avg_temperature_celsius"),
            F.max("temperature_2m_max").alias("max_temperature_celsius"),
            F.min("temperature_2m_min").alias("min_temperature_celsius"),
            F.sum(precipitation).alias("total_precipitation_mm"),
            F.count_if(precipitation == 0).alias("dry_days"),
            F.count_if(precipitation >= HEAVY_RAIN_MM).alias("heavy_rain_days"),
        )
    )


def rolling_metrics(silver_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day temperature and wind, plus 30-day and year-to-date precipitation, for each day."""
    ytd_window = Window.partitionBy("location_id", F.year("weather_date")).orderBy(
        "day_number"
    )
    return (
        nullify_non_finite_measures(silver_df)
        .select("*", day_number())
        .select(
            "weather_date",
            "location_id",
            F.avg("temperature_2m_mean")
            .over(trailing_days_window(7))
            .alias("avg_temperature_7d"),
            F.max("wind_speed_10m_max")
            .over(trailing_days_window(7))
            .alias("max_wind_7d"),
            F.sum("precipitation_sum")
            .over(trailing_days_window(30))
            .alias("precipitation_30d"),
            F.count("precipitation_sum")
            .over(trailing_days_window(30))
            .alias("precipitation_days_30d"),
            F.sum("precipitation_sum").over(ytd_window).alias("precipitation_ytd"),
        )
    )


def find_precipitation_spells(silver_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find spells of consecutive dry or rainy days, and flag the longest of each kind per location."""
    precipitation = F.col("precipitation_sum")
    spell_kind = F.when(precipitation == 0, "dry").when(
        precipitation >= MODERATE_RAIN_MM, "rainy"
    )
    max_spell_days = F.max("spell_days").over(
        Window.partitionBy("location_id", "spell_kind")
    )
    return (
        silver_df.withColumn("spell_kind", spell_kind)
        .filter(is_finite(precipitation) & F.isnotnull("spell_kind"))
        .withColumn("streak", streak_id("spell_kind"))
        .groupBy("location_id", "spell_kind", "streak")
        .agg(
            *_date_range_aggs(),
            F.count("*").alias("spell_days"),
            F.sum(precipitation).alias("total_precipitation_mm"),
        )
        .filter(F.col("spell_days") >= min_days)
        .select(
            "location_id",
            "start_date",
            "end_date",
            "spell_kind",
            "spell_days",
            "total_precipitation_mm",
        )
        .withColumn("is_longest", F.col("spell_days") == max_spell_days)
    )


def heat_waves(
    silver_df: DataFrame,
    percentile: int = 90,
    min_days: int = 3,
    min_history: int = 100,
) -> DataFrame:
    """Find consecutive days whose maximum temperature exceeds a percentile of the location's history."""
    max_temp = F.col("temperature_2m_max")
    ranked_df = number_small_groups(
        silver_df.filter(is_finite(max_temp)), ["location_id"], [max_temp]
    )
    position = F.col("position")
    history_days = F.col("group_size")
    return (
        ranked_df.filter(
            (history_days >= min_history)
            & (100 * position >= percentile * history_days)
        )
        .withColumn(
            "threshold_celsius", F.min(max_temp).over(Window.partitionBy("location_id"))
        )
        .filter(max_temp > F.col("threshold_celsius"))
        .withColumn("streak", streak_id())
        .groupBy("location_id", "streak")
        .agg(
            *_date_range_aggs(),
            F.count("*").alias("wave_days"),
            F.min("threshold_celsius").alias("threshold_celsius"),
            F.max(max_temp).alias("peak_celsius"),
            F.min_by("weather_date", F.struct(-max_temp, "weather_date")).alias(
                "peak_date"
            ),
        )
        .filter(F.col("wave_days") >= min_days)
        .drop("streak")
    )


def find_record_breaking_days(
    silver_df: DataFrame, min_history: int = 365
) -> DataFrame:
    """Find days that were hotter, colder, wetter or windier than any earlier day at the same location.

    A record counts only once the location has ``min_history`` earlier values of that measure.
    """
    history_window = location_date_window().rowsBetween(Window.unboundedPreceding, -1)
    record_checks = [
        F.struct(
            F.lit(kind).alias("record_kind"),
            F.col(measure).alias("record_value"),
            agg_func(measure).over(history_window).alias("previous_record"),
            F.count(measure).over(history_window).alias("earlier_days"),
            compare(F.col(measure), agg_func(measure).over(history_window)).alias(
                "broken"
            ),
        )
        for kind, (measure, agg_func, compare) in _RECORD_SPECS.items()
    ]
    return (
        nullify_non_finite_measures(silver_df)
        .withColumn("contests", F.array(*record_checks))
        .select("weather_date", "location_id", F.inline("contests"))
        .filter(F.col("broken") & (F.col("earlier_days") >= min_history))
        .drop("broken")
    )


def anomalies(silver_df: DataFrame, min_baseline_days: int = 20) -> DataFrame:
    """Compute daily mean temperature anomalies and z-scores against the location's calendar-month baseline."""
    temperature = F.col("temperature_2m_mean")
    baseline_window = Window.partitionBy("location_id", "calendar_month")
    with_baseline_df = (
        silver_df.filter(is_finite(temperature))
        .withColumn("calendar_month", F.month("weather_date"))
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "mean": F.avg(temperature).over(baseline_window),
                "spread": F.stddev_samp(temperature).over(baseline_window),
            }
        )
    )
    baseline_mean = F.when(F.col("baseline_days") >= min_baseline_days, F.col("mean"))
    return with_baseline_df.select(
        "weather_date",
        "location_id",
        temperature,
        "baseline_days",
        baseline_mean.alias("normal_celsius"),
        (temperature - baseline_mean).alias("anomaly_celsius"),
        F.try_divide(temperature - baseline_mean, "spread").alias("z_score"),
    )


def annual_indices(silver_df: DataFrame) -> DataFrame:
    """Compute hot days, frost days, degree days and maximum 1-day and 5-day precipitation per location and year."""
    precipitation = F.col("precipitation_sum")
    total_5d = F.when(
        F.count(precipitation).over(trailing_days_window(5)) == 5,
        F.sum(precipitation).over(trailing_days_window(5)),
    )
    degrees_above_base = F.col("temperature_2m_mean") - DEGREE_DAY_BASE_CELSIUS
    return (
        nullify_non_finite_measures(silver_df)
        .select("*", day_number())
        .withColumn("five_day_mm", total_5d)
        .groupBy("location_id", F.year("weather_date").alias("weather_year"))
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if(F.col("temperature_2m_max") > HOT_DAY_CELSIUS).alias("hot_days"),
            F.count_if(F.col("temperature_2m_min") < FROST_CELSIUS).alias("frost_days"),
            F.sum(
                F.when(degrees_above_base <= 0, 0.0).otherwise(degrees_above_base)
            ).alias("cooling_degree_days"),
            F.sum(
                F.when(degrees_above_base >= 0, 0.0).otherwise(-degrees_above_base)
            ).alias("heating_degree_days"),
            F.max(precipitation).alias("max_1day_mm"),
            F.max("five_day_mm").alias("max_5day_mm"),
        )
    )


def interpolate_temperature_gaps(
    silver_df: DataFrame, max_gap_days: int = 3
) -> DataFrame:
    """Return one row per day from each location's first to last observation, linearly interpolating short gaps."""
    temperature = F.col("temperature_2m_mean")
    offset = F.col("offset")
    days_to_next = F.col("days_to_next")
    observed_df = silver_df.filter(is_finite(temperature)).withColumns(
        {
            "days_to_next": F.coalesce(
                F.datediff(
                    F.lead("weather_date").over(location_date_window()), "weather_date"
                ),
                F.lit(1),
            ),
            "rise_to_next": F.lead(temperature).over(location_date_window())
            - temperature,
        }
    )
    is_short_gap = days_to_next - 1 <= max_gap_days
    interpolated = temperature + F.col("rise_to_next") * offset / days_to_next
    return observed_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), days_to_next - 1))
    ).select(
        F.date_add("weather_date", offset).alias("weather_date"),
        "location_id",
        F.when(offset == 0, temperature)
        .when(is_short_gap, interpolated)
        .alias("temperature_celsius"),
        F.when(offset == 0, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("fill_status"),
    )


def build_location_history(silver_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged location name, state and coordinates."""
    attributes = F.col("place")
    latest_period = F.max("period_number").over(Window.partitionBy("location_id"))
    return (
        silver_df.select(
            "location_id", "weather_date", F.struct(*LOCATION_ATTRIBUTES).alias("place")
        )
        .withColumn(
            "changed",
            is_distinct_from(
                attributes, F.lag(attributes).over(location_date_window())
            ),
        )
        .withColumn("period_number", F.count_if("changed").over(location_date_window()))
        .groupBy(
            "location_id",
            *(attributes[name].alias(name) for name in LOCATION_ATTRIBUTES),
            "period_number",
        )
        .agg(
            F.min("weather_date").alias("first_weather_date"),
            F.max("weather_date").alias("last_weather_date"),
            F.count("*").alias("day_count"),
        )
        .withColumn("is_current", F.col("period_number") == latest_period)
    )
