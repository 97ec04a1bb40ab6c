"""State-level climate products. Data can be skewed by state, so it is reduced before shuffling on that key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import month_start
from isohyet.functions.days import on_previous_day
from isohyet.functions.measures import (
    DRY,
    HEAVY_RAIN,
    LIGHT_RAIN,
    MODERATE_RAIN,
    is_finite,
    precipitation_class,
)
from isohyet.operators.ordering import first_rows
from isohyet.operators.silver import nullify_non_finite_measures
from isohyet.schemas import REGION


def monthly_rollup(silver_df: DataFrame) -> DataFrame:
    """Roll up monthly metrics to the ``state``, ``country`` and ``all`` levels, weighting averages by reading count."""
    location_months_df = (
        nullify_non_finite_measures(silver_df)
        .groupBy(
            "location_id", month_start("weather_date").alias("weather_month"), *REGION
        )
        .agg(
            F.count("*").alias("days"),
            F.sum("temperature_2m_mean").alias("temperature"),
            F.count("temperature_2m_mean").alias("temperature_days"),
            F.sum("precipitation_sum").alias("precipitation"),
            F.count("precipitation_sum").alias("precipitation_days"),
            F.max("wind_speed_10m_max").alias("wind"),
        )
    )
    group_keys = ["weather_month", "country", "state"]
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("state") == 1, "country")
        .otherwise("state")
    )
    metrics = {
        "locations": F.count_distinct("location_id"),
        "location_days": F.sum("days"),
        "avg_temperature_celsius": F.try_divide(
            F.sum("temperature"), F.sum("temperature_days")
        ),
        "avg_precipitation_mm": F.try_divide(
            F.sum("precipitation"), F.sum("precipitation_days")
        ),
        "max_wind_speed_kmh": F.max("wind"),
    }
    return (
        location_months_df.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            level.alias("region_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("weather_month", "region_level", "country", "state", *metrics)
    )


def wettest_days(silver_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` location-days by precipitation for each state and year."""
    group_keys = [*REGION, "weather_year"]
    wet_days_df = silver_df.filter(
        is_finite("precipitation_sum") & (F.col("precipitation_sum") > 0)
    )
    order_by = [F.desc("precipitation_sum"), "weather_date", "location_id"]
    ranked_df = first_rows(
        wet_days_df.withColumn("weather_year", F.year("weather_date")),
        group_keys,
        order_by,
        count,
        "wet_rank",
    )
    return ranked_df.select(
        *group_keys,
        "wet_rank",
        "weather_date",
        "location_id",
        "city",
        "precipitation_sum",
    )


def year_over_year(silver_df: DataFrame) -> DataFrame:
    """Compare each state's monthly averages with the prior year, using only location-days present in both years."""
    temperature = "temperature_2m_mean"
    precipitation = "precipitation_sum"
    # Ordering by calendar day, then year, lets lag() fetch the same day of the prior year without a self-join.
    calendar_day = F.month("weather_date") * 100 + F.dayofmonth("weather_date")
    calendar_day_window = Window.partitionBy("location_id").orderBy(
        "calendar_day", "year"
    )
    paired_df = (
        silver_df.filter(is_finite(temperature) & is_finite(precipitation))
        .withColumns({"calendar_day": calendar_day, "year": F.year("weather_date")})
        .withColumn(
            "prior",
            F.lag(F.struct("calendar_day", "year", temperature, precipitation)).over(
                calendar_day_window
            ),
        )
        .filter("prior.calendar_day = calendar_day AND prior.year = year - 1")
    )
    return paired_df.groupBy(
        *REGION, month_start("weather_date").alias("weather_month")
    ).agg(
        F.count("*").alias("paired_days"),
        F.count_distinct("location_id").alias("locations"),
        F.avg(temperature).alias("avg_temperature_celsius"),
        F.avg(f"prior.{temperature}").alias("prior_temperature_celsius"),
        (F.avg(temperature) - F.avg(f"prior.{temperature}")).alias(
            "temperature_change"
        ),
        F.avg(precipitation).alias("avg_precipitation_mm"),
        F.avg(f"prior.{precipitation}").alias("prior_precipitation_mm"),
    )


def class_transitions(silver_df: DataFrame) -> DataFrame:
    """Compute day-to-day transition probabilities between precipitation classes for each state."""
    total_transitions = F.sum("transitions").over(
        Window.partitionBy(*REGION, "from_class")
    )
    return (
        silver_df.filter(is_finite("precipitation_sum"))
        .withColumn("from_class", on_previous_day("precipitation_class"))
        .filter(F.isnotnull("from_class"))
        .groupBy(*REGION, "from_class", F.col("precipitation_class").alias("to_class"))
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / total_transitions)
    )


def missing_precipitation(silver_df: DataFrame) -> DataFrame:
    """Count days by state and precipitation class, treating missing totals as a separate class.

    ``false_heavy_share`` is the fraction of heavy-rain days that are false positives when missing totals are
    classified as heavy rain.
    """
    label = precipitation_class("precipitation_sum", missing_label="missing")
    class_by_column = {
        "dry_days": DRY,
        "light_days": LIGHT_RAIN,
        "moderate_days": MODERATE_RAIN,
        "heavy_days": HEAVY_RAIN,
        "missing_days": "missing",
    }
    return (
        silver_df.groupBy(*REGION)
        .agg(
            *(
                F.count_if(label == value).alias(name)
                for name, value in class_by_column.items()
            )
        )
        .withColumn(
            "false_heavy_share",
            F.try_divide("missing_days", F.col("missing_days") + F.col("heavy_days")),
        )
    )
