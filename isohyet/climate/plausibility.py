"""Detect implausible readings that pass the declared data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import days_inclusive
from isohyet.functions.days import location_date_window, on_next_day, on_previous_day
from isohyet.functions.measures import (
    any_of,
    is_distinct_from,
    finite_or_null,
    is_finite,
)
from isohyet.operators.frames import create_single_row_df
from isohyet.operators.ordering import number_large_groups
from isohyet.operators.silver import nullify_non_finite_measures
from isohyet.schemas import MEASURES

# Precipitation is excluded because long runs of dry days are normal.
CHANGING_MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "wind_speed_10m_max",
)


def find_rule_violations(
    silver_df: DataFrame, spike_threshold_celsius: float = 8
) -> DataFrame:
    """Return one row per reading and violated plausibility rule. Rules with a missing operand are skipped."""
    max_temp, min_temp, mean_temp = (
        F.col(f"temperature_2m_{stat}") for stat in ("max", "min", "mean")
    )
    prev_diff = F.col("over_previous")
    next_diff = F.col("over_next")

    def exceeds_threshold(diff):
        # Round to six decimals so floating-point error does not flag a difference equal to the threshold.
        return (diff > spike_threshold_celsius) & (
            F.round(diff, 6) > spike_threshold_celsius
        )

    rules = {
        "min_above_max": min_temp > max_temp,
        "mean_outside_range": min_temp.isNotNull()
        & max_temp.isNotNull()
        & ~mean_temp.between(min_temp, max_temp),
        "negative_precipitation": F.col("precipitation_sum") < 0,
        "rain_above_precipitation": F.col("rain_sum") > F.col("precipitation_sum"),
        "negative_wind": F.col("wind_speed_10m_max") < 0,
        "temperature_spike": (
            exceeds_threshold(prev_diff) & exceeds_threshold(next_diff)
        )
        | (exceeds_threshold(-prev_diff) & exceeds_threshold(-next_diff)),
    }
    return (
        nullify_non_finite_measures(silver_df)
        .withColumns(
            {
                "over_previous": mean_temp - on_previous_day(mean_temp),
                "over_next": mean_temp - on_next_day(mean_temp),
            }
        )
        .filter(any_of(rules.values()))
        .withColumn(
            "rule_name",
            F.explode(
                F.array(
                    *(F.when(is_violated, name) for name, is_violated in rules.items())
                )
            ),
        )
        .filter(F.isnotnull("rule_name"))
        .select("weather_date", "location_id", "rule_name", "batch_id")
    )


def find_stuck_values(
    silver_df: DataFrame, measures: Sequence[str] = CHANGING_MEASURES, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with a constant value, which can indicate a stale feed.

    All measures are evaluated in a single pass over the sorted series; only long enough runs produce output rows.
    """
    change_dates = {
        f"{measure}_changed_on": F.when(
            is_distinct_from(F.col(measure), on_previous_day(measure)),
            F.col("weather_date"),
        )
        for measure in measures
    }
    run_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.max(f"{measure}_changed_on")
            .over(location_date_window())
            .alias("start_date"),
            F.col(measure).alias("value"),
        )
        for measure in measures
    ]
    return (
        nullify_non_finite_measures(silver_df)
        .withColumns(change_dates)
        .withColumn("runs", F.array(*run_structs))
        .select("location_id", "weather_date", F.inline("runs"))
        .filter(
            F.isnotnull("value")
            & (days_inclusive("start_date", "weather_date") >= min_days)
        )
        .groupBy("location_id", "measure", "start_date")
        .agg(
            F.max("weather_date").alias("end_date"),
            days_inclusive("start_date", F.max("weather_date"))
            .cast("bigint")
            .alias("run_days"),
            F.max("value").alias("stuck_value"),
        )
    )


def profile_measures(
    silver_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = (1, 50, 99),
) -> DataFrame:
    """Compute missing-value counts, summary statistics and exact percentiles for each measure.

    All statistics come from a histogram of distinct values with a distributed cumulative sum, so no single task
    has to hold an entire column.
    """
    value, frequency = F.col("value"), F.col("days")
    histogram_df = (
        silver_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("days"))
        .select(
            "measure",
            is_finite(value).alias("usable"),
            finite_or_null(value).alias("value"),
            frequency,
        )
    )
    cumulative_df = number_large_groups(
        histogram_df, ["measure", "usable"], ["value"], weight="days"
    )

    counts = {
        "null_count": F.sum(F.when(F.isnull("usable"), frequency)),
        "non_finite_count": F.sum(F.when(~F.col("usable"), frequency)),
        "value_count": F.sum(F.when(F.col("usable"), frequency)),
        "distinct_count": F.count(value),
    }
    means_df = cumulative_df.groupBy("measure").agg(
        (F.sum(value * frequency) / counts["value_count"]).alias("mean")
    )
    sum_squared_deviations = F.sum(frequency * F.pow(value - F.col("mean"), 2))
    statistics = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.min("mean"),
        "stddev_value": F.sqrt(
            F.try_divide(sum_squared_deviations, counts["value_count"] - 1)
        ),
        **{
            f"p{percent:02d}": F.min(
                F.when(100 * F.col("position") >= percent * F.col("group_size"), value)
            )
            for percent in percentiles
        },
    }
    profile_df = (
        cumulative_df.join(means_df, "measure")
        .groupBy("measure")
        .agg(*(column.alias(name) for name, column in (counts | statistics).items()))
    )
    measures_df = create_single_row_df(
        silver_df.sparkSession, names=list(measures)
    ).select(F.explode("names").alias("measure"))
    return measures_df.join(profile_df, "measure", "left").fillna(0, list(counts))
