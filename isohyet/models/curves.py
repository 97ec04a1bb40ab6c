"""Closed-form models, fitted per location in a single aggregation."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.measures import HEAVY_RAIN_MM, is_finite

DAYS_PER_YEAR = 365.25


def fit_seasonal_curves(
    silver: DataFrame, origin: date = date(2024, 1, 1), min_days: int = 300
) -> DataFrame:
    """Fit the annual harmonic ``level + a cos + b sin`` to each location's mean temperature by least squares."""
    temperature = F.col("temperature_2m_mean")
    angle = 2 * math.pi * F.datediff("weather_date", F.lit(origin)) / DAYS_PER_YEAR
    terms = {"c": F.cos(angle), "s": F.sin(angle), "t": temperature}
    pairs = ("cc", "ss", "tt", "cs", "ct", "st")
    moments = (
        silver.filter(is_finite(temperature))
        .withColumns(terms)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("fitted_days"),
            *(F.avg(term).alias(term) for term in terms),
            *(F.covar_pop(*pair).alias(pair) for pair in pairs),
        )
    )
    cc, ss, tt, cs, ct, st = map(F.col, pairs)
    determinant = cc * ss - cs * cs
    a = F.try_divide(ct * ss - st * cs, determinant)
    b = F.try_divide(st * cc - ct * cs, determinant)
    level = F.col("t") - a * F.col("c") - b * F.col("s")
    return moments.filter(F.col("fitted_days") >= min_days).select(
        "location_id",
        "fitted_days",
        level.alias("level_celsius"),
        F.hypot(a, b).alias("amplitude_celsius"),
        (level + a).alias("new_year_celsius"),
        F.sqrt(F.abs(tt - a * ct - b * st)).alias("rmse_celsius"),
    )


def estimate_return_levels(
    silver: DataFrame,
    years: Sequence[int] = (2, 10),
    min_days: int = 365,
    min_heavy_days: int = 10,
) -> DataFrame:
    """Estimate daily precipitation return levels for each return period in ``years``.

    Uses a peaks-over-threshold model with exponentially distributed excesses over the heavy-rain threshold.
    """
    precipitation = F.col("precipitation_sum")
    excess = F.when(precipitation >= HEAVY_RAIN_MM, precipitation - HEAVY_RAIN_MM)
    return_levels = {
        f"level_{period}y_mm": HEAVY_RAIN_MM
        + F.col("mean_excess_mm") * F.log(period * F.col("events_per_year"))
        for period in years
    }
    return (
        silver.filter(is_finite(precipitation))
        .groupBy("location_id")
        .agg(
            F.count("*").alias("observed_days"),
            F.count(excess).alias("heavy_days"),
            F.avg(excess).alias("mean_excess_mm"),
        )
        .filter(
            (F.col("observed_days") >= min_days)
            & (F.col("heavy_days") >= min_heavy_days)
        )
        .withColumn(
            "events_per_year",
            DAYS_PER_YEAR * F.col("heavy_days") / F.col("observed_days"),
        )
        .withColumns(return_levels)
    )
