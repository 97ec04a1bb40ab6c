"""Gold-layer aggregations of the daily series (by city and by state and day), and the reports built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.exact import ExactSum, two_decimals
from isohyet.functions.measures import DRY, HEAVY_RAIN, MODERATE_RAIN, is_distinct_from
from isohyet.functions.reuse import reused
from isohyet.operators.frames import join_null_safe
from isohyet.operators.ordering import add_global_rank
from isohyet.schemas import BY_CITY, DAILY_STATE, REGION, Schema

CITY_KEY = ("location_id", "city", *REGION)
STATE_DAY_KEY = ("weather_date", *REGION)

_TEMPERATURE = ExactSum("temperature_2m_mean")
_PRECIPITATION = ExactSum("precipitation_sum")
_WIND = ExactSum("wind_speed_10m_max")

CITY_TOTALS: Schema = {
    **dict.fromkeys(CITY_KEY, "string"),
    "first_weather_date": "date",
    "last_weather_date": "date",
    "hottest": "double",
    "coldest": "double",
    "total_days": "bigint",
    "dry_days": "bigint",
    "heavy_rain_days": "bigint",
    **_TEMPERATURE.schema,
    **_PRECIPITATION.schema,
    **_WIND.schema,
}


@reused
def _count_class(*classes: str) -> Column:
    return F.count_if(F.col("precipitation_class").isin(*classes))


def aggregate_city_totals(silver: DataFrame, *period_columns: Column) -> DataFrame:
    """Compute mergeable partial aggregates per city, or per city and period."""
    return silver.groupBy(*CITY_KEY, *period_columns).agg(
        F.min("weather_date").alias("first_weather_date"),
        F.max("weather_date").alias("last_weather_date"),
        F.max("temperature_2m_max").alias("hottest"),
        F.min("temperature_2m_min").alias("coldest"),
        F.count("*").alias("total_days"),
        _count_class(DRY).alias("dry_days"),
        _count_class(HEAVY_RAIN).alias("heavy_rain_days"),
        *_TEMPERATURE.partials(),
        *_PRECIPITATION.partials(),
        *_WIND.partials(),
    )


def summarize_by_city_from_totals(period_totals: DataFrame) -> DataFrame:
    """Merge per-period totals into the by-city summary. The result matches ``summarize_by_city`` exactly."""
    merged = period_totals.groupBy(*CITY_KEY).agg(
        *(F.min(name).alias(name) for name in ("first_weather_date", "coldest")),
        *(F.max(name).alias(name) for name in ("last_weather_date", "hottest")),
        *(
            F.sum(name).alias(name)
            for name in ("total_days", "dry_days", "heavy_rain_days")
        ),
        *_TEMPERATURE.merged(),
        *_PRECIPITATION.merged(),
        *_WIND.merged(),
    )
    return _city_metrics(merged)


def summarize_by_city(silver: DataFrame) -> DataFrame:
    """Aggregate each city's full history into one row. A renamed city produces one row per name."""
    return _city_metrics(aggregate_city_totals(silver))


def _city_metrics(totals: DataFrame) -> DataFrame:
    metrics = {
        "avg_temperature_celsius": _TEMPERATURE.mean(),
        "max_temperature_celsius": two_decimals(F.col("hottest")),
        "min_temperature_celsius": two_decimals(F.col("coldest")),
        "total_precipitation_mm": _PRECIPITATION.total(),
        "avg_max_wind_speed_kmh": _WIND.mean(),
    }
    return totals.withColumns(metrics).select(*BY_CITY)


def daily_state(silver: DataFrame) -> DataFrame:
    """Aggregate to one row per state and day. Light rain counts as neither dry nor rainy.

    Silver has one row per location and day, so the row count gives distinct locations without a second shuffle.
    """
    totals = silver.groupBy(*STATE_DAY_KEY).agg(
        F.count("*").alias("monitored_locations"),
        two_decimals(F.max("wind_speed_10m_max")).alias("max_wind_speed_kmh"),
        _count_class(DRY).alias("dry_locations"),
        _count_class(MODERATE_RAIN, HEAVY_RAIN).alias("rainy_locations"),
        *_TEMPERATURE.partials(),
        *_PRECIPITATION.partials(),
    )
    metrics = {
        "avg_temperature_celsius": _TEMPERATURE.mean(),
        "total_precipitation_mm": _PRECIPITATION.total(),
    }
    return totals.withColumns(metrics).select(*DAILY_STATE)


def warmest_cities_first(cities: DataFrame) -> DataFrame:
    """Add ``report_rank`` and sort the by-city table by descending average temperature (NaN first, nulls last)."""
    column = "avg_temperature_celsius"
    ranked = add_global_rank(
        cities, [column], [F.desc_nulls_last(column)], "report_rank"
    )
    # The location_id tiebreaker lets the sort spread many equally ranked rows over several tasks.
    return ranked.orderBy("report_rank", "location_id")


def newest_days_first(state_days: DataFrame) -> DataFrame:
    """Add ``report_rank`` and sort the daily state table by descending date, then by state."""
    order = [F.desc_nulls_last("weather_date"), F.asc_nulls_last("state")]
    return add_global_rank(
        state_days, ["weather_date", "state"], order, "report_rank"
    ).orderBy("report_rank", "country")


def find_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups that were ``added``, ``removed`` or ``changed`` between two daily state tables."""
    metrics = F.struct(
        *(column for column in DAILY_STATE if column not in STATE_DAY_KEY)
    )
    joined = join_null_safe(
        old.select(*STATE_DAY_KEY, metrics.alias("old")),
        new.select(*STATE_DAY_KEY, metrics.alias("new")),
        STATE_DAY_KEY,
        "full",
    )
    output_metrics = {
        "locations": "monitored_locations",
        "temperature_celsius": "avg_temperature_celsius",
        "precipitation_mm": "total_precipitation_mm",
    }
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter(is_distinct_from(F.col("old"), F.col("new"))).select(
        *STATE_DAY_KEY,
        change_kind.alias("change_kind"),
        *(
            F.col(side)[metric].alias(f"{side}_{name}")
            for name, metric in output_metrics.items()
            for side in ("old", "new")
        ),
    )
