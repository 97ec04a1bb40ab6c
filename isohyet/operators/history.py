"""Version history and revision analysis of daily readings across fetches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.measures import (
    is_distinct_from,
    finite_or_null,
    precipitation_class,
)
from isohyet.operators.ordering import (
    LARGE_GROUP_ROWS,
    RowNumberer,
    apply_by_group_size,
)
from isohyet.operators.silver import classify_precipitation, has_day_key, newest_first
from isohyet.schemas import (
    DAY_KEY,
    MEASURES,
    LOCATION_ATTRIBUTES,
    READING_KEY,
    SILVER,
    VERSION,
)


def _select_versions(readings: DataFrame) -> DataFrame:
    return readings.filter(has_day_key()).select(*READING_KEY, *MEASURES)


def ranked_versions(
    readings: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Rank all versions per location and day, newest first. Duplicates get consecutive ranks."""

    def rank_versions(versions: DataFrame, number: RowNumberer) -> DataFrame:
        return number(versions, DAY_KEY, newest_first())

    return apply_by_group_size(
        _select_versions(readings), DAY_KEY, rank_versions, large_group_rows
    ).select(
        "weather_date",
        "location_id",
        F.col("position").alias("version_rank"),
        F.col("group_size").alias("version_count"),
        *VERSION,
        *MEASURES,
    )


def change_history(
    readings: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per change to a day's measures, with its validity interval."""
    return apply_by_group_size(
        _select_versions(readings), DAY_KEY, _build_revisions, large_group_rows
    )


def _number_versions(versions: DataFrame, number: RowNumberer) -> DataFrame:
    """Deduplicate and number each day's versions, adding the previous, following and final ``measures``."""
    deduplicated = versions.distinct().select(
        *READING_KEY, F.struct(*MEASURES).alias("measures")
    )
    return number(deduplicated, DAY_KEY, VERSION, carry="measures")


def _build_revisions(versions: DataFrame, number: RowNumberer) -> DataFrame:
    changes = (
        _number_versions(versions, number)
        .filter(is_distinct_from(F.col("measures"), F.col("previous")))
        .select(
            *READING_KEY,
            "measures",
            F.struct("position", "ingested_at").alias("start"),
            F.col("group_size").alias("fetches"),
        )
    )
    next_start = F.coalesce("following.position", F.col("fetches") + 1)
    return number(changes, DAY_KEY, VERSION, carry="start").select(
        "weather_date",
        "location_id",
        F.col("position").alias("revision"),
        "measures.*",
        (next_start - F.col("start.position")).alias("fetch_count"),
        F.col("ingested_at").alias("valid_from"),
        F.col("following.ingested_at").alias("valid_to"),
        F.isnull("following").alias("is_current"),
    )


def series_as_of(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the daily series as of a UTC timestamp, flagging days whose measures were revised later."""
    is_known = F.col("ingested_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    # The version columns come first in each struct, so max() finds both the as-of and current versions in one pass.
    latest_versions = (
        readings.filter(has_day_key())
        .groupBy(*DAY_KEY)
        .agg(
            F.max(
                F.when(is_known, F.struct(*VERSION, *LOCATION_ATTRIBUTES, *MEASURES))
            ).alias("then"),
            F.max(F.struct(*VERSION, F.struct(*MEASURES).alias("measures"))).alias(
                "now"
            ),
        )
    )
    snapshot = classify_precipitation(
        latest_versions.filter(F.isnotnull("then")).select(
            *DAY_KEY, "then.*", "now.measures"
        )
    )
    return snapshot.select(
        *SILVER,
        is_distinct_from(F.struct(*MEASURES), F.col("measures")).alias("revised_later"),
    )


def compute_revision_sizes(
    readings: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Measure how much superseded versions differ from the final reading, grouped by age in days at fetch time."""

    def absolute_error(measure: str) -> Column:
        return F.abs(
            finite_or_null(f"measures.{measure}") - finite_or_null(f"final.{measure}")
        )

    numbered = apply_by_group_size(
        _select_versions(readings), DAY_KEY, _number_versions, large_group_rows
    )
    superseded = numbered.filter(
        (F.col("position") < F.col("group_size")) & F.isnotnull("ingested_at")
    )
    class_changed = precipitation_class(
        "measures.precipitation_sum"
    ) != precipitation_class("final.precipitation_sum")
    return superseded.groupBy(
        F.datediff(F.col("ingested_at").cast("date"), "weather_date").alias("age_days")
    ).agg(
        F.count("*").alias("versions"),
        F.count_if(is_distinct_from(F.col("measures"), F.col("final"))).alias(
            "changed_versions"
        ),
        F.count_if(class_changed).alias("class_changes"),
        F.avg(absolute_error("temperature_2m_mean")).alias("mean_temperature_error"),
        F.avg(absolute_error("precipitation_sum")).alias("mean_precipitation_error"),
    )
