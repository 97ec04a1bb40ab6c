"""Deduplicate fetched readings into a clean daily series.

Lookback windows overlap, so each location-day is fetched many times. Versions are ordered by ``ingested_at``, then
by ``batch_id`` as a string, with nulls oldest in both. The entire latest row is kept, even if its measures are null.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.measures import finite_or_null, precipitation_class
from isohyet.functions.reuse import reused
from isohyet.operators.frames import union_by_name
from isohyet.operators.ordering import (
    RANGE_ROWS,
    first_rows,
    reduce_by_hash,
    reduce_by_range,
    task_count,
)
from isohyet.schemas import DAY_KEY, MEASURES, SILVER, VERSION
from isohyet.sources import tables

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


@reused
def has_day_key() -> Column:
    """Return a predicate matching readings with a non-null ``weather_date`` and ``location_id``."""
    return F.col("weather_date").isNotNull() & F.col("location_id").isNotNull()


def latest_day(readings: DataFrame) -> Column:
    """Return the latest date across all locations as a scalar subquery."""
    return readings.filter(has_day_key()).agg(F.max("weather_date")).scalar()


def version_stamp() -> Column:
    """Combine the version columns into a struct that compares greater for newer versions."""
    return F.struct(*VERSION)


def newest_first(version: Sequence[str] = VERSION) -> list[Column]:
    """Return the sort order that puts the latest version first."""
    return [F.desc_nulls_last(column) for column in version]


def newest_versions(
    readings: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    version: Sequence[str] = VERSION,
    grouped_by: Collection[str] = (),
) -> DataFrame:
    """Return the latest row for each key, dropping readings with a null date or location.

    ``grouped_by`` lists columns derived from the key, such as a table's partition columns. The deduplication shuffle
    also clusters the result by these columns, so it can be written without a second shuffle.
    """
    valid_readings = readings.filter(has_day_key())
    deduplicate = partial(
        first_rows,
        keys=list(dict.fromkeys([*keys, *grouped_by])),
        order=newest_first(version),
    )
    if not grouped_by:
        return deduplicate(valid_readings)
    range_columns = list(dict.fromkeys([*grouped_by, *keys]))
    return reduce_by_range(
        valid_readings,
        range_columns,
        deduplicate,
        range_rows=RANGE_ROWS,
        spread_by=version,
    )


def classify_precipitation(readings: DataFrame) -> DataFrame:
    """Add the ``precipitation_class`` column."""
    return readings.withColumn(
        "precipitation_class", precipitation_class("precipitation_sum")
    )


def to_silver(readings: DataFrame, read_once: bool = False) -> DataFrame:
    """Build the daily series, with one classified row per location and day.

    The output is clustered into bounded-size tasks: by the silver partition columns if the input has them, otherwise
    by location for large inputs. This requires a count and a probe query. Set ``read_once`` to skip both when the
    input is expensive to compute; task sizing is then left to the Spark session.
    """
    partition_columns = tables.SILVER.partition_columns
    if read_once:
        latest = newest_versions(readings)
    elif set(partition_columns) <= set(readings.columns):
        latest = newest_versions(readings, grouped_by=partition_columns)
    else:
        valid_readings = readings.filter(has_day_key())
        spread_by = ["weather_date", *VERSION]
        latest = reduce_by_hash(
            valid_readings,
            ["location_id"],
            newest_versions,
            readings.count(),
            RANGE_ROWS,
            spread_by,
        )
    return classify_precipitation(latest).select(*SILVER)


def partition_by_location(
    silver: DataFrame, reading_count: int | None = None
) -> DataFrame:
    """Repartition the series by location into bounded-size partitions.

    If ``reading_count`` (the input row count of ``to_silver``) is given, a large series keeps its existing hash
    partitioning. Otherwise the series is counted and, if large, range-partitioned evenly by location.
    """
    row_count = silver.count() if reading_count is None else reading_count
    if row_count <= RANGE_ROWS:
        return silver.repartition("location_id")
    # Without an explicit count, Spark coalesces partitions by compressed size, leaving millions of rows in each.
    repartition = (
        silver.repartitionByRange if reading_count is None else silver.repartition
    )
    return repartition(
        task_count(silver.sparkSession, row_count, RANGE_ROWS), "location_id"
    )


def merge_versions(
    existing: DataFrame,
    incoming: DataFrame,
    version: Sequence[str] = VERSION,
    grouped_by: Collection[str] = (),
) -> DataFrame:
    """Merge both inputs into one daily series. An incoming row replaces an existing one only if strictly newer."""
    combined = union_by_name(
        [
            existing.withColumn("_held", F.lit(True)),
            incoming.withColumn("_held", F.lit(False)),
        ]
    )
    columns = dict.fromkeys([*SILVER, *version])
    return classify_precipitation(
        newest_versions(combined, version=[*version, "_held"], grouped_by=grouped_by)
    ).select(*columns)


def merge_actions(
    silver: DataFrame, incoming: DataFrame, version: Sequence[str] = VERSION
) -> DataFrame:
    """Return the action a merge would take for each incoming key: ``inserted``, ``updated`` or ``kept``."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return df.groupBy(*DAY_KEY).agg(
            F.max("offered").alias("offered"), F.max("held").alias("held")
        )

    incoming_versions = incoming.filter(has_day_key()).select(
        *DAY_KEY, F.struct(*version).alias("offered")
    )
    existing_versions = silver.select(*DAY_KEY, F.struct(*version).alias("held"))
    action = (
        F.when(F.isnull("held"), INSERTED)
        .when(F.col("offered") > F.col("held"), UPDATED)
        .otherwise(KEPT)
    )
    latest_versions = reduce_by_range(
        union_by_name([incoming_versions, existing_versions]),
        DAY_KEY,
        get_latest_versions,
    )
    return latest_versions.filter(F.isnotnull("offered")).select(
        *DAY_KEY, action.alias("merge_action")
    )


def nullify_non_finite_measures(silver: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, as the climate products expect."""
    return silver.withColumns(
        {measure: finite_or_null(measure) for measure in MEASURES}
    )
