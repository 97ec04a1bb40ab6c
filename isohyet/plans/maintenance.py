"""Batch rollback and bronze retention."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from isohyet.functions.dates import DEFAULT_DAYS_BACK, PUBLICATION_LAG_DAYS, month_start
from isohyet.functions.exact import fingerprint
from isohyet.operators.frames import union_by_name
from isohyet.operators.ordering import count_by_range, first_rows, split_hot_keys
from isohyet.operators.packing import with_packed_measures
from isohyet.operators.silver import (
    has_day_key,
    newest_first,
    newest_versions,
    to_silver,
    version_stamp,
)
from isohyet.plans import incremental, layers
from isohyet.plans.incremental import Partitions, TouchedDays
from isohyet.schemas import DAY_KEY, FETCH_ORDER, MEASURES, READING_KEY, VERSION
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import materialize, staged
from isohyet.sources.tables import BRONZE, SILVER, WITHDRAWN, Table

RETAINED = Table(BRONZE.layer, "bronze_daily_weather_retained", BRONZE.columns)

# Covers the oldest day that a default run still refetches.
DEFAULT_RETENTION_DAYS = DEFAULT_DAYS_BACK + PUBLICATION_LAG_DAYS
# Skew thresholds: this many copies per row, or versions per day, make a location-month too large for one task.
_FLOOD_COPIES, _MANY_VERSIONS = 10_000, 500


class SilverMismatchError(RuntimeError):
    """Raised when the retained and full bronze tables produce different silver rows."""


def roll_back(
    lakehouse: Lakehouse, bronze: DataFrame, batch_ids: DataFrame, rollback_id: str
) -> DataFrame:
    """Record the readings with the given ``batch_id`` values as withdrawn and remove them from silver and gold.

    Returns one row per silver key whose current version was withdrawn: ``restored`` with the latest remaining
    version, or ``removed``. The batches stay withdrawn across later rollbacks, updates and rebuilds, and a
    rollback is idempotent.
    """
    # Broadcast the batch IDs to avoid shuffling the readings. Their count is bounded by the run calendar.
    lakehouse.write_load(
        WITHDRAWN,
        bronze.join(F.broadcast(batch_ids), "batch_id", "left_semi"),
        rollback_id,
    )
    with (
        staged(layers.withdrawn_batches(lakehouse), "withdrawn-batches") as withdrawn,
        staged(
            _find_orphaned_keys(lakehouse.read(SILVER), withdrawn), "orphaned-keys"
        ) as orphaned_keys,
    ):
        touched = TouchedDays.of(orphaned_keys)
        changes = materialize(
            _find_replacement_versions(
                orphaned_keys, bronze.filter(touched.days), withdrawn
            ),
            "rollback",
        )
        stale_days = incremental.mark_stale_days(lakehouse, touched)
        if touched:
            _correct_silver(lakehouse, changes, withdrawn)
    incremental.refresh_gold(
        lakehouse, stale_days, list(filter(lakehouse.exists, incremental.GOLD_TABLES))
    )
    return changes.select(
        "weather_date",
        "location_id",
        "rollback_action",
        "withdrawn_batch_id",
        *VERSION,
        *MEASURES,
    )


def _find_orphaned_keys(silver: DataFrame, withdrawn: DataFrame) -> DataFrame:
    withdrawn_rows = silver.join(F.broadcast(withdrawn), "batch_id", "left_semi")
    return withdrawn_rows.select(
        *DAY_KEY, F.col("batch_id").alias("withdrawn_batch_id")
    )


def _find_replacement_versions(
    orphaned_keys: DataFrame, bronze: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    join_keys = list(DAY_KEY)
    candidates = bronze.join(F.broadcast(withdrawn), "batch_id", "left_anti").join(
        orphaned_keys, join_keys, "left_semi"
    )
    replacements = to_silver(candidates, read_once=True).withColumn(
        "rollback_action", F.lit("restored")
    )
    return orphaned_keys.join(replacements, join_keys, "left").fillna(
        "removed", ["rollback_action"]
    )


def _correct_silver(
    lakehouse: Lakehouse, changes: DataFrame, withdrawn: DataFrame
) -> None:
    partition_filter = Partitions.of(lakehouse, SILVER, changes).holds
    unchanged = lakehouse.read(SILVER, partition_filter).join(
        F.broadcast(withdrawn), "batch_id", "left_anti"
    )
    lakehouse.replace(
        SILVER,
        union_by_name(
            [unchanged, changes.filter(F.col("rollback_action") == "restored")]
        ),
        partition_filter,
    )


def apply_retention(
    lakehouse: Lakehouse,
    bronze: DataFrame,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Write a pruned copy of bronze that produces the same silver, and return monthly retained and dropped counts.

    The copy is deduplicated and contains the latest versions, rows with a null key, and all rows ingested within
    ``retention_days`` of the latest ingestion. Bronze is scanned twice: once for a narrow count of each distinct
    row, used for the cutoff, validation and summary, and once for the full rows.
    """
    with (
        staged(
            _with_content_hash(bronze).select(*FETCH_ORDER, "content"), "row-hashes"
        ) as row_hashes,
        staged(
            count_by_range(row_hashes, row_hashes.columns, "copies"), "versions"
        ) as versions,
    ):
        cutoff = versions.agg(
            F.timestamp_add("DAY", F.lit(-retention_days), F.max("ingested_at")).cast(
                "string"
            )
        ).first()[0]
        is_recent = F.coalesce(
            F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)
        )
        retained = lakehouse.replace(
            RETAINED, _select_retained_rows(bronze, versions, is_recent)
        )

        if _silver_digest(versions) != _silver_digest(_with_content_hash(retained)):
            raise SilverMismatchError(
                f"Do not use {lakehouse.name(RETAINED)}: it gives another silver."
            )
        return materialize(
            _summarize_retention(versions, retained), "retention-account"
        )


def _select_retained_rows(
    bronze: DataFrame, versions: DataFrame, is_recent: Column
) -> DataFrame:
    # Protected rows are deduplicated only against exact copies. Of the other rows, only the latest per day key is
    # retained, unless it is outranked by a marker row, which represents a recent version of that key.
    is_protected = is_recent | ~has_day_key()
    markers = versions.filter(is_recent).select(
        *READING_KEY, F.lit(True).alias("is_marker")
    )
    with_markers = union_by_name(
        [bronze.withColumn("protected", F.when(is_protected, version_stamp())), markers]
    )
    candidates = _with_content_hash(
        _partition_by_location_month(with_markers, versions)
    )
    candidates = candidates.withColumn(
        "rival", F.when(F.isnotnull("protected"), F.struct(*VERSION, "content"))
    )
    deduplicated = first_rows(
        candidates, [*DAY_KEY, "rival", "stretch"], newest_first([*VERSION, "content"])
    )
    return deduplicated.filter(F.isnull("is_marker"))


def _partition_by_location_month(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Repartition by location and month (the ``stretch`` column) to improve compression.

    Superseded versions of hot keys are dropped before the shuffle. If any row is heavily duplicated, repartitioning
    is left to the later shuffle by day key, which drops the duplicates map-side.
    """
    df = df.withColumn(
        "stretch", F.xxhash64("location_id", month_start("weather_date"), "protected")
    )
    version_count, skewed_count = versions.agg(
        F.count("*"), F.count_if(F.col("copies") > _FLOOD_COPIES)
    ).first()
    if skewed_count:
        return df
    _, hot_key_versions = split_hot_keys(
        versions, DAY_KEY, version_count, _MANY_VERSIONS
    )
    latest_versions = hot_key_versions.groupBy(*DAY_KEY).agg(
        F.max(version_stamp()).alias("newest")
    )
    is_superseded = (
        F.isnull("protected")
        & F.isnotnull("newest")
        & (version_stamp() < F.col("newest"))
    )
    candidates = (
        df.join(F.broadcast(latest_versions), list(DAY_KEY), "left")
        .filter(~is_superseded)
        .drop("newest")
    )
    return with_packed_measures(
        candidates, lambda packed: packed.repartition("stretch")
    )


def _with_content_hash(readings: DataFrame) -> DataFrame:
    """Add a hash of the whole row. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return readings.withColumn(
        "content", F.xxhash64(*BRONZE.columns, *map(F.isnull, BRONZE.columns))
    )


def _silver_digest(hashed_readings: DataFrame) -> Row:
    row_hashes = hashed_readings.select(*READING_KEY, "content")
    latest_versions = newest_versions(
        row_hashes, version=[*VERSION, "content"], grouped_by=["location_id"]
    )
    return latest_versions.agg(fingerprint("content")).first()


def _summarize_retention(versions: DataFrame, retained: DataFrame) -> DataFrame:
    month = month_start("weather_date").alias("weather_month")
    return (
        union_by_name(
            [
                versions.select(month, "copies"),
                retained.select(month, F.lit(True).alias("kept")),
            ]
        )
        .groupBy("weather_month")
        .agg(
            F.sum("copies").alias("rows_before"),
            (F.sum("copies") - F.count("copies")).alias("copies_dropped"),
            (F.count("copies") - F.count("kept")).alias("versions_expired"),
            F.count("kept").alias("rows_kept"),
        )
    )
