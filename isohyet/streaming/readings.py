"""Streaming sinks that maintain tables directly from a stream of readings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.frames import union_by_name
from isohyet.operators.ordering import first_rows, reduce_by_range
from isohyet.operators.silver import classify_precipitation, newest_versions
from isohyet.schemas import FETCH_ORDER, READING_KEY, VERSION
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.tables import BRONZE, BY_MONTH, SILVER, Table
from isohyet.streaming.runner import StreamRunner

DEDUPLICATED_READINGS = Table("bronze", "first_deliveries", BRONZE.columns, (BY_MONTH,))
LATEST_CONDITIONS = Table("gold", "latest_conditions", SILVER.columns)


def drop_redelivered(
    readings: DataFrame, lakehouse: Lakehouse, runner: StreamRunner
) -> None:
    """Deduplicate the stream and append new readings, no matter how late a duplicate arrives.

    The target table serves as the deduplication state: each micro-batch is compared with the four key columns
    of the month partitions it touches. A state store would have to hold every key ever seen on the executors.
    """

    def append_new_readings(batch_df: DataFrame, _: str) -> None:
        month_counts = dict(
            batch_df.groupBy(F.expr(f"string({BY_MONTH.expression})")).count().collect()
        )
        partition_col = F.col(BY_MONTH.column)
        existing_keys_df = lakehouse.read(
            DEDUPLICATED_READINGS,
            partition_col.isNull() | partition_col.isin(*month_counts),
        ).select(*READING_KEY)
        combined_df = union_by_name(
            [
                batch_df.withColumn("is_new", F.lit(True)),
                existing_keys_df.withColumn("is_new", F.lit(False)),
            ]
        )
        deduplicated_df = reduce_by_range(
            lakehouse.with_partitions(DEDUPLICATED_READINGS, combined_df),
            [BY_MONTH.column, *FETCH_ORDER],
            partial(first_rows, keys=[*FETCH_ORDER, BY_MONTH.column], order=["is_new"]),
            row_count=sum(month_counts.values()) + existing_keys_df.count(),
        )
        lakehouse.append(
            DEDUPLICATED_READINGS, deduplicated_df.filter("is_new"), grouped=True
        )

    lakehouse.create(DEDUPLICATED_READINGS)
    runner.each_delivery(readings, append_new_readings)


def latest_conditions(
    readings: DataFrame, lakehouse: Lakehouse, runner: StreamRunner
) -> None:
    """Maintain one row per location: the latest version of the reading for its most recent date."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        candidates_df = union_by_name([lakehouse.read(LATEST_CONDITIONS), batch_df])
        latest_df = newest_versions(
            candidates_df, ["location_id"], ["weather_date", *VERSION]
        )
        lakehouse.replace(LATEST_CONDITIONS, classify_precipitation(latest_df))

    lakehouse.create(LATEST_CONDITIONS)
    runner.each_delivery(readings.drop("source", "source_url"), upsert_batch)
