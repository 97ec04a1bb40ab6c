"""Streaming jobs that load the bronze, silver and gold layers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import parse_date
from isohyet.operators.bronze import to_bronze
from isohyet.operators.payloads import OK, validate_responses
from isohyet.operators.raw_lines import build_daily_records
from isohyet.plans import incremental
from isohyet.plans.ingest import Ingest
from isohyet.plans.loads import load_lines, read_bronze_for_files
from isohyet.schemas import RESPONSE, VERSION
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import staged
from isohyet.sources.tables import BRONZE, BY_LOAD, QUARANTINE, SILVER, Table
from isohyet.streaming.runner import StreamRunner

# Two responses can have the same version values, so this silver table also stores tie-breaker columns.
_RESPONSE_ORDER = {"response_id": "bigint", "day_index": "int"}
RESPONSE_SILVER = replace(
    SILVER, name="silver_from_responses", columns={**SILVER.columns, **_RESPONSE_ORDER}
)
QUARANTINED_RESPONSES = Table(
    "bronze",
    "set_aside_responses",
    {"response_id": "bigint", **RESPONSE, "reason": "string"},
    (BY_LOAD,),
)


def stream_lines_to_bronze(
    lines: DataFrame, lakehouse: Lakehouse, runner: StreamRunner
) -> None:
    """Load the lines of each newly landed file into bronze exactly once, and quarantine invalid lines."""
    lakehouse.create(BRONZE, QUARANTINE)
    runner.each_delivery(
        lines.drop("landed_at"), lambda batch_df, _: load_lines(lakehouse, batch_df)
    )


def stream_lines_to_all_layers(
    lines: DataFrame, lakehouse: Lakehouse, runner: StreamRunner
) -> None:
    """Load each newly landed file as ``stream_lines_to_bronze`` does, then propagate its rows to silver and gold."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        load_lines(lakehouse, batch_df)
        file_names = [
            row.file_name for row in batch_df.select("file_name").distinct().collect()
        ]
        incremental.apply_readings(
            lakehouse, read_bronze_for_files(lakehouse, file_names)
        )

    lakehouse.create(BRONZE, QUARANTINE, SILVER, *incremental.GOLD_TABLES)
    runner.each_delivery(lines.drop("landed_at"), process_batch)


def readings_to_gold(
    readings: DataFrame,
    lakehouse: Lakehouse,
    runner: StreamRunner,
    marts: Sequence[Table] = incremental.GOLD_TABLES,
) -> None:
    """Incrementally update silver and gold from readings that may arrive out of order."""
    lakehouse.create(SILVER, *marts)
    projected_df = readings.drop("source", "source_url")
    runner.each_delivery(
        projected_df,
        lambda batch_df, _: incremental.apply_readings(lakehouse, batch_df, marts),
    )


def stream_lines_to_gold(
    lines: DataFrame,
    lakehouse: Lakehouse,
    runner: StreamRunner,
    marts: Sequence[Table] = incremental.GOLD_TABLES,
) -> None:
    """Incrementally update silver and gold from the valid lines of landing files."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with staged(to_bronze(batch_df), "readings") as readings:
            incremental.apply_readings(lakehouse, readings, marts)

    lakehouse.create(SILVER, *marts)
    runner.each_delivery(lines.select("line_text"), process_batch)


def responses_to_silver(
    responses: DataFrame,
    runs: DataFrame,
    locations: DataFrame,
    lakehouse: Lakehouse,
    runner: StreamRunner,
) -> None:
    """Upsert valid responses directly into silver, and quarantine the rest without failing their runs."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with staged(
            _with_quarantine_reason(batch_df, runs, locations), "judged-responses"
        ) as validated_df:
            lakehouse.write_load(
                QUARANTINED_RESPONSES,
                validated_df.filter(F.isnotnull("reason")),
                load_id,
            )
            records = build_daily_records(validated_df, runs, locations, Ingest.source)
            dated_records = records.withColumn(
                "weather_date", parse_date(F.col("time"))
            )
            projected_df = dated_records.select(*BRONZE.columns, *_RESPONSE_ORDER).drop(
                "source", "source_url"
            )
            version_columns = [*VERSION, *_RESPONSE_ORDER]
            with staged(projected_df, "readings") as readings:
                changes = incremental.SilverChanges.of(
                    lakehouse, readings, RESPONSE_SILVER, version_columns
                )
                incremental.upsert_silver(
                    lakehouse, readings, changes, RESPONSE_SILVER, version_columns
                )

    lakehouse.create(RESPONSE_SILVER, QUARANTINED_RESPONSES)
    runner.each_delivery(responses, process_batch)


def _with_quarantine_reason(
    responses: DataFrame, runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Validate responses and add a quarantine ``reason``, null if valid. Only quarantined rows keep their body."""
    reason = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(F.isnull("known_run"), "unknown_run")
        .when(F.isnull("listed"), "unlisted_location")
    )
    return (
        validate_responses(responses.withColumn("body", F.col("response_body")))
        .join(runs.select("run_id", F.lit(True).alias("known_run")), "run_id", "left")
        .join(
            locations.select("location_id", F.lit(True).alias("listed")),
            "location_id",
            "left",
        )
        .withColumn("reason", reason)
        .withColumn("response_body", F.when(F.isnotnull("reason"), F.col("body")))
        .drop("body", "known_run", "listed")
    )
