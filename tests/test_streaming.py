"""Tests for streaming jobs with late data, duplicate records and replayed micro-batches."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from isohyet.plans.layers import publish_bronze
from isohyet.sources import filesystem, landing
from isohyet.sources.tables import BRONZE, QUARANTINE
from isohyet.streaming import alerts, layers, monitors
from isohyet.streaming.readings import (
    DEDUPLICATED_READINGS,
    LATEST_CONDITIONS,
    drop_redelivered,
    latest_conditions,
)
from isohyet.streaming.runner import StreamRunner
from tests.builders import (
    NAN,
    location,
    locations,
    make_timestamp,
    raw_line,
    make_reading,
    readings,
    make_response,
    responses,
    run,
    runs,
    make_silver_df,
)
from tests.comparison import (
    assert_matches_full_rebuild,
    assert_same_rows,
    list_data_files,
    to_tuples,
)


class CrashingRunner(StreamRunner):
    """Stream runner that fails after writing a micro-batch but before committing it to the checkpoint."""

    def _start(self, stream, batch_handler, output_mode):
        def handle_and_crash(batch_df, load_id):
            batch_handler(batch_df, load_id)
            raise RuntimeError("made to fail")

        return super()._start(stream, handle_and_crash, output_mode)


def run_batches_with_replay(workspace, job, batches, *lookups):
    """Run a streaming job on each batch, injecting a failure so that the last batch is replayed.

    Each start uses a different but equivalent checkpoint path by varying the trailing slashes.
    """
    for batch_number, batch_df in enumerate(batches, 1):
        batch_df.write.mode("append").parquet(workspace.landing_folder)
        stream = (
            filesystem.stream_reader(batch_df.sparkSession)
            .schema(batch_df.schema)
            .parquet(workspace.landing_folder)
        )
        if batch_number == len(batches):
            with pytest.raises(StreamingQueryException, match="made to fail"):
                job(
                    stream,
                    *lookups,
                    workspace.lakehouse,
                    CrashingRunner(workspace.runner.checkpoint),
                )
        job(
            stream,
            *lookups,
            workspace.lakehouse,
            StreamRunner(workspace.runner.checkpoint + "/" * batch_number),
        )


def test_each_landed_file_is_loaded_once(spark, workspace, lakehouse):
    def load_bronze(runner=workspace.runner):
        layers.stream_lines_to_bronze(
            landing.stream_lines(spark, workspace.landing_folder), lakehouse, runner
        )
        return sorted(
            name
            for (name,) in to_tuples(
                spark.table(lakehouse.name(BRONZE)).select("file_name")
            )
        )

    landing_dir = Path(workspace.landing_folder)
    assert load_bronze() == []
    landing_dir.mkdir(parents=True)
    (landing_dir / "b.jsonl").write_text(f"{raw_line()}\n\nmade-up log text\n")
    (landing_dir / "a.jsonl.tmp").write_text(raw_line())
    assert load_bronze() == ["b.jsonl"]

    (landing_dir / "a.jsonl.tmp").rename(landing_dir / "a.jsonl")
    os.utime(landing_dir / "a.jsonl", (1e9, 1e9))
    with pytest.raises(StreamingQueryException, match="made to fail"):
        load_bronze(CrashingRunner(workspace.runner.checkpoint))
    assert (
        load_bronze(StreamRunner(workspace.runner.checkpoint + "/"))
        == load_bronze()
        == ["a.jsonl", "b.jsonl"]
    )

    (landing_dir / "c.jsonl").write_text(raw_line())
    publish_bronze(lakehouse, workspace.landing_folder)
    assert load_bronze() == ["a.jsonl", "b.jsonl", "c.jsonl"]
    assert to_tuples(lakehouse.read_stored(QUARANTINE).drop("piece")) == [
        ("*:not_json", "made-up log text", "b.jsonl")
    ]


def test_file_parts_can_span_micro_batches(spark, workspace, lakehouse):
    partition_dir = Path(workspace.landing_folder, "file_name=a.jsonl")
    partition_dir.mkdir(parents=True)
    for part_number in (1, 2):
        (partition_dir / f"part-{part_number}").write_text(
            raw_line(make_reading(on=part_number))
        )
    rate_limited_stream = landing.stream_lines(
        spark, workspace.landing_folder, delivery_bytes=1
    )
    layers.stream_lines_to_bronze(rate_limited_stream, lakehouse, workspace.runner)
    assert_same_rows(
        lakehouse.read(BRONZE), readings(make_reading(on=1), make_reading(on=2))
    )


def test_streaming_gold_matches_full_rebuild(workspace, lakehouse):
    first = [make_reading(on=1, fetched=5, state="RJ"), make_reading(on=40, fetched=50)]
    second = [
        make_reading(on=1, fetched=6),
        make_reading(on=40, fetched=45, temperature_2m_mean=NAN),
        make_reading(None),
    ]
    third = [
        make_reading(on=1, fetched=4, city="Oldest"),
        make_reading(on=40, fetched=51, state="MG"),
        make_reading("b", 1),
    ]
    run_batches_with_replay(
        workspace,
        layers.readings_to_gold,
        [readings(*second), readings(*first), readings(*third, *first)],
    )
    assert_matches_full_rebuild(lakehouse, first + second + third)


def test_deduplicates_redelivered_readings_including_null_keys(workspace, lakehouse):
    early_rows = [
        make_reading(),
        make_reading(None, None, ingested_at=None, batch_id=None),
    ]
    late_rows = [
        make_reading(fetched=-900),
        make_reading("", None, ingested_at=None, batch_id=None),
    ]
    run_batches_with_replay(
        workspace,
        drop_redelivered,
        [readings(*early_rows, *early_rows), readings(*late_rows, *early_rows)],
    )
    assert_same_rows(
        lakehouse.read(DEDUPLICATED_READINGS), readings(*early_rows, *late_rows)
    )


def test_newer_fetch_of_earlier_date_does_not_overwrite_latest_conditions(
    workspace, lakehouse
):
    latest = make_reading(on=9, fetched=11, precipitation_sum=None)
    run_batches_with_replay(
        workspace,
        latest_conditions,
        [readings(latest), readings(make_reading(on=8, fetched=99), make_reading("b"))],
    )
    assert_same_rows(
        lakehouse.read(LATEST_CONDITIONS), make_silver_df(latest, make_reading("b"))
    )


def test_only_new_and_changed_alerts_are_published(workspace, lakehouse):
    def make_rain_reading(location_id, fetched, precipitation_mm):
        return make_reading(
            location_id, fetched=fetched, precipitation_sum=precipitation_mm
        )

    first_batch_df = readings(
        make_rain_reading("steady", 3, 20.0),
        make_rain_reading("revised", 3, 30.0),
        make_rain_reading("late", 4, 1.0),
        make_rain_reading("missing", 3, NAN),
    )
    second_batch_df = readings(
        make_rain_reading("steady", 4, 20.0),
        make_rain_reading("revised", 4, NAN),
        make_rain_reading("late", 3, 40.0),
    )
    run_batches_with_replay(
        workspace, alerts.heavy_rain_alerts, [first_batch_df, second_batch_df]
    )
    published_df = lakehouse.read(alerts.ALERT_FEED).orderBy(
        "published_in", "location_id"
    )
    assert to_tuples(
        published_df.select("location_id", "alert_status", "peak_mm", "current_mm")
    ) == [
        ("revised", "standing", 30.0, 30.0),
        ("steady", "standing", 20.0, 20.0),
        ("late", "withdrawn", 40.0, 1.0),
        ("revised", "withdrawn", 30.0, None),
    ]


def test_invalid_responses_are_quarantined_with_reason(workspace, lakehouse):
    responses_df = responses(
        make_response(1),
        make_response(2, http_status=503),
        make_response(3, run_id=9),
        make_response(4, location_id="A"),
    )
    run_batches_with_replay(
        workspace,
        layers.responses_to_silver,
        [responses_df],
        runs(run()),
        locations(location()),
    )
    quarantined_df = (
        lakehouse.read(layers.QUARANTINED_RESPONSES)
        .filter("response_body IS NOT NULL")
        .select("response_id", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [(2, "http_error"), (3, "unknown_run"), (4, "unlisted_location")],
    )
    assert to_tuples(lakehouse.read(layers.RESPONSE_SILVER).select("response_id")) == [
        (1,),
        (1,),
    ]


def test_late_failure_merges_two_outages(workspace, lakehouse):
    def make_failure(location_id, **time_offset):
        return make_response(
            location_id=location_id,
            http_status=None,
            fetched_at=make_timestamp(1, **time_offset),
        )

    initial_df = responses(
        make_failure("a"),
        make_failure("a", minutes=20),
        make_failure("a", minutes=30, microseconds=1),
    )
    late_df = responses(make_failure("b", minutes=10))
    run_batches_with_replay(
        workspace,
        monitors.monitor_outages,
        [initial_df, late_df],
        locations(location(), location("b")),
    )
    assert_same_rows(
        lakehouse.read(monitors.OUTAGES).select("failures", "locations"),
        [(3, 2), (1, 1)],
    )


def test_only_outages_adjacent_to_new_failures_are_recomputed(workspace, lakehouse):
    def make_failures_df(*timestamps):
        return responses(
            *(make_response(http_status=500, fetched_at=ts) for ts in timestamps)
        )

    def list_january_files():
        return {
            file
            for file in list_data_files(lakehouse.folder(monitors.OUTAGES))
            if "2025-01-01" in file[0]
        }

    locations_df = locations(location())
    march_first = 60
    run_batches_with_replay(
        workspace,
        monitors.monitor_outages,
        [make_failures_df(make_timestamp(5), make_timestamp(march_first, minutes=5))],
        locations_df,
    )
    files_before = list_january_files()
    run_batches_with_replay(
        workspace,
        monitors.monitor_outages,
        [make_failures_df(make_timestamp(march_first, minutes=-5))],
        locations_df,
    )
    assert files_before and list_january_files() == files_before
    outages_df = lakehouse.read(monitors.OUTAGES).select("first_failure_at", "failures")
    assert_same_rows(
        outages_df,
        [(make_timestamp(5), 1), (make_timestamp(march_first, minutes=-5), 2)],
    )


def test_running_totals_count_replayed_batch_once(spark, workspace, lakehouse):
    run_batches_with_replay(
        workspace,
        monitors.monitor_quality,
        [readings(make_reading()), readings(make_reading(None, rain_sum=NAN))],
    )
    assert to_tuples(lakehouse.read(monitors.INGEST_QUALITY).drop("ingest_date")) == [
        (2, 0, 1, 0, 1, False)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
