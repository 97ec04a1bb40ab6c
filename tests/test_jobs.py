"""Tests for incremental updates, scheduling, maintenance and releases, using a full rebuild as the reference."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from isohyet.plans import (
    compaction,
    incremental,
    layers,
    maintenance,
    quarantine,
    schedule,
)
from isohyet.plans.ingest import Ingest
from isohyet.plans.refresh import Refresh
from isohyet.queries import ingestion, sql
from isohyet.schemas import MEASURES
from isohyet.sources import landing
from isohyet.sources.service import RecordedResponses
from isohyet.sources.tables import BRONZE, QUARANTINE, SILVER, WITHDRAWN
from isohyet.streaming.readings import DEDUPLICATED_READINGS
from tests.awkward import write_tables
from tests.builders import (
    NAN,
    make_response_body,
    column,
    day,
    make_landing_line_rows,
    lines,
    location,
    locations,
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
    run_sql,
    list_data_files,
    to_tuples,
)


def publish(lakehouse, rows):
    layers.publish_silver(lakehouse, readings(*rows))
    layers.publish_gold(lakehouse)


def test_revision_replaces_old_values_and_rewrites_only_affected_month(lakehouse):
    incorrect_row = make_reading(
        on=41, state="RJ", temperature_2m_max=99.0, precipitation_sum=NAN
    )
    history = [make_reading(on=1), make_reading(on=40), incorrect_row]
    incoming = [
        make_reading(on=41, fetched=401),
        make_reading(on=40, fetched=399, city="Too old"),
        make_reading("b", 42),
    ]
    publish(lakehouse, history)

    def list_january_files():
        return {
            file
            for file in list_data_files(lakehouse.location)
            if "2025-01-01" in file[0]
        }

    files_before = list_january_files()
    for _ in range(2):
        incremental.apply_readings(lakehouse, readings(*incoming))
        assert_matches_full_rebuild(lakehouse, history + incoming)
        assert files_before and files_before <= list_january_files()
        files_before = list_january_files()


def test_stale_or_replayed_batch_writes_nothing(lakehouse):
    incremental.apply_readings(lakehouse, readings(make_reading()))
    files_before = list_data_files(lakehouse.location)
    incremental.apply_readings(
        lakehouse, readings(make_reading(), make_reading(fetched=1, city="Stale"))
    )
    assert list_data_files(lakehouse.location) == files_before


def test_single_location_backfill_rewrites_only_its_bucket(lakehouse):
    history = [make_reading(location_id) for location_id in "abcdefgh"]
    backfill = [make_reading("a", on) for on in (2, 40)]
    incremental.initialize_from_history(lakehouse, readings(*history))
    files_before = list_data_files(lakehouse.folder(SILVER))
    incremental.apply_readings(lakehouse, readings(*backfill))
    assert (
        len(files_before) > 1
        and len(files_before - list_data_files(lakehouse.folder(SILVER))) == 1
    )
    assert_matches_full_rebuild(lakehouse, history + backfill)


def test_failed_rebuild_preserves_tables_and_next_update_succeeds(
    lakehouse, monkeypatch
):
    history = [make_reading(on=1), make_reading(on=2)]
    layers.rebuild_from(lakehouse, readings(*history))
    failing_df = make_silver_df(make_reading()).withColumn(
        "city", F.raise_error("made to fail")
    )
    with monkeypatch.context() as patch, pytest.raises(
        layers.BuildFailedError
    ) as exc_info:
        patch.setattr(layers, "to_silver", lambda _: failing_df)
        layers.rebuild_from(lakehouse, readings(*history))
    assert list(exc_info.value.statuses.values()) == [
        "replaced",
        "failed",
        "skipped",
        "skipped",
    ]
    assert_matches_full_rebuild(lakehouse, history)
    incremental.apply_readings(lakehouse, readings(make_reading(on=3)))
    assert_matches_full_rebuild(lakehouse, [*history, make_reading(on=3)])


def test_update_after_refresh_does_not_refetch_or_reload_batch(workspace, lakehouse):
    ingest = Ingest(
        RecordedResponses(responses(make_response())),
        locations(location()),
        workspace.landing_folder,
    )
    Refresh(ingest, lakehouse).run(runs(run()))
    files_before = list_data_files(workspace.landing_folder)
    (outcome,) = schedule.run_schedule(ingest, lakehouse, runs(run()))
    assert outcome.record_count == lakehouse.read(BRONZE).count() == 2
    assert list_data_files(workspace.landing_folder) == files_before


def test_full_rebuilds_and_incremental_updates_can_alternate(lakehouse):
    incremental.apply_readings(lakehouse, readings(make_reading("gone", 1)))
    publish(lakehouse, [make_reading("a", 40)])
    incremental.apply_readings(lakehouse, readings(make_reading("a", 80)))
    assert_matches_full_rebuild(
        lakehouse, [make_reading("a", 40), make_reading("a", 80)]
    )


def test_interrupted_schedule_resumes_without_data_loss_or_duplicates(
    workspace, lakehouse, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("made to fail")

    responses_df = responses(
        make_response(1, 1, http_status=500),
        make_response(2, 2, response_body=make_response_body([1, 2, 3])),
    )
    ingest = Ingest(
        RecordedResponses(responses_df), locations(location()), workspace.landing_folder
    )
    runs_df = runs(run(1), run(2))
    schedule.import_history(lakehouse, readings(make_reading(on=1, fetched=3)))

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(incremental, "refresh_by_city", simulate_failure)
        schedule.run_schedule(ingest, lakehouse, runs_df)
    for _ in range(2):
        schedule.run_schedule(ingest, lakehouse, runs_df)
        assert_same_rows(
            lakehouse.read(schedule.RUN_LOG),
            [(1, False, 0, 0, 0, 1), (2, True, 3, 2, 1, 3)],
        )

    bronze_rows = [row.asDict() for row in lakehouse.read(BRONZE).collect()]
    assert len(bronze_rows) == 4
    assert_matches_full_rebuild(lakehouse, bronze_rows)

    layers.publish_bronze(lakehouse, workspace.landing_folder)
    assert lakehouse.read(BRONZE).count() == 3


def test_rollbacks_are_cumulative_and_idempotent(lakehouse):
    original_row = make_reading(on=1, fetched=1, batch_id=None)
    revisions = [
        make_reading(on=1, fetched=2, batch_id="y"),
        make_reading(on=1, fetched=3, batch_id="x"),
    ]
    rows = [original_row, *revisions, make_reading(on=40, batch_id="x")]
    layers.publish_silver(lakehouse, readings(*rows))

    def roll_back(batch_id):
        batches_df = column([batch_id], "string").toDF("batch_id")
        changes_df = maintenance.roll_back(
            lakehouse, readings(*rows), batches_df, batch_id
        )
        return changes_df.select("rollback_action", "batch_id")

    assert_same_rows(roll_back("x"), [("restored", "y"), ("removed", None)])
    assert to_tuples(roll_back("x")) == []
    assert to_tuples(roll_back("y")) == [("restored", None)]
    assert_same_rows(lakehouse.read(SILVER), make_silver_df(original_row))
    assert_same_rows(lakehouse.read(WITHDRAWN), readings(*rows[1:]))


def test_rolled_back_batch_is_removed_from_gold_and_not_reloaded(lakehouse):
    valid_rows = [make_reading(fetched=1)]
    withdrawn_rows = [
        make_reading(on=on, fetched=2, batch_id="x", state="RJ") for on in (1, 40)
    ]
    incremental.initialize_from_history(
        lakehouse, readings(*valid_rows, *withdrawn_rows)
    )
    maintenance.roll_back(
        lakehouse,
        readings(*valid_rows, *withdrawn_rows),
        column(["x"], "string").toDF("batch_id"),
        "x",
    )
    assert_matches_full_rebuild(lakehouse, valid_rows)
    incremental.apply_readings(lakehouse, readings(*withdrawn_rows))
    assert_matches_full_rebuild(lakehouse, valid_rows)
    assert_same_rows(
        layers.publish_silver(lakehouse, readings(*valid_rows, *withdrawn_rows)),
        make_silver_df(*valid_rows),
    )


def test_rollback_does_not_rewrite_unaffected_months(lakehouse):
    df = readings(make_reading(on=1), make_reading(on=40, batch_id="x"))
    incremental.initialize_from_history(lakehouse, df)
    january_files = {
        file for file in list_data_files(lakehouse.location) if "2025-01-01" in file[0]
    }
    maintenance.roll_back(lakehouse, df, column(["x"], "string").toDF("batch_id"), "x")
    assert len(january_files) == 3 and january_files <= list_data_files(
        lakehouse.location
    )


def test_merge_rewrites_only_changed_month_partitions(lakehouse):
    layers.publish_silver(
        lakehouse,
        readings(make_reading(on=1), make_reading(on=40), make_reading(on=41)),
    )
    incoming_df = readings(
        make_reading(on=1, fetched=399),
        make_reading(on=40, fetched=401),
        make_reading(on=42),
    )

    def merge():
        files_before = list_data_files(lakehouse.folder(SILVER))
        merged_df = incremental.merge_into_silver(lakehouse, incoming_df).orderBy(
            "weather_date"
        )
        written_partitions = {
            name.partition("/")[0]
            for name, _ in list_data_files(lakehouse.folder(SILVER)) - files_before
        }
        return [
            action for (action,) in to_tuples(merged_df.select("merge_action"))
        ], written_partitions

    assert merge() == (
        ["kept", "updated", "kept", "inserted"],
        {"weather_month=2025-02-01"},
    )
    assert merge() == (["kept"] * 4, set())


def test_gold_is_refreshed_after_merge_even_if_next_batch_is_stale(lakehouse):
    incremental.initialize_from_history(lakehouse, readings(make_reading()))
    incremental.merge_into_silver(lakehouse, readings(make_reading(on=40)))
    incremental.apply_readings(lakehouse, readings(make_reading()))
    assert_matches_full_rebuild(lakehouse, [make_reading(), make_reading(on=40)])


def test_retention_scans_bronze_twice(spark, lakehouse):
    bronze_df = readings(make_reading(), make_reading(fetched=1))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    maintenance.apply_retention(
        lakehouse, bronze_df.mapInArrow(count_rows, bronze_df.schema)
    )
    assert rows_read.value == 2 * bronze_df.count()


def test_retention_deduplicates_and_keeps_latest_null_key_and_recent_rows(lakehouse):
    retained = [
        make_reading(fetched=100),
        make_reading(fetched=68),
        make_reading(on=2, ingested_at=None),
        make_reading(None, fetched=1),
    ]
    expired = [make_reading(fetched=67), make_reading(ingested_at=None)]
    maintenance.apply_retention(lakehouse, readings(*retained, *retained, *expired))
    assert_same_rows(lakehouse.read(maintenance.RETAINED), readings(*retained))


def test_compaction_merges_small_files_idempotently_and_preserves_rows(lakehouse):
    batches = [
        [make_reading(), make_reading(on=None), make_reading(on=40)],
        [make_reading(), make_reading(on=None, rain_sum=NAN)],
    ]
    for rows in batches:
        lakehouse.append(DEDUPLICATED_READINGS, readings(*rows))
    files_before = list_data_files(lakehouse.location)
    compaction.compact(lakehouse, DEDUPLICATED_READINGS)
    files_after = list_data_files(lakehouse.location)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        5,
        3,
        1,
    )
    assert_same_rows(
        lakehouse.read(DEDUPLICATED_READINGS), readings(*batches[0], *batches[1])
    )
    compaction.compact(lakehouse, DEDUPLICATED_READINGS)
    assert list_data_files(lakehouse.location) == files_after


def test_compaction_splits_oversized_file(lakehouse):
    df = readings(*(make_reading(str(i)) for i in range(4000))).withColumn(
        "city", F.sha2("location_id", 256)
    )
    lakehouse.append(DEDUPLICATED_READINGS, df)
    compaction.compact(lakehouse, DEDUPLICATED_READINGS, target_bytes=60_000)
    (stats,) = compaction.get_partition_file_stats(
        lakehouse, DEDUPLICATED_READINGS
    ).collect()
    assert 1 < stats.files <= 1 + stats.bytes / 30_000 and stats.largest <= 120_000


def test_interrupted_replay_loads_repaired_lines_exactly_once(workspace, lakehouse):
    def simulate_failure(_):
        raise RuntimeError("made to fail")

    # Synthetic errors: the date format and decimal comma are repairable, but "n/a" is not.
    repairable = raw_line(time="02/01/2025", rain_sum="-27,5")
    unrepairable = raw_line(time="02/01/2025", rain_sum="n/a")
    landing.write_files(
        lines({"a.jsonl": [raw_line(), repairable, repairable, unrepairable]}),
        workspace.landing_folder,
    )
    layers.publish_bronze(lakehouse, workspace.landing_folder)
    with pytest.raises(RuntimeError, match="made to fail"):
        quarantine.replay_quarantine(lakehouse, on_loaded=simulate_failure)
    for _ in range(2):
        quarantine.replay_quarantine(lakehouse)
        assert_same_rows(
            lakehouse.read(BRONZE),
            readings(make_reading(), *[make_reading(on=2, rain_sum=-27.5)] * 2),
        )
        assert to_tuples(lakehouse.read(QUARANTINE)) == [
            ("time:bad_date,rain_sum:bad_number", unrepairable)
        ]


def test_repairs_apply_only_to_full_matches_in_supported_fields(spark, tmp_path):
    # Synthetic malformed values; only the first two are repairable.
    invalid_fields = [
        {"time": "31/01/2025"},
        {"rain_sum": "0,50"},
        {"time": "31/02/2025"},
        {"time": "1/01/2025"},
    ]
    invalid_fields += [
        {"rain_sum": " 1,5"},
        {"rain_sum": "1,5\n"},
        {"rain_sum": ",5"},
        {"latitude": "1,5"},
    ]
    raw_lines = [
        *(raw_line(**overrides) for overrides in invalid_fields),
        raw_line(),
        "",
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "landing_lines": make_landing_line_rows(
                {"a.jsonl": raw_lines, "b.jsonl.tmp": raw_lines}
            )
        },
    )
    replayed_df = ingestion.replay_quarantine(spark, data_dir).orderBy("line_id")
    expected = [(True, day(31), 0.0), (True, day(1), 0.5), *[(False, None, None)] * 6]
    assert (
        to_tuples(replayed_df.select("recovered", "weather_date", "rain_sum"))
        == expected
    )


def test_sample_replay_recovers_only_fully_repairable_lines(spark, sample_dir):
    def is_repairable(field, text):
        if field == "time" and re.fullmatch(r"\d\d/\d\d/\d{4}", text or ""):
            return pd.notna(pd.to_datetime(text, format="%d/%m/%Y", errors="coerce"))
        return field in MEASURES and bool(re.fullmatch(r"-?\d+,\d+", text or ""))

    expected = {}
    for line_id, field, _, _, text in to_tuples(
        run_sql(sql.load_statement("strict_cast_failures"), sample_dir)
    ):
        expected[line_id] = expected.get(line_id, True) and is_repairable(field, text)
    assert any(expected.values())
    assert_same_rows(
        ingestion.replay_quarantine(spark, sample_dir).select("line_id", "recovered"),
        expected.items(),
    )
