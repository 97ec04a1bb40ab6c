"""Tests for the silver and gold layers, reports and data quality checks, using hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from isohyet.operators import gold
from isohyet.operators.quality import (
    AcceptedValues,
    NotNull,
    Unique,
    build_check_report,
)
from isohyet.operators.silver import merge_versions, to_silver
from isohyet.plans import layers
from isohyet.queries.workspace import Workspace
from isohyet.schemas import MEASURES
from isohyet.sources import landing
from isohyet.sources.tables import BRONZE, BY_CITY, DAILY_STATE, QUARANTINE, SILVER
from tests.builders import (
    column,
    day,
    lines,
    raw_line,
    make_reading,
    readings,
    make_silver_df,
)
from tests.comparison import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("spark")


def make_reading_with_measures(location_id, day_number, values, **overrides):
    measure_names = [measure for measure in MEASURES if measure != "rain_sum"]
    return make_reading(
        location_id, day_number, **dict(zip(measure_names, values)), **overrides
    )


@pytest.fixture
def bronze():
    return readings(
        make_reading_with_measures("a", 1, (30, 20, 25, 50, 10), fetched=399),
        make_reading_with_measures("a", 1, (28, 18, 23, 0, 12)),
        make_reading_with_measures("a", 2, (26, 17, 21.5, 4.9, 14)),
        make_reading_with_measures("a", 3, (25, 16, 20, 20, 15)),
        make_reading_with_measures("b", 1, (31, 21, 26, 0, 8), batch_id="10"),
        make_reading_with_measures("b", 1, (32, 22, 27, 5, 9), batch_id="9"),
        make_reading_with_measures("b", 2, (29, 19, 24, 19.9, 20)),
        make_reading_with_measures(
            "b", 2, (40, 10, 30, 0, 99), ingested_at=None, batch_id="9"
        ),
        make_reading_with_measures("b", 3, (27, 18, 22, -0.1, 11)),
        make_reading_with_measures("c", 1, (1, 1, 1, 1, 1), state="RJ", fetched=399),
        make_reading_with_measures("c", 1, [None] * 5, state="RJ"),
        make_reading("a", None),
        make_reading(None, 2, batch_id=None),
    )


def test_cities_are_reported_warmest_first(bronze):
    assert to_tuples(
        gold.warmest_cities_first(gold.summarize_by_city(to_silver(bronze))).drop(
            "city", "state", "country"
        )
    ) == [
        (1, "b", day(1), day(3), 3, 24.33, 32.0, 18.0, 24.8, 13.33, 0, 0),
        (2, "a", day(1), day(3), 3, 21.5, 28.0, 16.0, 24.9, 13.67, 1, 1),
        (3, "c", day(1), day(1), 1, None, None, None, None, None, 0, 1),
    ]


def test_daily_state_summary_is_reported_newest_first(bronze):
    assert to_tuples(
        gold.newest_days_first(gold.daily_state(to_silver(bronze))).drop("country")
    ) == [
        (1, day(3), "SP", 2, 21.0, 19.9, 15.0, 0, 1),
        (2, day(2), "SP", 2, 22.75, 24.8, 20.0, 0, 1),
        (3, day(1), "RJ", 1, None, None, None, 0, 1),
        (4, day(1), "SP", 2, 25.0, 5.0, 12.0, 1, 1),
    ]


def test_silver_is_idempotent_and_ignores_row_order_and_duplicates(bronze):
    assert_same_rows(
        to_silver(to_silver(bronze.union(bronze).orderBy(F.rand(1)))), to_silver(bronze)
    )


def test_merge_keeps_existing_row_on_tie():
    merged_df = merge_versions(
        make_silver_df(make_reading(city="Held")),
        readings(make_reading(city="Incoming")),
    )
    assert to_tuples(merged_df.select("city")) == [("Held",)]


def test_null_keys_and_renamed_city_fail_quality_checks(bronze):
    silver_df = to_silver(bronze.union(readings(make_reading("a", 9, city="Renamed"))))
    tables = {
        BRONZE.name: bronze,
        SILVER.name: silver_df,
        BY_CITY.name: gold.summarize_by_city(silver_df),
        DAILY_STATE.name: gold.daily_state(silver_df),
    }
    with pytest.raises(layers.ChecksFailedError) as exc_info:
        layers.require_checks_passed(build_check_report(tables, layers.LAYER_RULES))
    assert [tuple(check)[:4] for check in exc_info.value.failed] == [
        *(
            (BRONZE.name, name, "not_null", 1)
            for name in ("batch_id", "location_id", "weather_date")
        ),
        (BY_CITY.name, "location_id", "unique", 1),
    ]


def test_not_null_counts_rows_and_other_checks_count_distinct_values():
    tables = {
        "t": column(
            [None, None, "", "dry", "dry", "drizzle", "drizzle", "drizzle"], "string"
        )
    }
    rules = [
        NotNull("t", "value"),
        Unique("t", "value"),
        AcceptedValues("t", "value", ("dry", "", None)),
    ]
    report_df = build_check_report(tables, rules).select("check_name", "failures")
    assert_same_rows(
        report_df, [("not_null", 2), ("unique", 2), ("accepted_values", 1)]
    )


def test_invalid_lines_are_quarantined_and_fail_strict_load():
    workspace = Workspace.with_landed(lines({"good.jsonl": [raw_line(), " "]}))
    lakehouse = workspace.lakehouse
    landing_folder = workspace.landing_folder
    assert layers.publish_bronze(lakehouse, landing_folder, strict=True).count() == 1

    # Synthetic line with two invalid values.
    invalid_line = raw_line(time="soon", rain_sum="n/a")
    landing.write_files(
        lines({"bad.jsonl": [invalid_line, raw_line()]}), landing_folder
    )
    with pytest.raises(layers.InvalidLinesError, match="bad.jsonl"):
        layers.publish_bronze(lakehouse, landing_folder, strict=True)
    assert lakehouse.read(BRONZE).count() == 1

    assert layers.publish_bronze(lakehouse, landing_folder).count() == 2
    quarantined_df = lakehouse.read_stored(QUARANTINE).select(
        "file_name", "reason", "line_text"
    )
    assert to_tuples(quarantined_df) == [
        ("bad.jsonl", "time:bad_date,rain_sum:bad_number", invalid_line)
    ]


def test_rebuild_drops_stale_rows_from_deleted_or_corrected_files(lakehouse, tmp_path):
    deleted_file = tmp_path / "it's 100% gone=a+b.jsonl"
    corrected_file = tmp_path / "mended.jsonl"
    deleted_file.write_text(raw_line())
    corrected_file.write_text("made-up log text")
    layers.publish_bronze(lakehouse, str(tmp_path))
    deleted_file.unlink()
    corrected_file.write_text(raw_line(make_reading("b")))
    assert_same_rows(
        layers.publish_bronze(lakehouse, str(tmp_path)), readings(make_reading("b"))
    )
    assert not lakehouse.has_rows(QUARANTINE)


@pytest.mark.parametrize("name", ["_a.jsonl", ".a.jsonl"])
def test_hidden_raw_files_raise_error_with_file_name(spark, tmp_path, name):
    (tmp_path / name).write_text(raw_line())
    for reader in (landing.read_lines, landing.stream_lines):
        with pytest.raises(landing.HiddenRawFilesError, match=name):
            reader(spark, str(tmp_path))
