"""End-to-end CLI tests, from recorded API responses to validated reports."""

import pytest

from isohyet.cli import main
from isohyet.plans import maintenance
from isohyet.plans.refresh import ExitStatus
from isohyet.sources.tables import BY_CITY
from tests.awkward import write_tables
from tests.builders import (
    make_response_body,
    raw_line,
    make_reading,
    make_response,
    responses,
    run,
    runs,
)
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture
def tables(lakehouse):
    namespace_args = [
        f"--{layer}={name}" for layer, name in lakehouse.namespaces.items()
    ]
    return [f"--tables={lakehouse.location}", *namespace_args]


@pytest.fixture
def inputs(spark, tmp_path):
    responses(
        make_response(1, 1),
        make_response(2, 2, response_body=make_response_body([2, 3])),
    ).write.parquet(f"{tmp_path}/responses")
    runs(run(1), run(2)).write.parquet(f"{tmp_path}/runs")
    (tmp_path / "places.csv").write_text(
        "location_id,city,state,country,latitude,longitude\na,Alfa,SP,BR,-20,-45\n"
    )
    paths = {"recorded": "responses", "runs": "runs", "locations": "places.csv"}
    paths |= {"landing": "landing", "archive": "archive"}
    return [f"--{option}={tmp_path / name}" for option, name in paths.items()]


def test_refresh_restore_and_report(tables, inputs, tmp_path, capsys):
    assert main(["refresh", *tables, *inputs]) == 0
    assert (
        main(
            [
                "restore",
                *tables,
                f"--archive={tmp_path}/archive",
                f"--landing={tmp_path}/restored",
            ]
        )
        == 0
    )
    assert main(["report", "weather_by_city", *tables, "--show=5"]) == 0
    assert (
        "|Alfa|SP|BR|2025-01-01|2025-01-03|3|1.5|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_failed_check_sets_exit_status(tables, inputs, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "keyless.jsonl").write_text("{}\n")
    assert main(["refresh", *tables, *inputs]) == 1
    assert main(["check", *tables]) == 1


def test_fetch_failure_sets_distinct_exit_status_after_refresh_completes(
    lakehouse, tables, inputs, tmp_path
):
    responses(make_response(3, 2, http_status=500)).write.mode("append").parquet(
        f"{tmp_path}/responses"
    )
    assert main(["refresh", *tables, *inputs]) == ExitStatus.FETCH_FAILED == 3
    assert to_tuples(lakehouse.read(BY_CITY).select("total_days")) == [(2,)]


def test_query_prints_all_rows_by_default(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path,
        {
            "weather_readings": [
                make_reading(on=day_number) for day_number in range(300)
            ]
        },
    )
    assert main(["query", "union_batches", f"--data={input_dir}"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 301


def test_update_logs_each_run(spark, tables, inputs, tmp_path):
    assert main(["update", *tables, *inputs, f"--output={tmp_path}/log"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/log"),
        [(1, True, 2, 2, 0, 2), (2, True, 2, 1, 1, 3)],
    )
    assert main(["check", *tables]) == 0


def test_streamed_files_support_rollback_release_and_retention(
    spark, lakehouse, tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.jsonl").write_text(
        raw_line(make_reading(fetched=3, city="Right"))
    )
    (landing_dir / "second.jsonl").write_text(
        raw_line(make_reading(fetched=9, city="Wrong", batch_id="x"))
    )
    assert (
        main(
            [
                "watch",
                *tables,
                f"--landing={landing_dir}",
                f"--checkpoint={tmp_path}/progress",
            ]
        )
        == 0
    )
    assert to_tuples(lakehouse.read(BY_CITY).select("city")) == [("Wrong",)]

    assert (
        main(["rollback", "x", *tables])
        == main(["compact", "silver_daily_weather", *tables])
        == 0
    )
    assert main(["replay", *tables]) == main(["release", *tables]) == 0
    assert to_tuples(spark.table(f"released.{BY_CITY.name}").select("city")) == [
        ("Right",)
    ]
    assert main(["retain", *tables, "--keep-days=0"]) == 0
    assert to_tuples(lakehouse.read(maintenance.RETAINED).select("city")) == [
        ("Right",)
    ]
