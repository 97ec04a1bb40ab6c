"""Tests for request planning, fetching, landing and export. API responses are mocked; no network access is needed."""

import io
import json
import math
import urllib.error
import urllib.request
from datetime import date, datetime
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from isohyet.operators.bronze import to_bronze
from isohyet.operators.locations import validate_locations, default_locations
from isohyet.operators.requests import ServiceConfig, plan_requests, create_single_run
from isohyet.plans.ingest import (
    Ingest,
    RequestedResponses,
    RunAbortedError,
    export_readings,
    fetch,
)
from isohyet.queries import ingestion
from isohyet.schemas import MEASURES, RAW, RAW_NAMES
from isohyet.sources import landing
from isohyet.sources.datasets import Dataset
from isohyet.sources.http import http_get
from isohyet.sources.service import LiveTransport, RecordedResponses, RecordedTransport
from tests.builders import (
    make_response_body,
    location,
    locations,
    make_reading,
    readings,
    make_response,
    responses,
    run,
    runs,
)
from tests.comparison import assert_same_rows, list_data_files, to_tuples


def test_request_urls(spark, awkward_dir):
    plan = {
        row.location_id: row
        for row in ingestion.request_plan(spark, awkward_dir).collect()
    }
    assert not {"nowhere", "beyond"} & set(plan)
    assert plan["a"].request_url == plan["A"].request_url
    assert tuple(plan["zero"]) == (
        "zero",
        date(2026, 1, 1),
        date(2026, 1, 31),
        "https://archive.weather.example/v1/archive?latitude=0.0&longitude=0.0004"
        f"&start_date=2026-01-01&end_date=2026-01-31&daily={'%2C'.join(MEASURES)}&timezone=America%2FSao_Paulo",
    )


def test_validate_locations_rejects_missing_or_mistyped_columns(spark):
    with pytest.raises(
        ValueError,
        match="state must be string but is absent; latitude must be double but is string",
    ):
        validate_locations(
            locations(location())
            .drop("latitude")
            .withColumnRenamed("state", "latitude")
        )


def test_live_run_lands_date_window_for_each_location(spark, workspace):
    def send(url, timeout_seconds):
        params = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        start, end = (
            date.fromisoformat(params[name]).toordinal()
            for name in ("start_date", "end_date")
        )
        days = [
            date.fromordinal(ordinal).isoformat() for ordinal in range(start, end + 1)
        ]
        return 200, json.dumps(
            {"daily": {"time": days, params["daily"]: [timeout_seconds] * len(days)}}
        )

    source = RequestedResponses(
        LiveTransport(connections=2, send=send), ServiceConfig(variables=["rain_sum"])
    )
    ingest = Ingest(source, default_locations(spark), workspace.landing_folder)
    (outcome,) = ingest.run(create_single_run(spark, date(2026, 2, 2)))

    assert (outcome.batch_name, outcome.record_count) == (
        "daily_weather_20260202000000",
        6 * 31,
    )
    text = "".join(
        part_file.read_text("utf-8")
        for part_file in Path(workspace.landing_folder).glob("*/part-*")
    )
    records = [json.loads(line) for line in text.splitlines()]
    assert len(records) == 6 * 31 and "São Paulo" in text
    assert all(list(record) == list(RAW) for record in records)
    assert {
        (record["rain_sum"], record["precipitation_sum"]) for record in records
    } == {(60, None)}
    assert min(record["time"] for record in records) == "2026-01-01"


def test_raw_file_includes_all_returned_variables(spark, workspace):
    def send(url, _):
        variables = [
            *parse_qs(urlsplit(url).query)["daily"][0].split(","),
            "Unasked",
            "city",
        ]
        return 200, json.dumps(
            {
                "daily": {
                    "time": ["2025-01-01", "2025-01-02"],
                    **dict.fromkeys(variables, [7.5, None]),
                }
            }
        )

    source = RequestedResponses(
        LiveTransport(send=send), ServiceConfig(variables=[*MEASURES, "sunshine_hours"])
    )
    Ingest(source, locations(location()), workspace.landing_folder).run(runs(run()))
    landing_df = landing.read_lines(spark, workspace.landing_folder)
    records = [json.loads(line.line_text) for line in landing_df.collect()]
    actual = {
        (record["sunshine_hours"], record["Unasked"], record["city"])
        for record in records
    }
    assert actual == {(7.5, 7.5, "City a"), (None, None, "City a")}
    assert to_bronze(landing_df).count() == 2


def test_tasks_are_sized_by_request_count_and_share_rate_limit(spark):
    requests_df = plan_requests(
        runs(run()), locations(*(location(str(i)) for i in range(6)))
    )
    for connections in (1, 8):
        assert (
            LiveTransport(connections, requests_per_task=2)(
                requests_df
            ).rdd.getNumPartitions()
            == 3
        )
    throttled_transport = LiveTransport(
        connections=6, requests_per_second=10, send=lambda url, _: (200, "{}")
    )
    fetch_times = [row.fetched_at for row in throttled_transport(requests_df).collect()]
    assert (max(fetch_times) - min(fetch_times)).total_seconds() >= 0.4


def test_gap_filling_run_requests_only_missing_days(spark):
    history_df = readings(
        *(make_reading(on=on) for on in (1, 4, 5)),
        make_reading("nowhere", 1),
        make_reading("whole", 5),
    )
    locations_df = locations(location(), location("nowhere", None), location("whole"))
    source = RequestedResponses(RecordedTransport(responses()), gaps_of=history_df)
    (request,) = source(runs(run(7)), locations_df).collect()
    assert (request.run_id, request.location_id) == (7, "a")
    assert "&start_date=2025-01-02&end_date=2025-01-03&" in request.request_url


def test_repeated_actions_do_not_resend_requests(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def send(url, _):
        with call_log_path.open("a") as log_file:
            log_file.write(url + "\n")
        return (None, None) if "latitude=1.0" in url else (503, "busy")

    requests_df = plan_requests(
        runs(run()), locations(location("a", 1.0), location("b", 2.0))
    )
    outcomes_df = fetch(requests_df, LiveTransport(connections=1, send=send)).select(
        "location_id", "outcome", "http_status"
    )
    for _ in range(2):
        assert_same_rows(
            outcomes_df, [("a", "no_answer", None), ("b", "http_error", 503)]
        )
    assert len(call_log_path.read_text().splitlines()) == 2


@pytest.mark.parametrize(
    "error, answer",
    [
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
        (
            urllib.error.HTTPError("url", 429, "slow down", {}, io.BytesIO(b"later")),
            (429, "later"),
        ),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, answer):
    def urlopen(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get("https://weather.example/", 60) == answer


def test_invalid_response_aborts_only_its_own_run(spark, workspace):
    responses_df = responses(
        make_response(1, 1),
        make_response(2, 1, response_body=make_response_body(rain_sum=[1.0])),
        make_response(3, 2),
    )
    ingest = Ingest(
        RecordedResponses(responses_df), locations(location()), workspace.landing_folder
    )
    outcomes = ingest.run(runs(run(1), run(2)))
    assert [(outcome.landed, outcome.record_count) for outcome in outcomes] == [
        (False, 0),
        (True, 2),
    ]
    assert landing.list_batch_names(spark, workspace.landing_folder) == [
        outcomes[1].batch_name
    ]


def test_strict_ingest_fails_before_writing_any_batch(spark, workspace):
    source = RecordedResponses(
        responses(make_response(1, 1, http_status=500), make_response(2, 2))
    )
    with pytest.raises(RunAbortedError):
        Ingest(
            source, locations(location()), workspace.landing_folder, strict=True
        ).run(runs(run(1), run(2)))
    assert landing.list_batch_names(spark, workspace.landing_folder) == []


def test_ingest_skips_already_landed_batches(workspace):
    responses_df = responses(make_response(1, 1), make_response(2, 2))
    ingest = Ingest(
        RecordedResponses(responses_df), locations(location()), workspace.landing_folder
    )
    ingest.run(runs(run(1)))
    files_before = list_data_files(workspace.landing_folder)
    assert [outcome.run_id for outcome in ingest.run(runs(run(1), run(2)))] == [2]
    assert files_before < list_data_files(workspace.landing_folder)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_jsonl_export_round_trips_values(spark, request, tables):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not strict JSON")

    data_dir = request.getfixturevalue(tables)
    legacy_df = Dataset(spark, data_dir).legacy_readings()
    parsers = {
        "weather_date": date.fromisoformat,
        "ingested_at": lambda text: datetime.strptime(
            text, "%Y-%m-%dT%H:%M:%S.%f+00:00"
        ),
    }
    actual = []
    for line in ingestion.export_raw_jsonl(spark, data_dir).collect():
        record = json.loads(line.line_text, parse_constant=reject_constant)
        values = {
            name: record.pop(RAW_NAMES.get(name, name)) for name in legacy_df.columns
        }
        values |= {
            name: parse(values[name]) for name, parse in parsers.items() if values[name]
        }
        batch_id = values["batch_id"] or ""
        is_valid_batch_id = len(batch_id) == 14 and batch_id.isdigit()
        assert line.batch_name == "daily_weather_" + (
            batch_id if is_valid_batch_id else "unknown"
        )
        assert (line.weather_date, line.location_id, record) == (
            values["weather_date"],
            values["location_id"],
            {},
        )
        actual.append(tuple(values.values()))
    expected = [
        [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in row
        ]
        for row in to_tuples(legacy_df)
    ]
    assert_same_rows(actual, expected)


def test_repeated_export_overwrites_only_matching_batches(spark, workspace):
    export_readings(
        readings(make_reading(fetched=1), make_reading(fetched=2)),
        workspace.landing_folder,
    )
    counts = export_readings(
        readings(*[make_reading(fetched=2)] * 3), workspace.landing_folder
    )
    assert counts == {"daily_weather_20250102000000": 3}
    assert landing.read_batches(spark, workspace.landing_folder).count() == 4
