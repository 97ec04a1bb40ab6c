"""Tests for parsing API payloads and raw JSON lines. All malformed inputs are synthetic."""

from datetime import datetime

import pytest

from isohyet.operators import bronze, payloads, raw_lines
from tests.builders import (
    NAN,
    make_response_body,
    day,
    lines,
    raw_line,
    make_reading,
    readings,
    make_response,
    responses,
)
from tests.comparison import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_responses_get_first_matching_status():
    cases = [
        ({"http_status": None, "response_body": None}, "no_answer"),
        ({"http_status": 400}, "http_error"),
        ({"http_status": 399}, "ok"),
        ({"response_body": make_response_body() + make_response_body()}, "malformed"),
        (
            {"response_body": f"{make_response_body()},{make_response_body()}"},
            "malformed",
        ),
        ({"response_body": make_response_body(rain_sum=[NAN, 1.0])}, "malformed"),
        ({"response_body": make_response_body(rain_sum=[1.0, "2"])}, "malformed"),
        ({"response_body": make_response_body(rain_sum=[True, False])}, "malformed"),
        ({"response_body": make_response_body(rain_sum=[[1.0], [2.0]])}, "malformed"),
        ({"response_body": make_response_body(rain_sum="[1, 2]")}, "malformed"),
        ({"response_body": make_response_body(rain_sum=None)}, "malformed"),
        ({"response_body": make_response_body(time=[1])}, "malformed"),
        ({"response_body": "{'daily': {}}"}, "malformed"),
        ({"response_body": '{"daily": []}'}, "malformed"),
        ({"response_body": '{"daily": ""}'}, "malformed"),
        ({"response_body": "null"}, "malformed"),
        ({"response_body": make_response_body() + ',null],"x":[1'}, "malformed"),
        ({"response_body": make_response_body(unknown=[])}, "ragged"),
        ({"response_body": '{"daily": {"time": []}}'}, "empty"),
        (
            {
                "response_body": '{"units": {"a": 1, "a": 2}, "daily": {"x": "no", "x": [1, 1e3, 0.5, null]}}'
            },
            "ok",
        ),
    ]
    validated_df = payloads.validate_responses(
        responses(
            *(
                make_response(index, **overrides)
                for index, (overrides, _) in enumerate(cases)
            )
        )
    )
    assert_same_rows(
        validated_df.select("response_id", "status"),
        enumerate(status for _, status in cases),
    )


def test_missing_arrays_are_reported_and_yield_nulls():
    sparse_response = make_response(
        response_body='{"daily": {"rain_sum": [1, null], "Time": [2, 3]}}'
    )
    validated_df = payloads.validate_responses(responses(sparse_response))
    assert validated_df.first().missing_fields == (
        "precipitation_sum,temperature_2m_max,temperature_2m_mean,temperature_2m_min,time,wind_speed_10m_max"
    )
    exploded_df = payloads.explode_days(validated_df).select(
        "day_index", "time", "rain_sum", "precipitation_sum"
    )
    assert_same_rows(exploded_df, [(0, None, 1.0, None), (1, None, None, None)])


def test_readings_round_trip_through_raw_lines():
    edge_case_row = make_reading(city='São "P"\\\n𝒜', rain_sum=NAN, latitude=1e-7)
    rows = [edge_case_row, make_reading(None, None, ingested_at=None, batch_id=None)]
    assert_same_rows(
        bronze.to_bronze(lines({"a.jsonl": map(raw_line, rows)})), readings(*rows)
    )


def test_casts_quoted_and_unquoted_values():
    numeric_fields = {"rain_sum": "2.5", "latitude": "NaN", "longitude": 3}
    line = raw_line(
        **numeric_fields, _batch_id=20250101, city=NAN, state=[1, True], extra={}
    )
    bronze_df = bronze.to_bronze(lines({"a.jsonl": [line]}))
    assert_same_rows(
        bronze_df.select(
            "rain_sum", "latitude", "longitude", "batch_id", "city", "state"
        ),
        [(2.5, NAN, 3.0, "20250101", "NaN", "[1,true]")],
    )


def test_invalid_numbers_are_rejected_instead_of_cast_to_null():
    invalid_values = [
        "n/a",
        "27,5",
        "",
        " 1",
        "1d",
        "0x10",
        "Infinity",
        "nan",
        "+1",
        "1.",
        True,
        [1.0],
        {"mm": 1},
    ]
    lines_df = lines(
        {"a.jsonl": [raw_line(rain_sum=value) for value in invalid_values]}
    )
    assert bronze.to_bronze(lines_df).isEmpty()
    assert_same_rows(
        bronze.cast_failures(lines_df).select("field_name", "reason", "bad_text"),
        [
            ("rain_sum", "bad_number", value if isinstance(value, str) else None)
            for value in invalid_values
        ],
    )


def test_non_blank_line_must_be_single_json_object():
    invalid_lines = ["{}{}", "{},{}", '"text"', "[{}]", "7"]
    invalid_lines += [
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 1}]}',
        '{"a": 01}',
        '{"a": 1} // note',
    ]
    invalid_lines += [
        '{"x":-INF}',
        '{"city":Infinity}',
        '{"rain_sum":Infinity}',
        '{"a":NaN,"b":-NaN}',
        '{"a":NaN,"b":01}',
    ]
    invalid_lines += [
        '{"location_id":"a"},null],"x":[1',
        '{}],"items":[{}',
        "{NaN: 1}",
        '{"a": NaN, 1: 2}',
        "NaN",
    ]
    failures_df = bronze.cast_failures(
        lines({"a.jsonl": [*invalid_lines, "", " \t\r", " {} "]})
    )
    assert to_tuples(failures_df.select("field_name", "reason", "bad_text")) == [
        ("*", "not_json", None)
    ] * len(invalid_lines)


def test_duplicate_json_key_uses_last_value():
    lines_df = lines(
        {"a.jsonl": ['{"time": 5, "x": {"inner": 1}, "y": NaN, "time": "2025-01-01"}']}
    )
    assert bronze.to_bronze(lines_df).first().weather_date == day(1)
    assert_same_rows(
        raw_lines.profile_fields(lines_df).select(
            "field_name", "json_type", "declared", "line_count", "first_landed_at"
        ),
        [
            (*field, 1, datetime(2025, 1, 1))
            for field in [
                ("time", "string", True),
                ("x", "object", False),
                ("y", "number", False),
            ]
        ],
    )


def test_string_fields_preserve_raw_json_literals():
    literals = [
        "12345678.0",
        "1.50",
        "1e3",
        "-0",
        "NaN",
        '[1.50,NaN,"7"]',
        '{"a":1E+2}',
        "true",
    ]
    json_lines = [f'{{"latitude": -1.50, "city": {literal}}}' for literal in literals]
    json_lines += [
        r'{"latitude": "-1.5", "\u0063ity" : 2.50}',
        raw_line(latitude=-1.5, city='"NaN"', state="Infinity"),
    ]
    bronze_df = bronze.to_bronze(lines({"a.jsonl": json_lines})).select(
        "city", "latitude"
    )
    assert_same_rows(bronze_df, [(city, -1.5) for city in [*literals, "2.50", '"NaN"']])


def test_nan_with_embedded_quotes_fails_numeric_cast():
    failures_df = bronze.cast_failures(lines({"a.jsonl": [raw_line(rain_sum='"NaN"')]}))
    assert to_tuples(failures_df.select("reason", "bad_text")) == [
        ("bad_number", '"NaN"')
    ]


def test_line_with_duplicate_nested_key_is_still_parsed():
    lines_df = lines(
        {
            "a.jsonl": [
                '{"x":{"a":1,"a":2},"rain_sum":"n/a","":"true","y":false,"z":["{"],"n":null}'
            ]
        }
    )
    assert to_tuples(
        bronze.cast_failures(lines_df).select("field_name", "bad_text")
    ) == [("rain_sum", "n/a")]
    assert_same_rows(
        raw_lines.profile_fields(lines_df).select("field_name", "json_type"),
        [
            ("x", "object"),
            ("rain_sum", "string"),
            ("", "string"),
            ("y", "boolean"),
            ("z", "array"),
            ("n", "null"),
        ],
    )


def test_parses_very_long_line_with_escapes_and_numbers():
    city = '"\\' * 100_000
    lines_df = lines(
        {
            "a.jsonl": [
                raw_line(
                    city=city,
                    rain_sum=NAN,
                    words=["a"] * 50_000,
                    numbers=[1.5] * 50_000,
                )
            ]
        }
    )
    assert to_tuples(bronze.to_bronze(lines_df).select("city")) == [(city,)]
    assert raw_lines.profile_fields(lines_df).count() == 19
