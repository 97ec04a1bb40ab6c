"""Tests for column expressions, using Python arithmetic and formatting as the reference."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from isohyet.functions import dates
from isohyet.functions.exact import ExactSum, fingerprint, two_decimals
from isohyet.functions.measures import precipitation_class
from isohyet.functions.urls import plain_decimal
from tests.awkward import DST_GAP_TIMESTAMP
from tests.builders import INF, NAN, column, make_df
from tests.comparison import assert_same_rows, to_tuples


def assert_expression_results(expression, sql_type, expected: dict):
    assert_same_rows(
        column(expected, sql_type).select("value", expression(F.col("value"))),
        expected.items(),
    )


def test_precipitation_class_boundaries():
    expected = {
        0.0: "dry",
        -0.1: "light_rain",
        4.9: "light_rain",
        5.0: "moderate_rain",
        19.9: "moderate_rain",
    }
    assert_expression_results(
        precipitation_class,
        "double",
        expected | dict.fromkeys([20.0, INF, NAN, None], "heavy_rain"),
    )


def test_precipitation_class_supports_custom_missing_label():
    expected = {None: "missing", NAN: "missing", INF: "heavy_rain"}
    assert_expression_results(
        lambda value: precipitation_class(value, "missing"), "double", expected
    )


def test_default_30_day_lookback_spans_31_days():
    run_date = F.col("value")
    bounds = dates.window_start(run_date, F.lit(None)), dates.window_end(run_date)
    window_df = column([date(2026, 2, 2)], "date").select(*bounds)
    assert to_tuples(window_df) == [(date(2026, 1, 1), date(2026, 1, 31))]


def test_timestamp_formatting_ignores_session_time_zone():
    assert_expression_results(
        dates.batch_id_of,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "20250309023000", None: None},
    )
    expected = {
        DST_GAP_TIMESTAMP: "2025-03-09T02:30:00.120000+00:00",
        datetime(2026, 1, 5): "2026-01-05T00:00:00.000000+00:00",
    }
    assert_expression_results(dates.format_timestamp, "timestamp_ntz", expected)


def test_parse_date_accepts_only_valid_iso_dates():
    invalid = ["2025-02-29", "2024-03", "2024-3-1", "٢٠٢٤-03-01", ""]
    invalid += [" 2024-03-01", "2024-03-01\n", "2024-03-01T00:00:00"]
    assert_expression_results(
        dates.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_normalizes_to_utc():
    equivalent_times = (
        "02:30:00.12",
        "02:30:00.120000Z",
        "08:00:00.12+05:30",
        "01:30:00.12-01",
    )
    valid = [f"2025-03-09T{time}" for time in equivalent_times]
    invalid = [
        "2025-03-09",
        "2025-03-09T25:00:00",
        "2025-03-09T02:30:00+25:00",
        "2025-03-09T02:30:00 UTC",
        "now",
    ]
    assert_expression_results(
        dates.parse_timestamp,
        "string",
        dict.fromkeys(valid, DST_GAP_TIMESTAMP) | dict.fromkeys(invalid),
    )


def test_coordinates_format_as_shortest_plain_decimal():
    rng = random.Random(1)
    values = [
        round(rng.uniform(-180, 180), digits) for digits in range(17) for _ in range(60)
    ]
    values += [rng.random() * 10.0**-power for power in range(1, 30)] + [
        0.0004,
        -20.0,
        100.0,
        180.0,
        2e-3,
        1e-7,
    ]
    expected = {value: format(Decimal(repr(value)), "f") for value in values}
    assert_expression_results(plain_decimal, "double", {-0.0: "0.0"})
    assert_expression_results(plain_decimal, "double", expected | {0.0: "0.0"})


def test_two_decimals_rounds_binary_double_value():
    expected = {
        1.005: 1.0,
        0.125: 0.13,
        -0.125: -0.13,
        1e308: 1e308,
        -INF: -INF,
        NAN: NAN,
        None: None,
    }
    assert_expression_results(two_decimals, "double", expected)


def compute_exact_metrics(groups):
    rows = [
        {"group": group, "value": value}
        for group, values in enumerate(groups)
        for value in values
    ]
    exact_sum = ExactSum("value")
    df = make_df(rows, {"group": "int", "value": "double"})
    partials_df = df.groupBy("group", F.hash("value") % 3).agg(*exact_sum.partials())
    return (
        partials_df.groupBy("group")
        .agg(*exact_sum.merged())
        .select("group", exact_sum.total(), exact_sum.mean())
    )


def test_exact_sum_matches_decimal_arithmetic():
    rng = random.Random(2)
    groups = [
        [round(rng.uniform(-50, 50), digits) for _ in range(4)]
        for digits in (1, 2, 3, 6)
        for _ in range(200)
    ]
    groups.append([1e12, 0.005, -1e12])

    def round_half_up(amount):
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    totals = [
        (sum(Decimal(repr(value)) for value in values), len(values))
        for values in groups
    ]
    expected = [
        (group, round_half_up(total), round_half_up(total / count))
        for group, (total, count) in enumerate(totals)
    ]
    assert sorted(to_tuples(compute_exact_metrics(groups))) == expected


def test_exact_sum_skips_nulls_and_propagates_non_finite_values():
    groups = [[None], [None, 1.0], [1.0, NAN], [1.0, -INF], [INF, -INF], [1e300, 1e300]]
    expected = [
        (None, None),
        (1.0, 1.0),
        (NAN, NAN),
        (-INF, -INF),
        (NAN, NAN),
        (2e300, 1e300),
    ]
    assert_same_rows(
        compute_exact_metrics(groups),
        [(group, *metrics) for group, metrics in enumerate(expected)],
    )


@pytest.mark.parametrize("other, same", [("bab", True), ("ab", False), ("aab", False)])
def test_fingerprint_ignores_order_but_not_duplicates(other, same):
    first, second = (
        column(letters, "string").agg(fingerprint("value")).first()[0]
        for letters in ("abb", other)
    )
    assert (first == second) == same
