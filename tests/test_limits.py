"""Boundary tests for the time series, regional and audit outputs, using hand-computed expected results."""

import pytest

from isohyet.climate import plausibility, rain_maps, regions
from isohyet.climate import series as products
from isohyet.operators import audits, gold
from tests.builders import (
    NAN,
    day,
    location,
    locations,
    make_timestamp,
    make_reading,
    readings,
    run,
    runs,
    make_daily_series,
    make_silver_df,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")

RAIN = "precipitation_sum"
MEAN = "temperature_2m_mean"
MAXIMUM = "temperature_2m_max"


def test_month_is_complete_only_when_all_days_are_present():
    silver_df = make_silver_df(
        *make_daily_series(RAIN, [0.0, 19.9, 20.0, NAN, *[1.0] * 27, *[0.0] * 27])
    )
    monthly_df = products.monthly_summary(silver_df).select(
        "total_days", "complete", "dry_days", "heavy_rain_days"
    )
    assert_same_rows(monthly_df, [(31, True, 1, 1), (27, False, 27, 0)])


def test_rolling_windows_use_calendar_days_and_ytd_resets_each_year():
    silver_df = make_silver_df(
        *(
            make_reading(on=day_number, precipitation_sum=mm)
            for day_number, mm in [(0, 1.0), (29, 2.0), (30, 4.0)]
        )
    )
    totals_df = products.rolling_metrics(silver_df).select(
        "weather_date", "precipitation_30d", "precipitation_ytd"
    )
    assert_same_rows(
        totals_df, [(day(0), 1.0, 1.0), (day(29), 3.0, 2.0), (day(30), 6.0, 6.0)]
    )


def test_spell_requires_three_consecutive_days():
    silver_df = make_silver_df(
        *make_daily_series(
            RAIN,
            [0.0, 0.0, 0.0, 4.9, 5.0, 5.0, 20.0, NAN, 9.0, 9.0, 0.0, 0.0, ..., 0.0],
        )
    )
    spells_df = products.find_precipitation_spells(silver_df).select(
        "spell_kind", "start_date", "spell_days", "total_precipitation_mm"
    )
    assert_same_rows(spells_df, [("dry", day(1), 3, 0.0), ("rainy", day(5), 3, 30.0)])


def test_heat_wave_strictly_exceeds_percentile_and_requires_minimum_history():
    silver_df = make_silver_df(
        *make_daily_series(MAXIMUM, range(1, 101)),
        *make_daily_series(MAXIMUM, range(1, 100), "short")
    )
    heat_waves_df = products.heat_waves(silver_df).select(
        "location_id", "start_date", "wave_days", "threshold_celsius"
    )
    assert_same_rows(heat_waves_df, [("a", day(91), 10, 90.0)])


def test_climate_normal_requires_twenty_baseline_days():
    silver_df = make_silver_df(
        *make_daily_series(MEAN, [9.0, 11.0] * 10),
        *make_daily_series(MEAN, [10.0] * 19 + [NAN], "short")
    )
    normals_df = (
        products.anomalies(silver_df)
        .select("location_id", "baseline_days", "normal_celsius")
        .distinct()
    )
    assert_same_rows(normals_df, [("a", 20, 10.0), ("short", 19, None)])


def test_hot_days_exceed_thirty_degrees_and_five_day_totals_require_full_window():
    rainy_rows = make_daily_series(RAIN, [1.0] * 5 + [None] + [50.0] * 4)
    silver_df = make_silver_df(
        *rainy_rows,
        make_reading(
            on=20,
            temperature_2m_max=30.1,
            temperature_2m_min=0.0,
            temperature_2m_mean=16.0,
        )
    )
    assert_same_rows(
        products.annual_indices(silver_df),
        [("a", 2025, 11, 1, 0, 70.0, 2.0, 50.0, 5.0)],
    )


def test_interpolates_only_gaps_of_up_to_three_days():
    interpolated_df = products.interpolate_temperature_gaps(
        make_silver_df(
            *make_daily_series(MEAN, [0.0, ..., NAN, ..., 8.0, *[...] * 4, 1.0])
        )
    )
    expected = [0.0, 2.0, 4.0, 6.0, 8.0, None, None, None, None, 1.0]
    assert_same_rows(
        interpolated_df.select("weather_date", "temperature_celsius"),
        zip(map(day, range(1, 11)), expected),
    )


def test_tying_a_record_does_not_break_it():
    records_df = products.find_record_breaking_days(
        make_silver_df(*make_daily_series(RAIN, [1.0, 2.0, 2.0, 3.0])), min_history=2
    )
    assert_same_rows(records_df, [(day(4), "a", "wettest", 3.0, 2.0, 3)])


def test_rollup_is_row_weighted_and_distinguishes_null_state_from_subtotal():
    silver_df = make_silver_df(
        *make_daily_series(MEAN, [10.0] * 3),
        make_reading("b", state=None, temperature_2m_mean=30.0)
    )
    rollup_df = regions.monthly_rollup(silver_df).select(
        "region_level", "state", "locations", "avg_temperature_celsius"
    )
    state_rows = [("state", "SP", 1, 10.0), ("state", None, 1, 30.0)]
    assert_same_rows(
        rollup_df, [*state_rows, ("country", None, 2, 15.0), ("all", None, 2, 15.0)]
    )


def test_wettest_days_breaks_ties_by_date_then_location():
    silver_df = make_silver_df(
        *make_daily_series(RAIN, [5.0, 5.0, 0.0]),
        *make_daily_series(RAIN, [5.0, NAN, 5.0], "b")
    )
    ranked_df = regions.wettest_days(silver_df, count=3).select(
        "wet_rank", "weather_date", "location_id"
    )
    assert_same_rows(ranked_df, [(1, day(1), "a"), (2, day(1), "b"), (3, day(2), "a")])


def test_year_over_year_matches_calendar_days_and_excludes_leap_day():
    silver_df = make_silver_df(
        *make_daily_series(MEAN, [10.0, 99.0, 20.0], first_day=-307),
        *make_daily_series(MEAN, [11.0, 23.0], first_day=59)
    )
    changes_df = regions.year_over_year(silver_df).select(
        "weather_month", "paired_days", "temperature_change"
    )
    assert_same_rows(changes_df, [(day(32), 1, 1.0), (day(60), 1, 3.0)])


def test_transitions_do_not_span_gaps_or_missing_values():
    silver_df = make_silver_df(
        *make_daily_series(RAIN, [0.0, 0.0, 5.0, NAN, 0.0, ..., 20.0])
    )
    transitions_df = regions.class_transitions(silver_df).select(
        "from_class", "to_class", "probability"
    )
    assert_same_rows(
        transitions_df, [("dry", "dry", 0.5), ("dry", "moderate_rain", 0.5)]
    )


def test_spike_differs_from_both_adjacent_days_by_over_eight_degrees():
    silver_df = make_silver_df(
        *make_daily_series(MEAN, [20.1, 28.1, 20.1, 28.2, 20.1, ..., 30.0, 20.0])
    )
    violations_df = plausibility.find_rule_violations(silver_df).select(
        "weather_date", "rule_name"
    )
    assert_same_rows(violations_df, [(day(4), "temperature_spike")])


def test_stuck_value_requires_five_consecutive_days():
    silver_df = make_silver_df(
        *make_daily_series(MEAN, [1.0] * 4 + [2.0] * 5 + [...] + [2.0] * 4 + [NAN] * 5)
    )
    assert_same_rows(
        plausibility.find_stuck_values(silver_df, [MEAN]),
        [("a", MEAN, day(5), day(9), 5, 2.0)],
    )


def test_grid_interpolation_weights_readings_by_inverse_square_distance():
    sites = [("a", 0.1, 10.0), ("b", -0.2, 0.0), ("beyond", -0.45, 99.0)]
    silver_df = make_silver_df(
        *(
            make_reading(location_id, latitude=0.0, longitude=lon, precipitation_sum=mm)
            for location_id, lon, mm in sites
        )
    )
    node_df = rain_maps.interpolate_precipitation_grid(silver_df).filter(
        "grid_latitude = 0 AND grid_longitude = 0"
    )
    assert_same_rows(node_df.select("reading_count", "precipitation_mm"), [(2, 8.0)])


def test_storm_connects_adjacent_cells_within_a_day_and_only_same_cell_across_days():
    cells = [
        ("a", 1, 0.0, 20.0),
        ("b", 1, 0.5, 30.0),
        ("b", 2, 0.5, 20.0),
        ("c", 3, 1.0, 25.0),
        ("c", 2, 1.0, 19.9),
    ]
    silver_df = make_silver_df(
        *(
            make_reading(
                location_id,
                day_number,
                latitude=coord,
                longitude=coord,
                precipitation_sum=mm,
            )
            for location_id, day_number, coord, mm in cells
        )
    )
    storms_df = rain_maps.detect_storms(silver_df).select(
        "start_date", "cell_days", "locations", "peak_mm"
    )
    assert_same_rows(storms_df, [(day(1), 3, 2, 30.0), (day(3), 1, 1, 25.0)])


def test_audit_window_is_inclusive_and_duplicates_do_not_mask_missing_days():
    loaded_df = readings(
        *(make_reading(on=day_number, fetched=10) for day_number in (5, 6, 6, 8, 9))
    )
    audit_df = audits.audit_runs(
        runs(run(started_at=make_timestamp(10), days_back=2)), loaded_df
    )
    assert_same_rows(
        audit_df.select("start_date", "end_date", "loaded_rows", "missing_days"),
        [(day(6), day(8), 5, 1)],
    )


def test_reconciliation_counts_each_bronze_row_exactly_once():
    rows = [make_reading(), make_reading(), make_reading(fetched=1), make_reading(None)]
    reconciliation_df = audits.reconcile_layers(
        readings(*rows), make_silver_df(*rows), gold.daily_state(make_silver_df(*rows))
    )
    assert_same_rows(reconciliation_df, [(day(1), 4, 1, 1, 1, 1, 1, True)])


def test_location_is_stale_only_when_lag_exceeds_window():
    readings_df = readings(
        make_reading("a", 2), make_reading("b", 1), make_reading("d", 33)
    )
    freshness_df = audits.check_freshness(
        readings_df, locations(*map(location, "abc"))
    ).select("location_id", "freshness", "lag_days")
    assert_same_rows(
        freshness_df,
        [
            ("a", "fresh", 31),
            ("b", "stale", 32),
            ("c", "never_seen", None),
            ("d", "unlisted", 0),
        ],
    )
