"""Tests for models and approximate aggregations, validated against exact NumPy solutions and holdout data."""

import tracemalloc
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from isohyet.models import forecasts
from isohyet.models.day_levels import adjusted_temperatures, solve_by_locations
from isohyet.models.zones import cluster_climate_zones
from isohyet.operators.silver import to_silver
from isohyet.queries import analytics, monitoring, sql
from isohyet.schemas import MEASURES
from isohyet.sources.datasets import Dataset
from tests.awkward import write_tables
from tests.builders import (
    day,
    location,
    make_reading,
    make_daily_series,
    make_silver_df,
)
from tests.comparison import assert_same_rows, run_sql, to_tuples

CUTOFF = analytics.HOLDOUT_START


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_finite_silver(folder) -> pd.DataFrame:
    return run_sql(sql.load_statement("shared/finite_silver"), folder).to_pandas()


def with_previous_day(silver_pdf: pd.DataFrame, measure: str) -> pd.DataFrame:
    non_null_pdf = silver_pdf[["weather_date", "location_id", measure]].dropna()
    next_date = non_null_pdf.weather_date + pd.Timedelta(days=1)
    lagged_pdf = non_null_pdf.assign(weather_date=next_date).rename(
        columns={measure: "previous"}
    )
    return non_null_pdf.merge(lagged_pdf)


def test_seasonal_fit_matches_least_squares_solution(spark, folder):
    expected = []
    for location_id, location_pdf in (
        load_finite_silver(folder)
        .dropna(subset="temperature_2m_mean")
        .groupby("location_id")
    ):
        if len(location_pdf) >= 300:
            angle = (
                2
                * np.pi
                * np.array(
                    [
                        (weather_date - date(2024, 1, 1)).days
                        for weather_date in location_pdf.weather_date
                    ]
                )
                / 365.25
            )
            design_matrix = np.column_stack(
                [np.ones(len(location_pdf)), np.cos(angle), np.sin(angle)]
            )
            (intercept, cos_coef, sin_coef), (squared_error,), *_ = np.linalg.lstsq(
                design_matrix, location_pdf.temperature_2m_mean
            )
            rmse = np.sqrt(squared_error / len(location_pdf))
            expected.append(
                (
                    location_id,
                    len(location_pdf),
                    intercept,
                    np.hypot(cos_coef, sin_coef),
                    intercept + cos_coef,
                    rmse,
                )
            )
    assert expected
    assert_same_rows(analytics.seasonal_temperature_fit(spark, folder), expected)


def solve_exact_offsets(pdf: pd.DataFrame) -> list[tuple]:
    """Solve for location offsets by least squares and return the adjusted daily temperatures.

    The solution with minimum row-weighted norm has zero mean over each connected component.
    """
    temps_by_date = pdf.groupby("weather_date").temperature_2m_mean
    indicators = pd.get_dummies(pdf.location_id, dtype=float)
    indicators /= np.sqrt(indicators.sum())
    design_matrix = indicators - indicators.groupby(pdf.weather_date).transform("mean")
    offsets = (
        indicators
        @ np.linalg.lstsq(
            design_matrix,
            pdf.temperature_2m_mean - temps_by_date.transform("mean"),
            rcond=1e-10,
        )[0]
    )
    adjusted_means = (
        (pdf.temperature_2m_mean - offsets).groupby(pdf.weather_date).mean()
    )
    region = pdf.state.iloc[0], pdf.country.iloc[0]
    return [
        (weather_date, *region, *values)
        for weather_date, *values in zip(
            adjusted_means.index,
            temps_by_date.size(),
            temps_by_date.mean(),
            adjusted_means,
        )
    ]


def test_adjusted_temperatures_match_exact_solution(spark, folder):
    state_groups = (
        load_finite_silver(folder)
        .dropna(subset="temperature_2m_mean")
        .groupby(["state", "country"], dropna=False)
    )
    expected = [
        row for _, state_pdf in state_groups for row in solve_exact_offsets(state_pdf)
    ]
    assert_same_rows(analytics.adjusted_state_temperature(spark, folder), expected)


@pytest.mark.parametrize("few_locations", [0, 100])
def test_both_solvers_handle_sparse_chain_and_isolated_location(
    spark_setting, few_locations
):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(1)
    location_series = [
        make_daily_series(
            "temperature_2m_mean", rng.normal(index, 3, 2), f"l{index}", index
        )
        for index in [*range(80), 200]
    ]
    rows = [row for series in location_series for row in series]
    assert_same_rows(
        adjusted_temperatures(make_silver_df(*rows), few_locations),
        solve_exact_offsets(pd.DataFrame(rows)),
    )


def test_location_solver_handles_thirty_years_within_memory_limit():
    days = np.arange(30 * 365)
    rows = [
        ("SP", "BR", days[100 * site :], np.cos(days[100 * site :] / 58) + site)
        for site in range(50)
    ]
    tracemalloc.start()
    adjusted_pdf = solve_by_locations(
        pd.DataFrame(rows, columns=["state", "country", "days", "celsius"])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < 50e6
        and np.ptp(adjusted_pdf.adjusted_celsius - np.cos(days / 58)) < 1e-9
    )


def test_temperature_forecasts_beat_persistence_baseline(spark, folder):
    samples_pdf = with_previous_day(load_finite_silver(folder), "temperature_2m_mean")
    result_df = analytics.forecast_next_day_temperature(spark, folder)
    assert_same_rows(
        result_df.drop("forecast_celsius"),
        samples_pdf[samples_pdf.weather_date >= CUTOFF].itertuples(index=False),
    )
    *_, actual, previous, forecast = map(np.array, zip(*to_tuples(result_df)))
    assert np.isfinite(forecast).all()
    assert len(actual) < 1000 or np.linalg.norm(
        forecast - actual
    ) < 0.95 * np.linalg.norm(previous - actual)


def test_rain_probabilities_beat_constant_baseline(spark, folder):
    samples_pdf = with_previous_day(
        load_finite_silver(folder), "precipitation_sum"
    ).eval("rainy = precipitation_sum >= 5")
    is_holdout = samples_pdf.weather_date >= CUTOFF
    result_df = analytics.predict_rain_tomorrow(spark, folder)
    expected_pdf = samples_pdf.loc[is_holdout, ["weather_date", "location_id", "rainy"]]
    assert_same_rows(
        result_df.drop("rain_probability"), expected_pdf.itertuples(index=False)
    )
    *_, rainy, probability = map(np.array, zip(*to_tuples(result_df)))
    assert ((0 <= probability) & (probability <= 1)).all()
    baseline_brier_score = np.mean((samples_pdf.rainy[~is_holdout].mean() - rainy) ** 2)
    assert (
        len(rainy) < 5000
        or np.mean((probability - rainy) ** 2) < 0.9 * baseline_brier_score
    )


def test_imputed_means_beat_midpoint_baseline(spark, folder):
    samples_pdf = load_finite_silver(folder).query(
        "temperature_2m_min <= temperature_2m_max"
    )
    result_pdf = analytics.impute_mean_temperature(spark, folder).toArrow().to_pandas()
    assert (
        len(result_pdf)
        == (
            samples_pdf.temperature_2m_mean.isna()
            | (samples_pdf.weather_date >= CUTOFF)
        ).sum()
    )
    assert (
        (result_pdf.case_kind == "missing") == result_pdf.temperature_2m_mean.isna()
    ).all()
    assert result_pdf.estimated_mean_celsius.between(
        result_pdf.temperature_2m_min, result_pdf.temperature_2m_max
    ).all()
    midpoint = (result_pdf.temperature_2m_min + result_pdf.temperature_2m_max) / 2
    estimates = (result_pdf.estimated_mean_celsius, midpoint)
    model_mae, midpoint_mae = (
        (estimate - result_pdf.temperature_2m_mean).abs().mean()
        for estimate in estimates
    )
    assert len(result_pdf) < 1000 or model_mae < 0.75 * midpoint_mae


@pytest.mark.parametrize(
    "model, hidden",
    [
        (forecasts.next_day_temperature, MEASURES),
        (forecasts.rain_tomorrow, MEASURES),
        (forecasts.missing_mean_temperature, ["temperature_2m_mean"]),
    ],
)
def test_predictions_have_no_target_or_future_data_leakage(
    spark, awkward_dir, model, hidden
):
    silver_df = to_silver(Dataset(spark, awkward_dir).readings())
    probe_date = date(2025, 7, 4)
    perturbation = F.when(F.col("weather_date") >= probe_date, 7).otherwise(0)
    perturbed_df = silver_df.withColumns(
        {name: F.col(name) + perturbation for name in hidden}
    )
    up_to_probe_date = F.col("weather_date") <= probe_date
    expected_df, actual_df = (
        model(df, CUTOFF).predictions.where(up_to_probe_date)
        for df in (silver_df, perturbed_df)
    )
    compared_cols = [*expected_df.columns[:2], expected_df.columns[-1]]
    assert_same_rows(expected_df.select(compared_cols), actual_df.select(compared_cols))


@pytest.mark.parametrize(
    "model, naive",
    [
        (forecasts.next_day_temperature, 25.0),
        (forecasts.rain_tomorrow, 0.5),
        (forecasts.missing_mean_temperature, 25.0),
    ],
)
def test_models_fall_back_to_naive_baseline_without_training_data(spark, model, naive):
    backtest = model(make_silver_df(make_reading(on=300), make_reading(on=301)), CUTOFF)
    assert {row[-1] for row in to_tuples(backtest.predictions)} == {naive}
    assert len(set(backtest.scores.first())) == 1


def test_climate_zone_clusters_are_compact_and_converged(spark, sample_dir):
    zones_df = analytics.climate_zones(spark, sample_dir)
    complete_pdf = load_finite_silver(sample_dir).dropna(
        subset=["temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max"]
    )
    expected = [
        (
            location_id,
            location_pdf.temperature_2m_mean.mean(),
            location_pdf.temperature_2m_mean.std(ddof=0),
            location_pdf.precipitation_sum.mean(),
            location_pdf.wind_speed_10m_max.mean(),
        )
        for location_id, location_pdf in complete_pdf.groupby("location_id")
        if len(location_pdf) >= 300
    ]
    assert_same_rows(zones_df.drop("zone_id"), expected)

    zones_pdf = zones_df.toArrow().to_pandas()
    features = zones_pdf.iloc[:, 1:5]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (
            scaled_features.values[:, None]
            - scaled_features.groupby(zones_pdf.zone_id).mean().values
        )
        ** 2
    ).sum(axis=2)
    assert set(zones_pdf.zone_id) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == zones_pdf.zone_id).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.65 * scaled_features.size


@pytest.mark.parametrize(
    "temperatures, zones", [([], 0), ([20.0], 1), ([20.0, 20.0, 30.0], 2)]
)
def test_clustering_handles_fewer_distinct_points_than_zones(
    spark, temperatures, zones
):
    silver_df = make_silver_df(
        *(
            make_reading(str(index), temperature_2m_mean=value)
            for index, value in enumerate(temperatures)
        )
    )
    assert (
        len(
            {
                row.zone_id
                for row in cluster_climate_zones(
                    silver_df, min_days=1, starts=1
                ).collect()
            }
        )
        == zones
    )


def test_injected_shifts_are_detected_at_affected_sites_and_corrected(spark, tmp_path):
    rng = np.random.default_rng(3)
    days = np.arange(500)
    regional_signal = (
        22 + 6 * np.cos(days / 58) + rng.normal(0, 2, len(days)) + 3 * (days > 250)
    )
    ground_truth = {
        f"s{index}": regional_signal + index + rng.normal(0, 0.6, len(days))
        for index in range(8)
    }
    injected_errors = {
        "s0": 2.0 * (days >= 200),
        "s3": -1.5 * ((days >= 120) & (days < 380)),
        "s5": 25.0 * (days % 90 == 7),
    }
    rows = [
        make_reading(site, int(day_number), temperature_2m_mean=value)
        for site, values in ground_truth.items()
        for day_number, value in zip(days, values + injected_errors.get(site, 0))
        if rng.random() > 0.1
    ]
    rows += make_daily_series("temperature_2m_mean", 5.0 * (days > 99), "remote")
    sites = [
        *(location(site, -20 - index / 20) for index, site in enumerate(ground_truth)),
        location("remote", 40.0),
    ]
    data_dir = write_tables(
        tmp_path, {"weather_readings": rows, "weather_locations": sites}
    )

    shifts = sorted(to_tuples(analytics.temperature_shifts(spark, data_dir)))
    assert [site for site, *_ in shifts] == ["s0", "s3", "s3"]
    for (_, shift_date, shift_size, _), (expected_day, expected_size) in zip(
        shifts, [(200, 2.0), (120, -1.5), (380, 1.5)]
    ):
        assert abs(
            (shift_date - day(expected_day)).days
        ) <= 5 and shift_size == pytest.approx(expected_size, abs=0.25)

    corrected_pdf = (
        analytics.homogenize_temperature_series(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("location_id")
    )
    assert len(corrected_pdf) == len(rows)
    assert (corrected_pdf.drop(["s0", "s3"]).adjustment_celsius == 0).all()
    site_pdf = corrected_pdf.loc["s3"]
    expected_celsius = ground_truth["s3"][
        [(weather_date - day(0)).days for weather_date in site_pdf.weather_date]
    ]
    assert np.abs(site_pdf.homogenized_celsius - expected_celsius).mean() < 0.15


def test_approx_state_quantiles_are_within_rank_tolerance(spark, folder):
    measures = ["temperature_2m_max", "precipitation_sum", "wind_speed_10m_max"]
    groups = {}
    for *key, value in (
        load_finite_silver(folder)
        .melt(["state", "country"], measures)
        .dropna(subset="value")
        .values
    ):
        groups.setdefault(tuple(key), []).append(value)
    result = to_tuples(analytics.approx_state_quantiles(spark, folder))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for *key, count, p50, p90, p99 in result:
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = np.flatnonzero(np.sort(groups[tuple(key)]) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_counts = run_sql(
        "select coalesce(strftime(ingested_at, '%Y-%m'), 'all'), count(*), count(distinct location_id),"
        " count(distinct (location_id, weather_date)) from weather_readings"
        " where columns(['location_id', 'weather_date', 'ingested_at']) is not null"
        " group by rollup (strftime(ingested_at, '%Y-%m'))",
        folder,
    )
    approx_counts = sorted(
        to_tuples(monitoring.approx_distinct_coverage(spark, folder))
    )
    for actual, expected in zip(
        approx_counts, sorted(to_tuples(exact_counts)), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03, abs=2
        )


def test_approx_most_refetched_finds_all_heavy_hitters(spark, folder):
    exact_counts = run_sql(
        "select date_trunc('month', ingested_at)::date as month, location_id, count(*),"
        " (sum(count(*)) over (partition by month))::bigint from weather_readings"
        " where location_id is not null and ingested_at is not null group by month, location_id",
        folder,
    )
    heavy_hitters = {
        (month, location_id): counts
        for month, location_id, *counts in to_tuples(
            monitoring.approx_most_refetched(spark, folder)
        )
    }
    for month, location_id, row_count, month_total in to_tuples(exact_counts):
        if (month, location_id) in heavy_hitters:
            assert row_count >= 0.01 * month_total
            assert heavy_hitters.pop((month, location_id)) == [
                month_total,
                pytest.approx(row_count, abs=0.01 * month_total),
            ]
        else:
            assert row_count < 0.02 * month_total
    assert not heavy_hitters
