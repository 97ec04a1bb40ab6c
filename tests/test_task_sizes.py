"""Tests that tasks are sized by row count regardless of session settings. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isohyet import session
from isohyet.climate import neighbor_checks, plausibility, series
from isohyet.models import day_levels, forecasts
from isohyet.operators import silver
from isohyet.operators.frames import create_local_df
from isohyet.plans import incremental, layers
from isohyet.queries import analytics
from tests.builders import day, make_reading, readings
from tests.comparison import assert_same_rows

SITES = [str(number) for number in range(300)]
DAYS = range(1, 22)
TASK_ROWS = 600
# Allow for skew: hash partitioning keeps each site's rows together, so partitions are only roughly balanced.
MAX_ROWS_PER_TASK = 1.25 * TASK_ROWS


@pytest.fixture
def history(spark, monkeypatch):
    """Return enough readings for many tasks in a single partition, heavily skewed toward one site.

    The latest reading for each site and day has a mean temperature equal to the day number.
    """
    monkeypatch.setattr(silver, "RANGE_ROWS", TASK_ROWS, raising=False)
    latest_rows = [
        make_reading(site, day_number, temperature_2m_mean=float(day_number))
        for site in SITES
        for day_number in DAYS
    ]
    stale_rows = [make_reading(site, 1, fetched=1) for site in SITES]
    hot_key_rows = [
        make_reading("0", day_number, fetched)
        for day_number in DAYS
        for fetched in range(150)
    ]
    return readings(
        *stale_rows,
        *latest_rows,
        *hot_key_rows,
        make_reading(None),
        make_reading(on=None),
    ).coalesce(1)


@pytest.fixture
def most_collected_days(monkeypatch):
    """Return a callable reporting the maximum number of daily rows any task collects into per-location series."""
    materialized_dfs = []
    original_materialize = day_levels.materialize
    monkeypatch.setattr(
        day_levels,
        "materialize",
        lambda rows, label: materialized_dfs.append(rows)
        or original_materialize(rows, label),
    )
    return lambda: largest_task(materialized_dfs[0].select(F.explode("days")))


def largest_task(rows) -> int:
    rows_by_partition = rows.select(
        F.spark_partition_id().alias("task"), F.struct("*").alias("row")
    ).groupBy("task")
    return max(
        len(partition.rows)
        for partition in rows_by_partition.agg(
            F.collect_list("row").alias("rows")
        ).collect()
    )


def test_merge_actions_are_assigned_in_bounded_tasks(lakehouse):
    layers.publish_silver(
        lakehouse,
        readings(
            *(
                make_reading(str(site), day_number)
                for site in range(300)
                for day_number in (1, 2, 3)
            )
        ),
    )
    updates_df = readings(
        *(
            make_reading(str(site), day_number, fetched=401)
            for site in range(300)
            for day_number in (3, 4)
        )
    )
    merged_df = incremental.merge_into_silver(lakehouse, updates_df, task_rows=100)
    assert largest_task(merged_df) <= 140
    assert_same_rows(
        merged_df.groupBy("merge_action").count(),
        [("kept", 600), ("updated", 300), ("inserted", 300)],
    )


def test_anomalies_are_detected_in_bounded_tasks(history):
    anomalies_df = series.anomalies(silver.to_silver(history))
    assert largest_task(anomalies_df) <= MAX_ROWS_PER_TASK
    expected = [
        (site, day(day_number), 21, day_number - 11.0)
        for site in SITES
        for day_number in DAYS
    ]
    assert_same_rows(
        anomalies_df.select(
            "location_id", "weather_date", "baseline_days", "anomaly_celsius"
        ),
        expected,
    )


def test_rule_violations_are_detected_in_bounded_tasks(history):
    violations_df = plausibility.find_rule_violations(silver.to_silver(history))
    assert largest_task(violations_df) <= MAX_ROWS_PER_TASK
    expected = [
        (site, day(day_number), "mean_outside_range")
        for site in SITES
        for day_number in range(1, 20)
    ]
    assert_same_rows(
        violations_df.select("location_id", "weather_date", "rule_name"), expected
    )


def test_day_levels_use_latest_records_deduplicated_in_bounded_tasks(history):
    silver_df = silver.to_silver(history)
    assert largest_task(silver_df) <= MAX_ROWS_PER_TASK
    levels_df = day_levels.adjusted_temperatures(silver_df)
    actual_df = levels_df.select(
        "weather_date", "locations", F.round("adjusted_celsius", 6)
    )
    assert_same_rows(
        actual_df,
        [(day(day_number), len(SITES), float(day_number)) for day_number in DAYS],
    )


def test_series_are_collected_in_bounded_tasks(
    spark, history, most_collected_days, tmp_path
):
    pq.write_table(history.toArrow(), tmp_path / "weather_readings.parquet")
    levels_df = analytics.adjusted_state_temperature(spark, str(tmp_path))
    assert most_collected_days() <= MAX_ROWS_PER_TASK
    actual_df = levels_df.select(
        "weather_date", "locations", F.round("adjusted_celsius", 6)
    )
    assert_same_rows(
        actual_df,
        [(day(day_number), len(SITES), float(day_number)) for day_number in DAYS],
    )


def test_series_from_date_partitioned_silver_are_collected_in_bounded_tasks(
    history, most_collected_days
):
    levels_df = day_levels.adjusted_temperatures(
        silver.to_silver(history).repartition(2, "weather_date")
    )
    assert most_collected_days() <= MAX_ROWS_PER_TASK
    actual_df = levels_df.select(
        "weather_date", "locations", F.round("adjusted_celsius", 6)
    )
    assert_same_rows(
        actual_df,
        [(day(day_number), len(SITES), float(day_number)) for day_number in DAYS],
    )


def test_imputation_samples_are_built_in_bounded_tasks(history, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        forecasts, "materialize", lambda rows, _: captured_dfs.append(rows) or rows
    )
    predictions_df = forecasts.missing_mean_temperature(
        silver.to_silver(history), day(21)
    ).predictions
    assert largest_task(captured_dfs[0]) <= MAX_ROWS_PER_TASK
    assert_same_rows(
        predictions_df.select("location_id", "temperature_2m_mean"),
        [(site, 21.0) for site in SITES],
    )


def test_imputation_scans_in_bounded_tasks_when_session_allows_large_splits(
    spark, history, monkeypatch, tmp_path
):
    parquet_path = tmp_path / "weather_readings.parquet"
    arrow_table = history.toArrow()
    scanned_dfs = []
    pq.write_table(arrow_table, parquet_path, row_group_size=TASK_ROWS // 10)
    monkeypatch.setattr(
        session,
        "SCAN_BYTES",
        parquet_path.stat().st_size * (TASK_ROWS // 2) // len(arrow_table),
        raising=False,
    )
    monkeypatch.setattr(
        analytics,
        "to_silver",
        lambda rows: scanned_dfs.append(rows) or silver.to_silver(rows),
    )
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    new_session.conf.set("spark.sql.files.openCostInBytes", "0")
    new_session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    imputed_df = analytics.impute_mean_temperature(
        new_session, str(tmp_path), cutoff=day(21)
    )
    assert largest_task(scanned_dfs[0]) <= MAX_ROWS_PER_TASK
    assert_same_rows(
        imputed_df.select("location_id", "temperature_2m_mean"),
        [(site, 21.0) for site in SITES],
    )
    assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


@pytest.mark.parametrize(
    "chosen, least_splits",
    [
        ({}, None),
        ({"maxPartitionBytes": "128m"}, "1024"),
        ({"maxPartitionBytes": "128m", "minPartitionNum": "5000"}, "5000"),
    ],
)
def test_min_partition_num_increases_only_for_large_splits_and_never_decreases(
    spark, chosen, least_splits
):
    new_session = session.apply_default_settings(
        spark.newSession(),
        {f"spark.sql.files.{name}": value for name, value in chosen.items()},
    )
    for input_bytes in (2**34, 2**32, 0):
        session.size_tasks(new_session, input_bytes)
        assert (
            new_session.conf.get("spark.sql.files.minPartitionNum", None)
            == least_splits
        )


def test_daily_rows_are_partially_aggregated_by_month_before_shuffle(spark, history):
    neighbors_df = create_local_df(
        spark,
        [("0", 1, "1")],
        "location_id string, neighbor_rank int, neighbor_id string",
    )
    silver_df = silver.to_silver(history)
    plan = (
        neighbor_checks.detect_level_shifts(silver_df, neighbors_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    dedup_to_partial_agg_plan = plan.partition("partial_sum(")[2].partition(
        "WindowGroupLimit"
    )[0]
    assert (
        "row_number()" in dedup_to_partial_agg_plan
        and "Exchange" not in dedup_to_partial_agg_plan
    )
    monthly_df = neighbor_checks._collect_monthly_neighbor_series(
        silver_df, neighbors_df
    ).select("neighbor_rank", "temperatures", "normal")
    assert sorted(monthly_df.collect()) == [
        (rank, [*DAYS, *[None] * 10], 11.0) for rank in (0, 1)
    ]
