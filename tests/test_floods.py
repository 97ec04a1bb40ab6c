"""Tests that sort tasks stay bounded for a skewed location, even if one task reads all its rows. Data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.operators import silver
from isohyet.operators.ordering import first_rows
from isohyet.queries import analytics, monitoring
from tests.builders import make_arrow_table, day, make_reading, readings
from tests.comparison import assert_same_rows
from tests.test_task_sizes import largest_task

DAYS, TASK_ROWS = range(1, 22), 400
# Allow headroom because hash partitioning distributes a hot key's splits only roughly evenly.
MAX_ROWS_PER_TASK = 2.5 * TASK_ROWS


@pytest.fixture
def largest_sort(spark, monkeypatch):
    """Return a callable that reports the maximum input rows per task when selecting the latest versions."""
    captured_dfs = []
    monkeypatch.setattr(silver, "RANGE_ROWS", TASK_ROWS)
    monkeypatch.setattr(
        silver,
        "first_rows",
        lambda df, **kwargs: captured_dfs.append(df) or first_rows(df, **kwargs),
    )
    return lambda: max(map(largest_task, captured_dfs))


@pytest.fixture
def flooded_dir(tmp_path):
    """Write one row group dominated by outdated versions of one location, whose latest mean spikes on day 7."""
    outdated_rows = [
        make_reading("hot", day_number, version, temperature_2m_mean=-5.0)
        for day_number in DAYS
        for version in range(200)
    ]
    latest_rows = [
        make_reading(
            "hot", day_number, temperature_2m_mean=35.0 if day_number == 7 else 25.0
        )
        for day_number in DAYS
    ]
    other_rows = [make_reading("calm", day_number) for day_number in DAYS] + [
        make_reading(None),
        make_reading("hot", None),
    ]
    rows = [
        *outdated_rows,
        *latest_rows,
        *latest_rows,
        *other_rows,
        make_reading("hot", ingested_at=None, temperature_2m_mean=-5.0),
    ]
    pq.write_table(
        make_arrow_table(rows, schemas.BRONZE), tmp_path / "weather_readings.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "partitions", [{}, {"weather_month": day(1), "location_bucket": "0-of-1"}]
)
def test_versions_of_single_day_are_distributed_across_tasks(largest_sort, partitions):
    history_df = readings(
        *(make_reading(fetched=version) for version in range(4000)),
        make_reading("calm")
    ).coalesce(1)
    result_df = silver.to_silver(
        history_df.withColumns(
            {name: F.lit(value) for name, value in partitions.items()}
        )
    )
    assert largest_sort() <= MAX_ROWS_PER_TASK
    expected_df = readings(make_reading(fetched=3999), make_reading("calm"))
    assert_same_rows(
        result_df, silver.classify_precipitation(expected_df).select(*schemas.SILVER)
    )


def test_duplicates_from_many_partitions_are_not_shuffled_to_one_task(
    spark, largest_sort
):
    duplicates_df = (
        spark.range(4000, numPartitions=100)
        .crossJoin(F.broadcast(readings(make_reading())))
        .drop("id")
    )
    result_df = silver.to_silver(duplicates_df)
    assert largest_sort() <= MAX_ROWS_PER_TASK
    assert_same_rows(
        result_df,
        silver.classify_precipitation(readings(make_reading())).select(*schemas.SILVER),
    )


def test_implausible_readings_handles_skew(spark, flooded_dir, largest_sort):
    result_df = monitoring.implausible_readings(spark, flooded_dir)
    assert largest_sort() <= MAX_ROWS_PER_TASK
    violated_rules = ("mean_outside_range", "temperature_spike")
    assert_same_rows(
        result_df,
        [(day(7), "hot", rule, make_reading()["batch_id"]) for rule in violated_rules],
    )


def test_adjusted_state_temperature_handles_skew(spark, flooded_dir, largest_sort):
    adjusted_df = analytics.adjusted_state_temperature(spark, flooded_dir)
    assert largest_sort() <= MAX_ROWS_PER_TASK
    result_df = adjusted_df.select(
        "weather_date", "locations", F.round("adjusted_celsius", 6)
    )
    assert_same_rows(
        result_df,
        [
            (day(day_number), 2, 30.0 if day_number == 7 else 25.0)
            for day_number in DAYS
        ],
    )


def test_imputation_handles_skew(spark, flooded_dir, largest_sort):
    estimates_df = analytics.impute_mean_temperature(spark, flooded_dir, cutoff=day(7))
    assert largest_sort() <= MAX_ROWS_PER_TASK
    result_df = estimates_df.select(
        "location_id", "weather_date", "temperature_2m_mean", "estimated_mean_celsius"
    )
    means = {
        (location_id, day_number): 25.0
        for location_id in ("hot", "calm")
        for day_number in DAYS
        if day_number >= 7
    } | {("hot", 7): 35.0}
    assert_same_rows(
        result_df,
        [
            (location_id, day(day_number), mean, 25.0)
            for (location_id, day_number), mean in means.items()
        ],
    )
