"""Regression tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from isohyet.operators import gold
from isohyet.operators.bronze import to_bronze
from isohyet.operators.locations import join_locations
from isohyet.operators.silver import to_silver
from isohyet.queries.index import all_queries
from isohyet.sources.datasets import Dataset
from tests.builders import location, locations


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_silver_partially_deduplicates_before_its_only_shuffle(spark, sample_dir):
    plan = get_executed_plan(to_silver(Dataset(spark, sample_dir).readings()))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_gold_scan_prunes_unused_columns(spark, spark_setting, sample_dir):
    spark_setting("spark.sql.maxMetadataStringLength", "2000")
    scan = get_executed_plan(
        gold.daily_state(to_silver(Dataset(spark, sample_dir).readings()))
    ).partition("PushedFilters")[2]
    assert "IsNotNull(location_id)" in scan and "temperature_2m_mean" in scan
    assert not re.search("source_url|city|latitude|rain_sum", scan)


def test_json_is_parsed_once_per_row(spark, spark_setting, sample_dir):
    spark_setting("spark.sql.debug.maxToStringFields", "1000")
    bronze_df = to_bronze(Dataset(spark, sample_dir).raw_lines())
    for df in (bronze_df, all_queries()["explode_daily_measures"](spark, sample_dir)):
        assert get_executed_plan(df).count("from_json(") == 1


def test_location_join_splits_skewed_partition(spark, spark_setting):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    spark_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    spark_setting("spark.sql.shuffle.partitions", "32")
    location_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("string")
    )
    skewed_df = spark.range(30_000, numPartitions=8).select(
        location_id.alias("location_id"), F.rand(1).alias("value")
    )
    joined_df = join_locations(
        skewed_df, locations(*(location(str(index)) for index in range(500)))
    )
    assert len(joined_df.collect()) == 30_000 and "skew=true" in get_executed_plan(
        joined_df
    )


@pytest.mark.parametrize(
    "name, most_shuffles",
    [
        ("union_batches", 0),
        ("rank_versions", 1),
        ("silver_as_of", 1),
        ("rolling_weather", 2),
        ("heat_waves", 2),
        ("precipitation_spells", 2),
        ("stuck_value_runs", 2),
        ("annual_climate_indices", 2),
        ("location_attribute_history", 2),
        ("gridded_precipitation", 2),
        ("seasonal_temperature_fit", 2),
        ("year_over_year_change", 3),
    ],
)
def test_queries_stay_in_jvm_and_within_shuffle_limit(
    spark, sample_dir, name, most_shuffles
):
    plan = get_executed_plan(all_queries()[name](spark, sample_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
