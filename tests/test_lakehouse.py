"""Tests for writing and reading catalog tables."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from isohyet.sources import filesystem
from isohyet.sources.scratch import materialize, staged
from isohyet.sources.tables import SILVER
from tests.builders import day, make_reading, make_silver_df
from tests.comparison import assert_same_rows, list_data_files

UNPARTITIONED = replace(SILVER, partitioning=())


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_all_rows_and_enforces_declared_schema(
    lakehouse, table_format
):
    lakehouse = replace(lakehouse, table_format=table_format)
    lakehouse.replace(SILVER, make_silver_df(make_reading(on=1), make_reading(on=40)))
    df = make_silver_df(make_reading("b", 40))
    stored_df = lakehouse.replace(SILVER, df.select(*reversed(df.columns)))
    assert stored_df.dtypes == list(SILVER.columns.items())
    assert_same_rows(stored_df, df)
    assert all(
        name.endswith(table_format)
        for name, _ in list_data_files(lakehouse.folder(SILVER))
    )


@pytest.mark.parametrize(
    "table, write",
    [(SILVER, "replace_partitions"), (SILVER, "replace"), (UNPARTITIONED, "replace")],
)
def test_failed_write_preserves_existing_rows(lakehouse, table, write):
    df = make_silver_df(make_reading(on=1), make_reading(on=40))
    lakehouse.replace(table, df)
    failing_expr = F.when(
        F.col("weather_date") == day(40), F.raise_error("made to fail")
    ).otherwise("Changed")
    with pytest.raises(Exception, match="made to fail"):
        getattr(lakehouse, write)(
            table, lakehouse.read(table).withColumn("city", failing_expr)
        )
    assert_same_rows(lakehouse.read(table), df)


@pytest.mark.parametrize("table", [SILVER, UNPARTITIONED])
def test_replace_with_empty_dataframe_clears_table(lakehouse, table):
    lakehouse.replace(table, make_silver_df(make_reading()))
    assert lakehouse.replace(table, make_silver_df()).isEmpty()


def test_bucket_count_changes_only_on_full_overwrite(lakehouse):
    def get_bucket_counts():
        return {
            row.location_bucket.rpartition("-")[2]
            for row in lakehouse.read_stored(SILVER).collect()
        }

    reconfigured_lakehouse = replace(lakehouse, location_buckets=7)
    lakehouse.replace(SILVER, make_silver_df(make_reading(on=1)))
    reconfigured_lakehouse.replace_partitions(
        SILVER, make_silver_df(make_reading(on=40))
    )
    assert get_bucket_counts() == {str(lakehouse.location_buckets)}
    reconfigured_lakehouse.replace(SILVER, make_silver_df(make_reading(on=1)))
    assert get_bucket_counts() == {"7"}


def test_table_is_reregistered_after_drop_from_catalog(spark, lakehouse):
    lakehouse.replace(SILVER, make_silver_df(make_reading(on=1)))
    spark.sql(f"DROP TABLE {lakehouse.name(SILVER)}")
    lakehouse.replace_partitions(SILVER, make_silver_df(make_reading(on=40)))
    spark.sql(f"DROP TABLE {lakehouse.name(SILVER)}")
    assert_same_rows(
        lakehouse.read(SILVER), make_silver_df(make_reading(on=1), make_reading(on=40))
    )


def test_relative_location_resolves_against_working_directory(lakehouse, tmp_path):
    replace(lakehouse, location=os.path.relpath(tmp_path / "my tables")).replace(
        SILVER, make_silver_df(make_reading())
    )
    assert list_data_files(tmp_path / "my tables")


def test_reading_missing_table_raises(lakehouse):
    with pytest.raises(AnalysisException):
        lakehouse.read(SILVER)


def test_intermediate_results_use_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1), "numbers").inputFiles()[0]
    )
    with staged(spark.range(1), "numbers") as staged_df:
        part_file = staged_df.inputFiles()[0]
        assert filesystem.exists(spark, part_file)
    assert not filesystem.exists(spark, part_file)
