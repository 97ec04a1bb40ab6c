"""Tests that row numbering is the same whether a group fits in one partition or spans many."""

import random

import pytest
from pyspark.sql import functions as F

from isohyet.operators import history
from isohyet.operators.ordering import (
    number_large_groups,
    number_small_groups,
    add_global_rank,
)
from tests.builders import NAN, column, make_df, make_reading, readings
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def many_slices(spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize(
    "keys, weight", [(["key"], None), (["key"], "weight"), ([], "weight")]
)
def test_large_group_numbering_matches_small_group_numbering(keys, weight):
    rng = random.Random(3)
    skewed_keys = ["hot"] * 8 + ["cold", None]
    rows = [
        {
            "key": rng.choice(skewed_keys),
            "at": index,
            "weight": rng.randint(1, 3),
            "note": index % 3 or None,
        }
        for index in range(300)
    ]
    df = make_df(rows, {"key": "string", "at": "int", "weight": "int", "note": "int"})
    args = (df, keys, [F.desc("at")], weight, "note")
    assert_same_rows(number_large_groups(*args), number_small_groups(*args))


def test_tied_rows_share_a_rank_and_leave_gaps():
    df = column([1.0, None, NAN, 2.0, NAN, 0.0, -0.0, None, 2.0], "double")
    ranked_df = add_global_rank(df, ["value"], [F.desc_nulls_last("value")], "rank")
    assert_same_rows(
        ranked_df,
        [(1, NAN)] * 2 + [(3, 2.0)] * 2 + [(5, 1.0)] + [(6, 0.0)] * 2 + [(8, None)] * 2,
    )


@pytest.mark.parametrize("operator", [history.ranked_versions, history.change_history])
def test_skewed_keys_use_large_group_path_with_same_result(operator):
    rng = random.Random(4)
    versions = [
        make_reading("hot", fetched=fetched, rain_sum=rng.choice([1.0, 1.0, NAN, None]))
        for fetched in range(200)
    ]
    duplicates = [make_reading("copied", ingested_at=None)] * 150
    df = readings(
        *versions,
        *duplicates,
        *(
            make_reading("cold", day_number, fetched)
            for day_number in range(20)
            for fetched in (30, 31)
        )
    )
    assert "Union" in operator(df, large_group_rows=50)._jdf.queryExecution().toString()
    assert_same_rows(operator(df, large_group_rows=50), operator(df))
