"""Tests that jobs handle empty input tables, since a new deployment has no data yet."""

import pytest

from isohyet.queries import sql
from isohyet.queries.index import all_queries
from tests.awkward import write_tables
from tests.comparison import assert_matches_sql, to_tuples


@pytest.fixture
def empty_dir(tmp_path):
    return write_tables(tmp_path, {})


@pytest.mark.parametrize(
    "name", ["medallion_refresh", "silver_upsert", "batch_rollback", "measure_profile"]
)
def test_queries_match_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, empty_dir), sql.load_statement(name), empty_dir
    )


def test_overall_coverage_returns_row_of_zeros_on_empty_input(spark, empty_dir):
    assert to_tuples(all_queries()["approx_distinct_coverage"](spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]
