"""Tests that every query with a SQL equivalent returns the same rows as its reference SQL."""

import inspect
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from isohyet.queries import medallion, sql, streams
from isohyet.queries.index import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
# These long-running jobs are composed of steps that other queries already cover on the sample data.
LONG_JOBS = {
    name
    for name, query in QUERIES.items()
    if query.__module__ in (medallion.__name__, streams.__name__)
}
SAMPLE_DATA_QUERIES = sorted(
    set(sql.list_sql_queries()) - LONG_JOBS
    | {"medallion_refresh", "report_daily_state"}
)
RESUMABLE_QUERIES = sorted(
    name
    for name, query in QUERIES.items()
    if "workspace" in inspect.signature(query).parameters
)
NUM_MICRO_BATCHES = 3


@pytest.mark.parametrize(
    "name", sorted(set(sql.list_sql_queries()) - set(RESUMABLE_QUERIES))
)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), sql.load_statement(name), awkward_dir
    )


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_matches_sql_on_edge_case_data_appended_between_restarts(
    spark, awkward_dir, workspace, tmp_path, name
):
    for lookup_file in ("weather_locations.parquet", "ingest_runs.parquet"):
        shutil.copy(Path(awkward_dir, lookup_file), tmp_path)
    for batch_index in range(NUM_MICRO_BATCHES):
        for stream_source in ("weather_readings.parquet", "api_responses.parquet"):
            table = pq.read_table(Path(awkward_dir, stream_source))
            (tmp_path / stream_source).mkdir(exist_ok=True)
            pq.write_table(
                table[batch_index::NUM_MICRO_BATCHES],
                tmp_path / stream_source / f"delivery-{batch_index}.parquet",
            )
        result_df = QUERIES[name](spark, str(tmp_path), workspace)
    assert_matches_sql(result_df, sql.load_statement(name), awkward_dir)


@pytest.mark.parametrize("name", [*SAMPLE_DATA_QUERIES, "stream_latest_conditions"])
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sql.load_statement(name), sample_dir
    )
