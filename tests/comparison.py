"""Helpers for comparing Spark results with expected rows, DuckDB queries and full rebuilds."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from isohyet.operators import gold
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.tables import BY_CITY, DAILY_STATE, SILVER
from tests.builders import make_silver_df

INPUT_TABLES = (
    "weather_locations",
    "ingest_runs",
    "api_responses",
    "landing_lines",
    "weather_readings",
    "legacy_readings",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            # Materialize first: Parquet statistics exclude NaN, so predicate pushdown could skip those rows.
            connection.execute(
                f"create table {name} as from read_parquet(?)",
                [f"{data_dir}/{name}.parquet"],
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error does not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and treating NaNs as equal."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, to_tuples(expected))


def assert_matches_full_rebuild(
    lakehouse: Lakehouse, readings: Iterable[Mapping]
) -> None:
    """Assert that the stored silver and gold tables match a full rebuild from ``readings``."""
    expected_silver_df = make_silver_df(*readings)
    assert_same_rows(lakehouse.read(SILVER), expected_silver_df)
    assert_same_rows(
        lakehouse.read(BY_CITY), gold.summarize_by_city(expected_silver_df)
    )
    assert_same_rows(lakehouse.read(DAILY_STATE), gold.daily_state(expected_silver_df))


def list_data_files(data_dir: str | Path) -> set[tuple[str, int]]:
    """Return the relative path and modification time of each data file under a local directory."""
    return {
        (str(path.relative_to(data_dir)), path.stat().st_mtime_ns)
        for path in Path(data_dir).rglob("part-*")
    }
