"""Builders for synthetic test data. Each has simple defaults, so tests override only the relevant fields."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from isohyet import schemas
from isohyet.operators.silver import to_silver
from isohyet.sources.datasets import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=number - 1)


def make_timestamp(number: int, **offset) -> datetime:
    return datetime.combine(day(number), datetime.min.time()) + timedelta(**offset)


def location(
    location_id: str = "a", latitude=-20.0, longitude=-45.0, **changes
) -> dict:
    defaults = {"city": f"City {location_id}", "state": "SP", "country": "BR"}
    return {
        "location_id": location_id,
        **defaults,
        "latitude": latitude,
        "longitude": longitude,
        **changes,
    }


def make_reading(
    location_id: str | None = "a", on: int | None = 1, fetched: int = 400, **changes
) -> dict:
    return {
        "weather_date": None if on is None else day(on),
        **location(location_id),
        **dict(zip(schemas.MEASURES, (30.0, 20.0, 25.0, 0.0, 0.0, 10.0))),
        "source": "weather-archive",
        "source_url": "https://weather.example/",
        "ingested_at": make_timestamp(fetched),
        "batch_id": f"{make_timestamp(fetched):%Y%m%d%H%M%S}",
        **changes,
    }


def run(run_id: int = 1, started_at: datetime | None = None, **changes) -> dict:
    start_time = started_at or make_timestamp(40 + run_id)
    return {
        "run_id": run_id,
        "started_at": start_time,
        "run_kind": "scheduled",
        "days_back": 30,
        **changes,
    }


def make_response_body(days: Iterable[int] = (1, 2), **daily_arrays) -> str:
    dates = [day(number).isoformat() for number in days]
    return json.dumps(
        {
            "daily": {
                "time": dates,
                **{name: [1.5] * len(dates) for name in schemas.MEASURES},
                **daily_arrays,
            }
        }
    )


def make_response(
    response_id: int = 1, run_id: int = 1, location_id: str = "a", **changes
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run_id,
        "location_id": location_id,
        "request_url": "https://weather.example/",
        "fetched_at": make_timestamp(40 + run_id, seconds=response_id),
        "http_status": 200,
        "response_body": make_response_body(),
        **changes,
    }


def raw_line(row: Mapping | None = None, **fields) -> str:
    """Serialize a reading as a raw JSON line, applying ``fields`` as overrides without renaming them."""
    record = {
        schemas.RAW_NAMES.get(name, name): value
        for name, value in (row or make_reading()).items()
    }
    return json.dumps(record | fields, default=lambda value: value.isoformat())


def make_landing_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build one ``landing_lines`` row per line. The first file lands on day 1, the second on day 2, and so on."""
    rows = [
        (name, make_timestamp(index), line)
        for index, (name, file_lines) in enumerate(files.items(), 1)
        for line in file_lines
    ]
    return [
        dict(zip(INPUT_SCHEMAS["landing_lines"], (3 * index, *row)))
        for index, row in enumerate(rows)
    ]


def make_arrow_table(rows: Iterable[Mapping], schema: schemas.Schema) -> pa.Table:
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(rows: Iterable[Mapping], schema: schemas.Schema) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, schema), schemas.to_ddl(schema)
    )


def column(values: Iterable, sql_type: str) -> DataFrame:
    return make_df(({"value": value} for value in values), {"value": sql_type})


def readings(*rows: Mapping) -> DataFrame:
    return make_df(rows, schemas.BRONZE)


def make_silver_df(*rows: Mapping) -> DataFrame:
    return to_silver(readings(*rows))


def make_daily_series(
    measure: str,
    values: Iterable,
    location_id: str = "a",
    first_day: int = 1,
    **changes,
) -> list[dict]:
    """Build readings for consecutive days from the values of one measure. A value of ``...`` skips that day."""
    daily_values = enumerate(values, first_day)
    return [
        make_reading(location_id, day_number, **{measure: value}, **changes)
        for day_number, value in daily_values
        if value is not ...
    ]


def locations(*rows: Mapping) -> DataFrame:
    return make_df(rows, schemas.LOCATION)


def runs(*rows: Mapping) -> DataFrame:
    return make_df(rows, INPUT_SCHEMAS["ingest_runs"])


def responses(*rows: Mapping) -> DataFrame:
    return make_df(rows, INPUT_SCHEMAS["api_responses"])


def lines(files: Mapping[str, Iterable[str]]) -> DataFrame:
    return make_df(make_landing_line_rows(files), INPUT_SCHEMAS["landing_lines"])
