"""Small input tables covering edge cases. All data is synthetic and deliberately corrupted."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from isohyet import schemas
from isohyet.sources.datasets import INPUT_SCHEMAS
from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    make_response_body,
    make_landing_line_rows,
    location,
    make_timestamp,
    raw_line,
    make_reading,
    make_response,
    run,
)

# 02:30 does not exist on this day in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 120000)

LEGACY_SCHEMA = {
    **{
        name: schemas.BRONZE[name]
        for name in ("location_id", "weather_date", "precipitation_sum", "city")
    },
    "wind_gusts_10m_max": "double",
    **schemas.VERSION_SCHEMA,
}

LOCATIONS = [
    location("a"),
    location("A"),
    location("a ", -20.01, state=None),
    location("", -20.2, city="", state="", country=None),
    location("são 'x' \"y\"", -20.3, -45.3, city="São Paulo"),
    location("east", 10.0, 179.99, state="É"),
    location("west", 10.01, -180.0, state="𝒜", city="São Paulo"),
    location("pole", 89.8, 12.0, state=None, country=None),
    location("zero", -0.0, 0.0004, country="XX"),
    location("nowhere", None, NAN),
    location("beyond", 91.0, INF),
]


def _make_readings(rng: random.Random) -> list[dict]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, NAN, INF, -INF, -0.1, 99.0])
            if rng.random() < 0.01
            else value
        )

    rows = []
    for index, location_row in enumerate([*LOCATIONS, location("unlisted")]):
        for day_number in range(-400 if index < 5 else 150, 200 - 3 * index):
            for version in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                mean_temp = round(rng.gauss(22, 3) + 6 * (day_number % 50 < 4), 1)
                rain = rng.choice([0.0, 0.0, 0.0, 4.9, 5.0, 19.9, 20.0, 33.3])
                values = (
                    mean_temp + 5,
                    mean_temp - 5,
                    mean_temp,
                    rain,
                    rain,
                    float(day_number // 7),
                )
                measures = dict(zip(schemas.MEASURES, map(maybe_corrupt, values)))
                row = (
                    make_reading(on=day_number, fetched=day_number + 2 + version)
                    | location_row
                    | measures
                )
                if rng.random() < 0.03:
                    row |= rng.choice(
                        [
                            {"city": "Renamed"},
                            {"state": "RJ"},
                            {"state": None},
                            {"latitude": NAN},
                        ]
                    )
                if rng.random() < 0.05:
                    row[rng.choice(schemas.VERSION)] = None
                rows += [row] * rng.choice([1] * 20 + [3])
    null_key_rows = [
        make_reading(None),
        make_reading(None),
        make_reading(on=None),
        dict.fromkeys(schemas.BRONZE),
    ]
    rows += [
        *null_key_rows,
        make_reading(on=-30000, ingested_at=DST_GAP_TIMESTAMP),
        make_reading(on=900, ingested_at=None, batch_id=None),
    ]
    rng.shuffle(rows)
    return rows


def _make_landing_files() -> dict[str, list[str]]:
    revised_lines = [
        raw_line(make_reading("a", day_number, 500, state="MG", precipitation_sum=NAN))
        for day_number in range(190, 210)
    ]
    return {
        "first.jsonl": revised_lines,
        "copy of first+%41=[x]*:.jsonl": ["", *reversed(revised_lines)],
        "_hidden.jsonl": [
            raw_line(
                make_reading("new", 5),
                _ingested_at="2025-03-09T02:30:00-03:00",
                _batch_id=7,
            )
            + "\r"
        ],
        "late.jsonl": [
            raw_line(
                make_reading("A", day_number, -500, temperature_2m_mean=-40.0),
                rain_sum="2.5",
            )
            for day_number in range(20)
        ],
        "blank.jsonl": ["", " \t"],
        "broken.jsonl": [
            raw_line()[:50],
            raw_line() + " trailing",
            "[1]",
            "null",
            "{}",
            raw_line(
                time="2025-02-30",
                rain_sum="27,5",
                latitude=True,
                _ingested_at="2025-01-01",
                extra={"x": [1]},
            ),
            raw_line(make_reading(None, 3)),
        ],
        "unfinished.jsonl.tmp": [raw_line(make_reading("never"))],
        "upper.JSONL": revised_lines,
    }


def _make_responses() -> list[dict]:
    usable_bodies = [
        make_response_body(range(195, 205)),
        make_response_body([1, 2], rain_sum=[None, 3], sunshine_hours=[1e2, 0.5]),
        make_response_body(time=["2025-13-01", None]),
        '{"daily": {"rain_sum": [1.0]}}',
        '{"daily": {}}',
        '{"daily": null}',
        '{\n"Daily": 1}',
        make_response_body([]),
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        '{"daily": 5}',
        make_response_body() + "x",
        make_response_body(rain_sum=[1.0]),
        make_response_body(rain_sum=["1", "2"]),
    ]
    rows = [
        *({"run_id": 1, "response_body": body} for body in usable_bodies),
        {"run_id": 1, "location_id": "unlisted", "http_status": 500},
        *(
            {"run_id": 2, "location_id": "A", "response_body": body}
            for body in [*malformed_bodies, make_response_body([300])]
        ),
        *(
            {
                "run_id": 2,
                "http_status": None,
                "fetched_at": make_timestamp(42, minutes=minute),
            }
            for minute in (0, 10, 20, 31)
        ),
        *(
            {"run_id": 3, "location_id": location_row["location_id"]}
            for location_row in LOCATIONS
        ),
        {
            "run_id": 4,
            "location_id": "east",
            "response_body": make_response_body([2, 301]),
            "fetched_at": DST_GAP_TIMESTAMP,
        },
        {"run_id": 5, "response_body": "{}"},
        {"run_id": 99},
    ]
    return [make_response(response_id, **row) for response_id, row in enumerate(rows)]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name, schema in {
        **INPUT_SCHEMAS,
        "weather_locations": schemas.LOCATION,
        "legacy_readings": LEGACY_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables and return their directory."""
    weather_readings = _make_readings(random.Random(7))
    ingest_runs = [
        run(1),
        run(2, days_back=None),
        run(3, DST_GAP_TIMESTAMP),
        run(4, DST_GAP_TIMESTAMP),
        run(5, days_back=-3),
    ]
    ingest_runs += [
        run(run_id, make_timestamp(run_id), run_kind="manual", days_back=0)
        for run_id in range(100, 170, 3)
    ]
    tables = {
        "weather_locations": [*LOCATIONS, location("silent", 90.0, -100.0)],
        "ingest_runs": ingest_runs,
        "api_responses": _make_responses(),
        "landing_lines": make_landing_line_rows(_make_landing_files()),
        "weather_readings": weather_readings,
        "legacy_readings": [
            *weather_readings[:5],
            make_reading(batch_id="../x", city='São\n"', wind_gusts_10m_max=INF),
            {},
        ],
    }
    return write_tables(data_dir, tables)
