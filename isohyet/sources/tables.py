"""Bronze, silver and gold table definitions: names, schemas and partitioning."""

from dataclasses import dataclass

from isohyet import schemas
from isohyet.schemas import Schema

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Partitioning:
    """A partition column, derived from a SQL expression and stored after the declared columns."""

    column: str
    sql_type: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A lakehouse table definition: its layer, name, declared columns and partitioning.

    Tables in the same ``family`` share a parent directory and partitioning, so a single write can populate them all.
    """

    layer: str
    name: str
    columns: Schema
    partitioning: tuple[Partitioning, ...] = ()
    family: str | None = None

    @property
    def partition_columns(self) -> Schema:
        """The partition columns, outermost first."""
        return {spec.column: spec.sql_type for spec in self.partitioning}

    @property
    def stored_columns(self) -> Schema:
        """The declared columns, followed by the partition columns."""
        return {**self.columns, **self.partition_columns}


# A daily run updates 31 days, or about two monthly partitions, regardless of how much history is stored.
BY_MONTH = Partitioning("weather_month", "date", "trunc(weather_date, 'month')")
# A backfill updates many months for a few locations. Values such as 3-of-16 encode the table's bucket count.
BY_LOCATION = Partitioning(
    "location_bucket", "string", "concat(pmod(xxhash64(location_id), {n}), '-of-{n}')"
)
# One partition per load makes loads idempotent: a rerun overwrites its rows instead of duplicating them.
BY_LOAD = Partitioning("load_id", "string", "load_id")
# The same holds for each raw part file, regardless of which job loads it or how a stream splits its micro-batches.
BY_FILE = (
    Partitioning("file_name", "string", "file_name"),
    Partitioning("piece", "string", "piece"),
)

BRONZE = Table(
    "bronze", "bronze_daily_weather", schemas.BRONZE, BY_FILE, "loaded_lines"
)
QUARANTINE = Table(
    "bronze",
    "quarantined_lines",
    {"reason": "string", "line_text": "string"},
    BY_FILE,
    "loaded_lines",
)

# Readings from rolled-back batches, stored as one load per rollback.
WITHDRAWN = Table("bronze", "withdrawn_readings", schemas.BRONZE, (BY_LOAD,))

LOCATIONS = Table(
    "silver",
    "weather_locations",
    {
        **schemas.LOCATION,
        "coordinate_status": "string",
        "same_spot_locations": "bigint",
    },
)
SILVER = Table(
    "silver", "silver_daily_weather", schemas.SILVER, (BY_MONTH, BY_LOCATION)
)

BY_CITY = Table("gold", "gold_weather_by_city", schemas.BY_CITY)
DAILY_STATE = Table(
    "gold", "gold_weather_daily_state", schemas.DAILY_STATE, (BY_MONTH,)
)

LAYER_TABLES = (BRONZE, SILVER, BY_CITY, DAILY_STATE)
