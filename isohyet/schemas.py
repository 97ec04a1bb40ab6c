"""Column names and types of every layer. A schema maps names to Spark SQL types, in column order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The daily variables requested from the weather API, in request order.
MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "wind_speed_10m_max",
)

# location_id comes first because Spark sorts on a prefix of the first key, and IDs are far more
# selective than dates.
DAY_KEY = ("location_id", "weather_date")
VERSION = ("ingested_at", "batch_id")
# A fetch returns each date once, so rows that match on these four columns are duplicates.
READING_KEY = (*DAY_KEY, *VERSION)
# The same columns, ordered so that rows from the same fetch sort together.
FETCH_ORDER = ("location_id", *VERSION, "weather_date")
REGION = ("state", "country")
LOCATION_ATTRIBUTES = ("city", *REGION, "latitude", "longitude")

LOCATION: Schema = {
    "location_id": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

RESPONSE: Schema = {
    "run_id": "bigint",
    "location_id": "string",
    "request_url": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "response_body": "string",
}

_MEASURE_TYPES = dict.fromkeys(MEASURES, "double")
_SOURCE_COLUMNS = {"source": "string", "source_url": "string"}
VERSION_SCHEMA: Schema = {"ingested_at": "timestamp_ntz", "batch_id": "string"}

RAW: Schema = {
    "time": "string",
    **_MEASURE_TYPES,
    **LOCATION,
    **_SOURCE_COLUMNS,
    "_ingested_at": "string",
    "_batch_id": "string",
}

# Maps typed column names to their raw field names in the landing files, where the two differ.
RAW_NAMES = {
    "weather_date": "time",
    "ingested_at": "_ingested_at",
    "batch_id": "_batch_id",
}

BRONZE: Schema = {
    "weather_date": "date",
    **LOCATION,
    **_MEASURE_TYPES,
    **_SOURCE_COLUMNS,
    **VERSION_SCHEMA,
}

SILVER: Schema = {
    "weather_date": "date",
    **LOCATION,
    **_MEASURE_TYPES,
    "precipitation_class": "string",
    **VERSION_SCHEMA,
}

BY_CITY: Schema = {
    "location_id": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "first_weather_date": "date",
    "last_weather_date": "date",
    "total_days": "bigint",
    "avg_temperature_celsius": "double",
    "max_temperature_celsius": "double",
    "min_temperature_celsius": "double",
    "total_precipitation_mm": "double",
    "avg_max_wind_speed_kmh": "double",
    "dry_days": "bigint",
    "heavy_rain_days": "bigint",
}

DAILY_STATE: Schema = {
    "weather_date": "date",
    "state": "string",
    "country": "string",
    "monitored_locations": "bigint",
    "avg_temperature_celsius": "double",
    "total_precipitation_mm": "double",
    "max_wind_speed_kmh": "double",
    "dry_locations": "bigint",
    "rainy_locations": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
