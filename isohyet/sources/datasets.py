"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.functions.dates import RAW_SUFFIX
from isohyet.session import size_tasks, apply_default_settings
from isohyet.sources import filesystem

# Explicit schemas avoid a schema inference job on each read. Other tables use the schema stored in their files.
INPUT_SCHEMAS = {
    "weather_readings": schemas.BRONZE,
    "api_responses": {"response_id": "bigint", **schemas.RESPONSE},
    "ingest_runs": {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "run_kind": "string",
        "days_back": "int",
    },
    "landing_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "line_text": "string",
    },
}


@dataclass(frozen=True)
class Dataset:
    """A snapshot of a deployment's input tables. Creating one tunes the session for highly compressed data."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_default_settings(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        reader = self.spark.read
        if name in INPUT_SCHEMAS:
            reader = reader.schema(schemas.to_ddl(INPUT_SCHEMAS[name]))
        return reader.parquet(filesystem.join(self.folder, f"{name}.parquet"))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing files and any added later."""
        self.size_tasks_for(name)
        reader = filesystem.stream_reader(self.spark).schema(
            schemas.to_ddl(INPUT_SCHEMAS[name])
        )
        # Streaming file sources require a folder or a glob, and a table may be a single file.
        return reader.parquet(filesystem.glob_in(self.folder, f"{{{name}.parquet}}"))

    def size_tasks_for(self, *table_names: str) -> None:
        """Scale the session's parallelism to the combined on-disk size of the given tables."""
        paths = (
            filesystem.join(self.folder, f"{name}.parquet") for name in table_names
        )
        size_tasks(
            self.spark, sum(filesystem.stored_bytes(self.spark, path) for path in paths)
        )

    def readings(self) -> DataFrame:
        """Return the historical readings, in the bronze schema."""
        self.size_tasks_for("weather_readings")
        return self.table("weather_readings")

    def legacy_readings(self) -> DataFrame:
        """Return the readings from a legacy job that used a different set of variables."""
        return self.table("legacy_readings")

    def locations(self) -> DataFrame:
        """Return the currently monitored locations."""
        return self.table("weather_locations")

    def runs(self) -> DataFrame:
        """Return the schedule of ingestion runs."""
        return self.table("ingest_runs")

    def responses(self) -> DataFrame:
        """Return the recorded weather API responses."""
        return self.table("api_responses")

    def landing_lines(self) -> DataFrame:
        """Return the contents of the landing folder, one row per line."""
        return self.table("landing_lines")

    def raw_lines(self) -> DataFrame:
        """Return the landing lines that belong to completed raw files."""
        return self.landing_lines().filter(F.col("file_name").endswith(RAW_SUFFIX))
