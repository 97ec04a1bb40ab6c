"""Full rebuilds and data quality checks for the bronze, silver and gold layers."""

from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from isohyet.functions.measures import PRECIPITATION_CLASSES
from isohyet.operators import gold
from isohyet.operators.bronze import is_valid_line, parse_for_loading
from isohyet.operators.frames import union_by_name
from isohyet.operators.quality import AcceptedValues, NotNull, Rule, Unique
from isohyet.operators.silver import to_silver
from isohyet.plans.concurrency import run_concurrently
from isohyet.sources import landing
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.tables import (
    BRONZE,
    BY_CITY,
    BY_MONTH,
    DAILY_STATE,
    LAYER_TABLES,
    QUARANTINE,
    SILVER,
    WITHDRAWN,
    Partitioning,
    Table,
)

REPLACED = "replaced"
FAILED = "failed"
SKIPPED = "skipped"
# Placeholder partition value for readings that did not come from a raw file.
_IMPORTED_HISTORY = "adopted-history"
_INVALID_LINE_MESSAGE = "A strict load met an unsound line"

# Monthly totals, about 1/30 of silver's row count. Incremental jobs merge them to build the by-city table.
CITY_MONTHS = Table(
    "gold",
    "city_month_totals",
    gold.CITY_TOTALS,
    (Partitioning(BY_MONTH.column, "date", "trunc(first_weather_date, 'month')"),),
)

LAYER_RULES: Sequence[Rule] = (
    NotNull(BRONZE.name, "weather_date"),
    NotNull(BRONZE.name, "location_id"),
    NotNull(BRONZE.name, "batch_id"),
    NotNull(SILVER.name, "weather_date"),
    NotNull(SILVER.name, "location_id"),
    AcceptedValues(SILVER.name, "precipitation_class", PRECIPITATION_CLASSES),
    NotNull(BY_CITY.name, "location_id"),
    Unique(BY_CITY.name, "location_id"),
    NotNull(DAILY_STATE.name, "weather_date"),
    NotNull(DAILY_STATE.name, "state"),
)


class InvalidLinesError(ValueError):
    """Raised when a strict load encounters a line that cannot be parsed or cast."""


class ChecksFailedError(RuntimeError):
    """Raised when data quality checks fail. ``failed`` holds the report rows of the failed checks."""

    def __init__(self, failed: Sequence[Row]):
        self.failed = failed
        descriptions = (
            f"{row.check_name} on {row.table_name}.{row.column_name} ({row.failures})"
            for row in failed
        )
        super().__init__("Failed checks: " + ", ".join(descriptions))


class BuildFailedError(RuntimeError):
    """Raised when a table build fails. ``statuses`` maps each table name to replaced, failed or skipped."""

    def __init__(self, statuses: Mapping[str, str]):
        self.statuses = statuses
        super().__init__(
            "The rebuild failed: "
            + ", ".join(f"{name} {status}" for name, status in statuses.items())
        )


def publish_bronze(
    lakehouse: Lakehouse, landing_folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite bronze with all valid raw lines and the quarantine with the invalid ones, in a single write.

    With ``strict``, any invalid line raises ``InvalidLinesError``. In that case bronze is left unchanged and only
    the quarantine is overwritten.
    """
    parsed = parse_for_loading(landing.read_lines(lakehouse.spark, landing_folder))
    is_valid = (
        F.when(is_valid_line(), True).otherwise(F.raise_error(_INVALID_LINE_MESSAGE))
        if strict
        else is_valid_line()
    )
    try:
        lakehouse.split_into(parsed, is_valid, (BRONZE, QUARANTINE), whole=True)
    except PySparkException as exc:
        if not strict or _INVALID_LINE_MESSAGE not in str(exc):
            raise
        lakehouse.replace(QUARANTINE, parsed.filter(~is_valid_line()))
        example = lakehouse.read_stored(QUARANTINE).first()
        raise InvalidLinesError(
            f"{example.file_name}: {example.reason}. See {lakehouse.name(QUARANTINE)}."
        ) from None
    return lakehouse.read(BRONZE)


def replace_bronze(lakehouse: Lakehouse, readings: DataFrame) -> DataFrame:
    """Overwrite the entire bronze table with the given readings."""
    return lakehouse.replace(BRONZE, with_bronze_partition_columns(readings))


def with_bronze_partition_columns(readings: DataFrame) -> DataFrame:
    """Add any missing bronze partition columns, filled with a placeholder value."""
    missing_columns = [
        column for column in BRONZE.partition_columns if column not in readings.columns
    ]
    return readings.withColumns(
        dict.fromkeys(missing_columns, F.lit(_IMPORTED_HISTORY))
    )


def withdrawn_batches(lakehouse: Lakehouse) -> DataFrame:
    """Return the ``batch_id`` of every batch that was rolled back."""
    return lakehouse.read(WITHDRAWN).select("batch_id").distinct()


def exclude_withdrawn(lakehouse: Lakehouse, readings: DataFrame) -> DataFrame:
    """Filter out readings from withdrawn batches. Raw files are immutable, so they still contain those batches."""
    if not lakehouse.exists(WITHDRAWN):
        return readings
    return readings.join(withdrawn_batches(lakehouse), "batch_id", "left_anti")


def build_partitioned_silver(lakehouse: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Build the daily series from bronze, already grouped by the partitions of a new silver table."""
    return to_silver(lakehouse.with_partitions(SILVER, bronze, anew=True))


def publish_silver(lakehouse: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite silver with the daily series built from bronze, excluding withdrawn batches."""
    return lakehouse.replace(
        SILVER,
        build_partitioned_silver(lakehouse, exclude_withdrawn(lakehouse, bronze)),
        grouped=True,
    )


def publish_by_city(lakehouse: Lakehouse) -> DataFrame:
    """Rebuild the by-city table from the published silver table and clear the monthly totals, which may be stale."""
    lakehouse.clear(CITY_MONTHS)
    return lakehouse.replace(BY_CITY, gold.summarize_by_city(lakehouse.read(SILVER)))


def publish_daily_state(lakehouse: Lakehouse) -> DataFrame:
    """Rebuild the daily state table from the published silver table."""
    return lakehouse.replace(DAILY_STATE, gold.daily_state(lakehouse.read(SILVER)))


def publish_gold(lakehouse: Lakehouse) -> None:
    """Rebuild both gold tables concurrently from the published silver table."""
    run_concurrently(
        lakehouse.spark,
        lambda: publish_by_city(lakehouse),
        lambda: publish_daily_state(lakehouse),
    )


def rebuild(
    lakehouse: Lakehouse, landing_folder: str, strict: bool = False
) -> dict[str, str]:
    """Rebuild all four tables from the raw files alone. See ``rebuild_from`` for statuses and failure handling."""
    return _rebuild(
        lakehouse, lambda: publish_bronze(lakehouse, landing_folder, strict)
    )


def rebuild_from(lakehouse: Lakehouse, readings: DataFrame) -> dict[str, str]:
    """Rebuild all four tables from the readings and return each table's status.

    Each downstream table is built from its published upstream table. If a build fails, that table keeps its
    existing rows, its downstream tables are skipped, and ``BuildFailedError`` is raised.
    """
    return _rebuild(lakehouse, lambda: replace_bronze(lakehouse, readings))


def _rebuild(
    lakehouse: Lakehouse, build_bronze: Callable[[], DataFrame]
) -> dict[str, str]:
    statuses = {table.name: SKIPPED for table in LAYER_TABLES}

    def build_table(
        table: Table, build_fn: Callable[..., DataFrame], *args
    ) -> DataFrame:
        statuses[table.name] = FAILED
        df = build_fn(*args)
        statuses[table.name] = REPLACED
        return df

    try:
        build_table(
            SILVER, publish_silver, lakehouse, build_table(BRONZE, build_bronze)
        )
        run_concurrently(
            lakehouse.spark,
            lambda: build_table(BY_CITY, publish_by_city, lakehouse),
            lambda: build_table(DAILY_STATE, publish_daily_state, lakehouse),
        )
    except (PySparkException, Py4JError) as exc:
        raise BuildFailedError(statuses) from exc
    return statuses


def read_layer_tables(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Return the four layer tables, keyed by table name."""
    return {table.name: lakehouse.read(table) for table in LAYER_TABLES}


def require_checks_passed(report: DataFrame) -> list[Row]:
    """Return the check report's rows, one per rule, or raise ``ChecksFailedError`` if any check failed."""
    checks = sorted(report.collect())
    failed_checks = [check for check in checks if not check.passed]
    if failed_checks:
        raise ChecksFailedError(failed_checks)
    return checks


def summarize_table_extents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and weather date range per ``dataset``. The range is null for tables without dates."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        def get_date_column(bound: str):
            date_columns = [
                column
                for column in ("weather_date", f"{bound}_weather_date")
                if column in df.columns
            ]
            return F.coalesce(*date_columns, F.lit(None).cast("date"))

        return df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.min(get_date_column("first")).alias("first_date"),
            F.max(get_date_column("last")).alias("last_date"),
        )

    return union_by_name(summarize_table(name, df) for name, df in tables.items())
