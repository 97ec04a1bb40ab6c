"""Lookback windows, batch names, and ISO 8601 parsing and formatting.

Timestamps are UTC values stored as ``timestamp_ntz``. Nothing here depends on the session time zone.
``date_format`` is avoided because it does, and would shift times that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service publishes each day's data two days after the day ends.
PUBLICATION_LAG_DAYS = 2
DEFAULT_DAYS_BACK = 30
DEFAULT_WINDOW_DAYS = DEFAULT_DAYS_BACK + 1

BATCH_PREFIX = "daily_weather_"
RAW_SUFFIX = ".jsonl"

_DATE = r"\d{4}-\d{2}-\d{2}"
_DATE_TIME = _DATE + r"T\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def window_end(run_date: Column) -> Column:
    """Return the last date of a run's lookback window."""
    return F.date_sub(run_date.cast("date"), PUBLICATION_LAG_DAYS)


def window_start(run_date: Column, days_back: Column) -> Column:
    """Return the first date of a run's lookback window. Both ends are inclusive, so 30 days back spans 31 days."""
    return F.date_sub(
        window_end(run_date), F.coalesce(days_back, F.lit(DEFAULT_DAYS_BACK))
    )


def days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date, "month")


def _truncate_to_seconds(moment: Column) -> Column:
    return F.substring_index(moment.cast("string"), ".", 1)


def batch_id_of(started_at: Column) -> Column:
    """Format a run's start time as ``yyyyMMddHHmmss``, so that batch IDs sort chronologically."""
    return F.regexp_replace(_truncate_to_seconds(started_at), r"\D", "")


def format_batch_name(batch_id: Column) -> Column:
    """Return the name that a batch is landed under."""
    return F.concat(F.lit(BATCH_PREFIX), batch_id)


def format_file_name(batch_name: Column) -> Column:
    """Return the raw file name for a batch."""
    return F.concat(batch_name, F.lit(RAW_SUFFIX))


def format_timestamp(moment: Column) -> Column:
    """Write a UTC wall clock like ``2026-01-05T03:00:00.000000+00:00``."""
    microseconds = F.rpad(
        F.substring(moment.cast("string"), len("yyyy-MM-dd HH:mm:ss.") + 1, 6), 6, "0"
    )
    return F.concat(
        F.translate(_truncate_to_seconds(moment), " ", "T"),
        F.lit("."),
        microseconds,
        F.lit("+00:00"),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid. A plain cast would also accept ``2024-03``."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, returning null if invalid. Values without an offset are treated as UTC."""
    with_offset = F.when(text.rlike(rf"\A{_DATE_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"\A{_DATE_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(with_offset.try_cast("timestamp")), _epoch()
    )


def epoch_microseconds(moment: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch(), moment)
