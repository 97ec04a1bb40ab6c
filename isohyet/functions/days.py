"""Window specs and window functions over each location's daily time series.

These are intended for silver, which has at most one row per location and day. Partition size is therefore
bounded by the number of calendar days, regardless of how often a location is fetched.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def location_date_window(*extra_partition_cols: str) -> WindowSpec:
    """Return a window partitioned by location and any extra columns, ordered by date."""
    return Window.partitionBy("location_id", *extra_partition_cols).orderBy(
        "weather_date"
    )


def trailing_days_window(num_days: int, ending_days_ago: int = 0) -> WindowSpec:
    """Return a range window of ``num_days`` calendar days, regardless of gaps. Requires a ``day_number`` column."""
    window = Window.partitionBy("location_id").orderBy("day_number")
    return window.rangeBetween(1 - num_days - ending_days_ago, -ending_days_ago)


def day_number() -> Column:
    """Return the ordering column for ``trailing_days_window``. Reusing it lets multiple windows share one sort."""
    return F.unix_date("weather_date").alias("day_number")


def on_previous_day(value: Column | str) -> Column:
    """Return the location's value on the previous calendar day, or null if that day is missing."""
    return _on_adjacent_day(value, -1)


def on_next_day(value: Column | str) -> Column:
    """Return the location's value on the next calendar day, or null if that day is missing."""
    return _on_adjacent_day(value, 1)


def _on_adjacent_day(value: Column | str, offset: int) -> Column:
    is_adjacent = (
        F.datediff(
            F.lead("weather_date", offset).over(location_date_window()), "weather_date"
        )
        == offset
    )
    return F.when(is_adjacent, F.lead(value, offset).over(location_date_window()))


def streak_id(*extra_partition_cols: str) -> Column:
    """Return a gaps-and-islands group ID: date minus row number, which is constant across consecutive days."""
    return F.unix_date("weather_date") - F.row_number().over(
        location_date_window(*extra_partition_cols)
    )
