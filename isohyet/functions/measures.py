"""Column expressions for measurements: finiteness checks, precipitation classes and row comparison."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precipitation classes, and the minimum daily totals for moderate and heavy rain.
DRY = "dry"
LIGHT_RAIN = "light_rain"
MODERATE_RAIN = "moderate_rain"
HEAVY_RAIN = "heavy_rain"
PRECIPITATION_CLASSES = (DRY, LIGHT_RAIN, MODERATE_RAIN, HEAVY_RAIN)
MODERATE_RAIN_MM = 5.0
HEAVY_RAIN_MM = 20.0


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. False for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), _to_column(value))


def is_missing(value: Column | str) -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def precipitation_class(
    millimeters: Column | str, missing_label: str = HEAVY_RAIN
) -> Column:
    """Classify a daily precipitation total. Negative totals count as light rain.

    The published tables classify a missing total as heavy rain, and downstream consumers rely on these four
    labels. Pass ``missing_label`` to distinguish missing totals.
    """
    total = _to_column(millimeters)
    return (
        F.when(is_missing(total), missing_label)
        .when(total == 0, DRY)
        .when(total < MODERATE_RAIN_MM, LIGHT_RAIN)
        .when(total < HEAVY_RAIN_MM, MODERATE_RAIN)
        .otherwise(HEAVY_RAIN)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Compare two values or structs for null-safe inequality: null equals null and NaN equals NaN."""
    return ~left.eqNullSafe(right)


def clamp(
    value: Column, lower_bound: Column | str, upper_bound: Column | str
) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.least(F.greatest(value, lower_bound), upper_bound)
