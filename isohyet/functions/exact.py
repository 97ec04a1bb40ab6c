"""Deterministic aggregates that do not depend on row order.

The low-order bits of a floating-point sum vary with partitioning, which is enough to change a published
value at a rounding boundary. Decimal sums are exact but slow and cannot represent NaN. Each value is therefore
split into whole units and millionths. Both parts are integers, which sum exactly in any order, and the whole
part is stored as a double so that NaN and infinities propagate.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions.measures import is_finite
from isohyet.functions.reuse import reused
from isohyet.schemas import Schema

_MILLION = 1_000_000
_MILLIONTHS_PER_CENT = 10_000
# At or above this magnitude, a double lacks the precision to round to two decimal places.
_ROUNDING_LIMIT = 1e15


def two_decimals(value: Column) -> Column:
    """Round to two decimals, with ties away from zero. Uses the floating-point value, so 1.005 rounds down."""
    return F.when(F.abs(value) < _ROUNDING_LIMIT, F.round(value * 100) / 100).otherwise(
        value
    )


@dataclass(frozen=True)
class ExactSum:
    """An exact, mergeable sum of a column's values rounded to six decimals. Nulls are ignored.

    Aggregate with ``partials``, optionally aggregate again with ``merged``, then select ``total`` or ``mean``.
    """

    column: str

    @property
    def schema(self) -> Schema:
        """The schema of the intermediate aggregation state."""
        return {
            f"{self.column}_units": "double",
            f"{self.column}_millionths": "bigint",
            f"{self.column}_count": "bigint",
        }

    @reused
    def partials(self) -> tuple[Column, ...]:
        """Return expressions that compute partial aggregates from the input values."""
        value = F.col(self.column)
        units = F.rint(value)
        millionths = F.when(
            is_finite(value), F.rint((value - units) * _MILLION).cast("bigint")
        )
        aggs = (F.sum(units), F.sum(millionths), F.count(value))
        return tuple(agg.alias(name) for agg, name in zip(aggs, self.schema))

    @reused
    def merged(self) -> tuple[Column, ...]:
        """Return expressions that merge partial aggregates."""
        return tuple(F.sum(name).alias(name) for name in self.schema)

    @reused
    def total(self) -> Column:
        """Return the sum rounded to two decimals (ties away from zero), or null if there are no values."""
        return self._divided_by(F.lit(1))

    @reused
    def mean(self) -> Column:
        """Return the mean rounded to two decimals (ties away from zero), or null if there are no values."""
        return self._divided_by(F.col(f"{self.column}_count"))

    def _divided_by(self, divisor: Column) -> Column:
        units, millionths, _ = map(F.col, self.schema)
        total_millionths = units.cast("decimal(16,0)") * _MILLION + millionths
        scaled_divisor = divisor.cast("decimal(19,0)") * _MILLIONTHS_PER_CENT
        abs_hundredths = F.call_function(
            "div", 2 * F.abs(total_millionths) + scaled_divisor, 2 * scaled_divisor
        )
        hundredths = F.when(total_millionths < 0, -abs_hundredths).otherwise(
            abs_hundredths
        )
        return F.when(F.abs(units) < _ROUNDING_LIMIT, hundredths / 100.0).otherwise(
            F.try_divide(units, divisor)
        )


def fingerprint(*columns: Column | str, where: Column | None = None) -> Column:
    """Compute an order-independent 128-bit digest of the rows, including duplicates."""
    hashes = [
        F.xxhash64(F.lit(seed), *columns).cast("decimal(28,0)") for seed in (1, 2)
    ]
    if where is not None:
        hashes = [F.when(where, row_hash) for row_hash in hashes]
    return F.array(*map(F.sum, hashes))
