"""Lossless bit-packing of the measure columns to reduce shuffle size.

The API reports values to one decimal place. As doubles they are most of the incompressible data in a shuffle of
readings, so each is encoded in 16 bits instead. Values that would not round-trip exactly are left unencoded.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.reuse import reused
from isohyet.schemas import MEASURES

_BITS_PER_MEASURE = 16
_PACKED_COLUMNS = {"_codes_0": MEASURES[:4], "_codes_1": MEASURES[4:]}
# A code is the value in tenths plus this offset. Code 0 marks an unencoded value that stays in its original column.
_ZERO_OFFSET = 2 ** (_BITS_PER_MEASURE - 1)


def with_packed_measures(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the measures, apply ``transform`` and unpack. It may shuffle or filter rows but must not read measures."""
    column_types = dict(rows.dtypes)
    if any(column_types.get(measure) != "double" for measure in MEASURES):
        return transform(rows)
    packed, fallbacks, unpacked = _packing_expressions()
    return (
        transform(rows.withColumns(packed).withColumns(fallbacks))
        .withColumns(unpacked)
        .drop(*_PACKED_COLUMNS)
    )


@reused
def _packing_expressions() -> tuple[dict[str, Column], ...]:
    packed, fallbacks, unpacked = {}, {}, {}
    for packed_column, measures in _PACKED_COLUMNS.items():
        shifts = {
            measure: _BITS_PER_MEASURE * index for index, measure in enumerate(measures)
        }
        packed[packed_column] = reduce(
            lambda acc, bits: acc.bitwiseOR(bits),
            map(_encode_measure, shifts, shifts.values()),
        )
        for measure, shift in shifts.items():
            code = F.shiftright(packed_column, shift).bitwiseAND(
                2**_BITS_PER_MEASURE - 1
            )
            fallbacks[measure] = F.when(code == 0, F.col(measure))
            unpacked[measure] = F.when(code == 0, F.col(measure)).otherwise(
                (code - _ZERO_OFFSET) / 10.0
            )
    return packed, fallbacks, unpacked


def _encode_measure(measure: str, shift: int) -> Column:
    value = F.col(measure)
    tenths = F.rint(value * 10)
    # -0.0 compares equal to 0.0, so use the sign of the reciprocal to distinguish them.
    is_exact = (
        (F.abs(tenths) < _ZERO_OFFSET)
        & (tenths / 10 == value)
        & ((value != 0) | (F.pow(value, -1) > 0))
    )
    return F.shiftleft(
        F.when(is_exact, tenths + _ZERO_OFFSET).otherwise(0).cast("bigint"), shift
    )
