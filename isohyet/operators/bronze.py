"""Parse raw landing lines into typed readings without silently casting invalid values to null."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import json_text
from isohyet.functions.dates import parse_date, parse_timestamp
from isohyet.functions.reuse import reused
from isohyet.operators.frames import with_column_computed_once
from isohyet.operators.raw_lines import with_json_fields
from isohyet.schemas import BRONZE, RAW, RAW_NAMES


class Repair(NamedTuple):
    """A rule that replaces values of the raw ``fields`` with ``replacement`` on a full match of Java regex ``pattern``."""

    name: str
    fields: Sequence[str]
    pattern: str
    replacement: str


class _Conversion(NamedTuple):
    convert: Callable[[Column], Column]
    failure: str | None


_CONVERSIONS = {
    "date": _Conversion(parse_date, "bad_date"),
    "timestamp_ntz": _Conversion(parse_timestamp, "bad_timestamp"),
    "double": _Conversion(json_text.parse_number, "bad_number"),
    "string": _Conversion(json_text.field_text, None),
}
# Read every field as a string, because a typed read would silently turn a quoted "2.5" into null.
_RAW_STRING_SCHEMA = "struct<" + ", ".join(f"`{name}`: string" for name in RAW) + ">"
_NOT_JSON = "*:not_json"


def parse_lines(lines: DataFrame, repairs: Sequence[Repair] | None = None) -> DataFrame:
    """Parse non-blank lines, adding the bronze columns and a failure ``reason``.

    ``reason`` is null for a valid line. Otherwise it lists the failures, e.g. ``time:bad_date,rain_sum:bad_number``,
    or is ``*:not_json``. Missing and null fields become null, and unknown fields are ignored. If ``repairs`` are
    given, they are applied before type conversion, and a ``repairs`` column lists those applied to each line.
    """
    parsed = with_column_computed_once(
        lines.filter(~json_text.is_blank("line_text")), "_enclosed", _parse_raw_json()
    )
    parsed = parsed.withColumn("_raw", json_text.sole_object("_enclosed"))
    typed = (parsed if repairs is None else _apply_repairs(parsed, repairs)).select(
        "*", *_convert_fields()
    )
    return with_column_computed_once(typed, "reason", _failure_reason()).drop(
        "_enclosed", "_raw"
    )


@reused
def _parse_raw_json() -> Column:
    string_fields = (
        RAW_NAMES.get(column, column)
        for column, sql_type in BRONZE.items()
        if sql_type == "string"
    )
    return json_text.parse_json_strict(
        json_text.preserve_number_literals(F.col("line_text"), string_fields),
        _RAW_STRING_SCHEMA,
    )


def _apply_repairs(parsed: DataFrame, repairs: Sequence[Repair]) -> DataFrame:
    parsed = parsed.withColumn("repairs", F.array().cast("array<string>"))
    for repair in repairs:
        anchored_pattern = rf"\A(?:{repair.pattern})\z"
        raw = F.col("_raw")
        is_match = F.lit(False)
        for field in repair.fields:
            raw = raw.withField(
                field,
                F.regexp_replace(f"_raw.{field}", anchored_pattern, repair.replacement),
            )
            is_match |= F.col(f"_raw.{field}").rlike(anchored_pattern)
        applied_repairs = F.when(
            is_match, F.array_append("repairs", repair.name)
        ).otherwise(F.col("repairs"))
        parsed = with_column_computed_once(
            parsed.withColumn("repairs", applied_repairs), "_raw", raw
        )
    return parsed


@reused
def _convert_fields() -> tuple[Column, ...]:
    return tuple(
        _CONVERSIONS[sql_type]
        .convert(F.col(f"_raw.{RAW_NAMES.get(column, column)}"))
        .alias(column)
        for column, sql_type in BRONZE.items()
    )


@reused
def _failure_reason() -> Column:
    """Build the ``reason`` column. A field fails when a non-null raw value converts to null."""
    failures = []
    for column, sql_type in BRONZE.items():
        field = RAW_NAMES.get(column, column)
        error_code = _CONVERSIONS[sql_type].failure
        if error_code:
            failures.append(
                F.when(
                    F.isnotnull(f"_raw.{field}") & F.isnull(column),
                    f"{field}:{error_code}",
                )
            )
    return F.when(F.isnull("_raw"), _NOT_JSON).otherwise(
        F.nullif(F.concat_ws(",", *failures), F.lit(""))
    )


def parse_for_loading(lines: DataFrame) -> DataFrame:
    """Run ``parse_lines`` on the columns a load stores, keeping ``line_text`` only for invalid lines."""
    parsed = parse_lines(lines.select("file_name", "piece", "line_text"))
    return parsed.withColumn("line_text", F.when(~is_valid_line(), F.col("line_text")))


def is_valid_line() -> Column:
    """Return whether a line was parsed and converted without errors."""
    return F.isnull("reason")


def to_bronze(lines: DataFrame) -> DataFrame:
    """Convert valid lines to bronze readings, keeping duplicates and rows with null keys."""
    return parse_lines(lines).filter(is_valid_line()).select(*BRONZE)


def cast_failures(lines: DataFrame) -> DataFrame:
    """Return one row per invalid line and failed field, including the raw value if it was a string."""
    invalid_lines = (
        parse_lines(lines)
        .filter(~is_valid_line())
        .select("line_id", "file_name", "line_text", "reason")
    )
    failed_field = F.get(
        F.filter("fields", lambda field: field["key"] == F.col("field_name")), 0
    )
    return (
        with_json_fields(invalid_lines)
        .withColumn("failure", F.explode(F.split("reason", ",")))
        .withColumn("field_name", F.substring_index("failure", ":", 1))
        .select(
            "line_id",
            "field_name",
            "file_name",
            F.substring_index("failure", ":", -1).alias("reason"),
            failed_field["text"].alias("bad_text"),
        )
    )
