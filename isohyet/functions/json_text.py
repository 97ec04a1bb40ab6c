"""Strict JSON parsing and serialization."""

import math
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions.reuse import reused

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Both patterns are anchored to the end of the previous match, so a match never starts inside a string literal.
_UP_TO_NUMBER = (
    rf'(?s)\G((?:"{_REST_OF_STRING}|[^"\dN-])*+)(NaN|{_NUMBER})(?=\s*+[,\]}}])'
)
_UP_TO_STRING = rf'(?s)\G([^"]*+")({_REST_OF_STRING})'

# Randomly generated per process to avoid collisions with input data. It never appears in the output.
_SENTINEL = "_" + secrets.token_hex(8)
_STRING_MARKER = "s"


@reused
def is_blank(text: str) -> Column:
    """Check whether a string column is empty or contains only whitespace."""
    # A regex has to decode the whole string first. Checking for a leading brace short-circuits nearly every line.
    return ~F.startswith(text, F.lit("{")) & F.regexp_like(text, F.lit(r"(?U)\A\s*+\z"))


def parse_json_strict(text: Column, object_type: str) -> Column:
    """Strictly parse a single JSON object as a struct or a map. Unwrap the result with ``sole_object``.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the input is wrapped in
    a larger document and followed by a sentinel that the parser reaches only after consuming the entire input.
    """
    type_with_sentinel = object_type.replace(
        "struct<", f"struct<{_SENTINEL}: string, ", 1
    )
    return F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')),
        f"{_SENTINEL} array<{type_with_sentinel}>, broken string",
        {
            "columnNameOfCorruptRecord": "broken",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )


@reused
def sole_object(enclosed: str) -> Column:
    """Return the object parsed by ``parse_json_strict``, or null unless the input was exactly one object."""
    items = F.col(enclosed)[_SENTINEL]
    is_valid = (
        F.col(enclosed)["broken"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_SENTINEL].isNotNull()
    )
    return F.when(is_valid, F.get(items, 0))


def preserve_number_literals(text: Column, string_fields: Iterable[str] = ()) -> Column:
    """Preprocess JSON so that unquoted NaN parses and number literals in ``string_fields`` are preserved verbatim.

    Spark would reformat the numbers, and only accepts NaN together with Infinity, which is not valid JSON. In the
    rare records that need it, numbers and NaN become sentinel-wrapped strings. ``field_text`` unwraps them.
    """
    needs_quoting = text.contains("NaN")
    if field_pattern := "|".join(string_fields):
        needs_quoting |= text.rlike(
            rf'"(?:{field_pattern})"\s*+:\s*+(?:[-\[{{]|\d++[.eE])'
        )
        # Field names may also contain Unicode escapes.
        needs_quoting |= text.contains(r"\u00") & text.rlike(r"\\u00[5-7]")
    return F.when(
        needs_quoting,
        F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_SENTINEL}<$2>{_SENTINEL}"'),
    ).otherwise(text)


def mark_string_values(text: Column) -> Column:
    """Prefix JSON strings with a marker so that types are recoverable after parsing as text. See ``marked_entry``."""
    return F.regexp_replace(text, _UP_TO_STRING, f"$1{_STRING_MARKER}$2")


def marked_entry(entry: Column) -> Column:
    """Decode a map entry of marked JSON into its ``key``, its value's ``json_type`` and, for strings, its ``text``."""
    value = entry["value"]
    first_char = F.substring(value, 1, 1)
    json_type = (
        F.when(value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    text = F.when(first_char == _STRING_MARKER, F.substr(value, F.lit(2)))
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("key"),
        json_type.alias("json_type"),
        text.alias("text"),
    )


@reused
def last_entries(fields: str) -> Column:
    """Return the entries of a parsed JSON map, deduplicated by key to keep the last value."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last)
    )


def field_text(text: Column) -> Column:
    """Strip ``preserve_number_literals`` sentinels from a field parsed as a string, leaving its value or JSON text."""
    return F.when(
        text.contains(_SENTINEL),
        F.regexp_replace(text, f'"?{_SENTINEL}<|>{_SENTINEL}"?', ""),
    ).otherwise(text)


def parse_number(text: Column) -> Column:
    """Parse a JSON number or NaN, quoted or not; null if invalid. A plain cast would also accept ``1d`` or ``inf``."""
    value = field_text(text)
    return F.when(value.rlike(rf"\A{_NUMBER}\z"), value.try_cast("double")).when(
        value == "NaN", math.nan
    )


def json_line(*fields: Column | str) -> Column:
    """Serialize fields as a single-line JSON object, keeping nulls and leaving non-ASCII characters unescaped."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
