"""Validating API responses and exploding their parallel daily arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import parse_date
from isohyet.functions.json_text import parse_json_strict, last_entries, sole_object
from isohyet.functions.reuse import reused
from isohyet.operators.frames import with_column_computed_once
from isohyet.schemas import MEASURES, RAW

OK, EMPTY = "ok", "empty"
MIN_ERROR_STATUS = 400
# Read the arrays as variants: a typed schema would accept a number as a date and drop unexpected variables.
PAYLOAD_SCHEMA = "struct<daily: map<string, variant>>"

_TIME_FIELD = "time"
_ARRAY_OF_TEXT = r"\AARRAY<(?:STRING|VOID)>\z"
_ARRAY_OF_NUMBERS = r"\AARRAY<(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)>\z"


def transport_failure() -> Column:
    """Return ``no_answer`` or ``http_error`` for a failed request, otherwise null."""
    status = F.col("http_status")
    return F.when(status.isNull(), "no_answer").when(
        status >= MIN_ERROR_STATUS, "http_error"
    )


def _length_if_well_typed(entry: Column) -> Column:
    """Return the length of a ``daily`` array, or null if it does not have the type expected for its key."""
    dtype = F.schema_of_variant(entry["value"])
    well_typed = F.when(
        entry["key"] == _TIME_FIELD, dtype.rlike(_ARRAY_OF_TEXT)
    ).otherwise(dtype.rlike(_ARRAY_OF_NUMBERS))
    return F.when(
        well_typed,
        F.array_size(F.try_variant_get(entry["value"], "$", "array<variant>")),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``response_body`` once and replace it with a validation status and the parsed content.

    * ``status``: ``no_answer``, ``http_error``, ``malformed`` (not a single JSON object whose ``daily`` holds arrays
      of date strings and numbers), ``ragged`` (arrays of unequal length), ``empty`` or ``ok``.
    * ``day_count``: the length of the arrays, for ``empty`` and ``ok`` responses.
    * ``missing_fields``: the expected arrays that are missing from an ``ok`` response.
    * ``days`` and ``variables``: the ``time`` array, and a map of all other arrays, expected or not. Converting
      them is half the cost, and is skipped if the caller only reads the status.
    """
    wrapped = parse_json_strict(F.col("response_body"), PAYLOAD_SCHEMA)
    parsed = with_column_computed_once(responses, "_enclosed", wrapped).withColumn(
        "_body", sole_object("_enclosed")
    )
    parsed = with_column_computed_once(
        parsed, "_entries", F.coalesce(last_entries("_body.daily"), F.array())
    )
    parsed = with_column_computed_once(
        parsed, "_lengths", F.transform("_entries", _length_if_well_typed)
    )
    passthrough_columns = (
        column for column in responses.columns if column != "response_body"
    )
    return parsed.withColumn("status", _status()).select(
        *passthrough_columns, "status", *_content_columns()
    )


def _max_array_length() -> Column:
    return F.coalesce(F.array_max("_lengths"), F.lit(0))


@reused
def _status() -> Column:
    return F.coalesce(
        transport_failure(),
        F.when(F.isnull("_body") | F.exists("_lengths", F.isnull), "malformed")
        .when(F.array_min("_lengths") < _max_array_length(), "ragged")
        .when(_max_array_length() == 0, EMPTY)
        .otherwise(OK),
    )


@reused
def _content_columns() -> tuple[Column, ...]:
    missing = F.array_join(
        F.array_except(F.lit(sorted([_TIME_FIELD, *MEASURES])), F.col("_entries.key")),
        ",",
    )
    arrays = F.map_from_entries("_entries")
    variables = F.transform_values(
        F.map_filter(arrays, lambda name, _: name != _TIME_FIELD),
        lambda _, values: F.try_variant_get(values, "$", "array<double>"),
    )
    return (
        F.when(is_usable(), _max_array_length()).alias("day_count"),
        F.when(F.col("status") == OK, missing).alias("missing_fields"),
        F.try_variant_get(
            F.try_element_at(arrays, F.lit(_TIME_FIELD)), "$", "array<string>"
        ).alias("days"),
        variables.alias("variables"),
    )


def is_usable() -> Column:
    """Return whether a validated response allows its run to continue."""
    return F.col("status").isin(OK, EMPTY)


def explode_days(validated: DataFrame) -> DataFrame:
    """Explode to one row per ``ok`` response and ``day_index``, with ``time`` and the six measures (null if missing).

    ``other_variables`` maps each additional array's name to its value, excluding names that collide with a raw field.
    """
    other_variables = F.map_filter("variables", lambda name, _: ~name.isin(*RAW)).alias(
        "other_variables"
    )
    arrays = [
        F.col("days").alias(_TIME_FIELD),
        *(F.try_element_at("variables", F.lit(m)).alias(m) for m in MEASURES),
    ]
    return (
        validated.filter(F.col("status") == OK)
        .select("*", *arrays, other_variables)
        .withColumn(
            "day_index", F.explode(F.sequence(F.lit(0), F.col("day_count") - 1))
        )
        .withColumns(
            {name: F.get(name, "day_index") for name in (_TIME_FIELD, *MEASURES)}
        )
        .withColumn(
            "other_variables",
            F.transform_values(
                "other_variables", lambda _, values: F.get(values, "day_index")
            ),
        )
        .drop("days", "variables")
    )


def explode_variables(validated: DataFrame) -> DataFrame:
    """Explode to one row per ``ok`` response, day and variable, including any unexpected variables."""
    with_dates = validated.filter(F.col("status") == OK).withColumn(
        "dates", F.transform("days", parse_date)
    )
    return (
        with_dates.select(
            "response_id",
            "location_id",
            "dates",
            F.explode("variables").alias("variable", "values"),
        )
        .select("*", F.posexplode("values").alias("day_index", "measure_value"))
        .withColumn("weather_date", F.get("dates", "day_index"))
        .select(
            "response_id",
            "day_index",
            "variable",
            "location_id",
            "weather_date",
            "measure_value",
        )
    )
