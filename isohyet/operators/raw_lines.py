"""Serializing, parsing and profiling records in the JSON Lines landing format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import json_text
from isohyet.functions.dates import batch_id_of, format_batch_name, format_timestamp
from isohyet.functions.measures import finite_or_null
from isohyet.functions.reuse import reused
from isohyet.operators.frames import with_column_computed_once
from isohyet.operators.locations import join_locations
from isohyet.operators.payloads import explode_days
from isohyet.schemas import LOCATION, MEASURES, RAW, RAW_NAMES, VERSION, Schema, to_ddl


def build_daily_records(
    validated: DataFrame, runs: DataFrame, locations: DataFrame, source: str
) -> DataFrame:
    """Build one record per usable response and day, with location attributes and lineage columns.

    Timestamps come from the response and the run, not the system clock, so a retried task writes the same rows.
    Both joins run before the arrays are exploded, on a thirtieth of the rows.
    """
    batches = runs.select("run_id", batch_id_of(F.col("started_at")).alias("batch_id"))
    enriched = join_locations(validated.join(batches, "run_id"), locations).withColumns(
        {
            "source": F.lit(source),
            "source_url": F.col("request_url"),
            "ingested_at": F.col("fetched_at"),
        }
    )
    return explode_days(enriched)


def serialize_records(records: DataFrame) -> DataFrame:
    """Serialize daily records to ``run_id``, ``batch_name`` and JSON ``line_text``, with additional variables last."""
    fields = records.select(
        "time", *MEASURES, *LOCATION, "source", "source_url", *VERSION
    ).dtypes
    other_variables_json = F.concat(
        F.lit(","), F.substr(F.to_json("other_variables"), F.lit(2))
    )
    suffix = F.when(F.size("other_variables") > 0, other_variables_json).otherwise("}")
    line_text = F.concat(F.rtrim(_line_text(dict(fields)), F.lit("}")), suffix)
    return records.select("run_id", batch_name(), line_text.alias("line_text"))


def serialize_readings(readings: DataFrame) -> DataFrame:
    """Serialize typed readings to ``batch_name`` and a JSON ``line_text`` containing all input columns.

    Strict JSON has no NaN or infinity, so these are written as null. Rows are rebalanced by batch before
    serialization, while they are still compact, and a batch too large for one task is split.
    """
    finite_columns = {
        name: finite_or_null(name)
        for name, sql_type in readings.dtypes
        if sql_type == "double"
    }
    by_batch = (
        readings.withColumns(finite_columns)
        .select("*", batch_name())
        .hint("rebalance", "batch_name")
    )
    return by_batch.select("batch_name", _line_text(dict(readings.dtypes)))


def parse_fields(lines: DataFrame, schema: Schema = RAW) -> DataFrame:
    """Parse lines written by this library and add the ``schema`` fields as columns. A malformed line fails the job."""
    record = F.from_json("line_text", to_ddl(schema), {"mode": "FAILFAST"})
    return with_column_computed_once(lines, "_record", record).select(
        *lines.columns, "_record.*"
    )


@reused
def batch_name() -> Column:
    """Return the name of a row's output batch. It becomes part of a path, so only a well-formed batch ID is used."""
    batch_id = F.col("batch_id")
    return format_batch_name(
        F.when(batch_id.rlike(r"\A\d{14}\z"), batch_id).otherwise("unknown")
    ).alias("batch_name")


def _line_text(schema: Schema) -> Column:
    formatters = {
        "timestamp_ntz": format_timestamp,
        "date": lambda day: day.cast("string"),
    }
    fields = [
        (
            formatters[sql_type](F.col(name)) if sql_type in formatters else F.col(name)
        ).alias(RAW_NAMES.get(name, name))
        for name, sql_type in schema.items()
    ]
    return json_text.json_line(*fields).alias("line_text")


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: each line's top-level ``key``, ``json_type`` and string ``text``, if it is one JSON object."""
    marked = with_column_computed_once(
        lines, "_marked", json_text.mark_string_values(F.col("line_text"))
    )
    wrapped = json_text.parse_json_strict(
        json_text.preserve_number_literals(F.col("_marked")), "map<string, string>"
    )
    parsed = with_column_computed_once(marked, "_enclosed", wrapped).withColumn(
        "_object", json_text.sole_object("_enclosed")
    )
    fields = F.transform(json_text.last_entries("_object"), json_text.marked_entry)
    return with_column_computed_once(parsed, "fields", fields).drop(
        "_marked", "_enclosed", "_object"
    )


def aggregate_variable_totals(batch_lines: DataFrame) -> DataFrame:
    """Aggregate lines written by this library per batch, location and variable, omitting variables with no values."""
    records = with_column_computed_once(
        batch_lines, "record", F.from_json("line_text", "map<string, string>")
    )
    # The location_id field is also kept, to count records regardless of which variables they contain.
    is_variable = ~F.col("variable").isin(*set(RAW) - set(MEASURES))
    value = F.when(is_variable, F.col("value").try_cast("double"))
    totals = (
        records.select(
            "batch_name",
            "record.location_id",
            F.explode("record").alias("variable", "value"),
        )
        .filter(is_variable | (F.col("variable") == "location_id"))
        .groupBy("batch_name", "location_id", "variable")
        .agg(
            F.count("*").alias("record_count"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("total_value"),
        )
    )
    total_records = F.max("record_count").over(
        Window.partitionBy("batch_name", "location_id")
    )
    return totals.withColumn("record_count", total_records).filter(
        F.col("value_count") > 0
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile the observed schema: line and file counts and first and last landing times per field and JSON type."""
    per_file = (
        with_json_fields(lines)
        .select("file_name", "landed_at", F.inline("fields"))
        .groupBy("file_name", F.col("key").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("lines"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    return per_file.groupBy("field_name", "json_type").agg(
        F.col("field_name").isin(*RAW).alias("declared"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )
