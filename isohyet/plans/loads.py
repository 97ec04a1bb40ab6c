"""Incremental bronze loads with either line-level validation or a file-level audit."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import RAW_SUFFIX
from isohyet.functions.exact import fingerprint
from isohyet.functions.json_text import is_blank
from isohyet.operators.bronze import is_valid_line, parse_for_loading
from isohyet.operators.silver import has_day_key
from isohyet.plans.concurrency import run_concurrently
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import materialize, staged
from isohyet.sources.tables import BRONZE, QUARANTINE

# Separate from the line-level quarantine, where a replay would load the valid lines of rejected files.
REJECTED_FILES = replace(QUARANTINE, name="quarantined_files", family=None)


def load_lines(lakehouse: Lakehouse, lines: DataFrame) -> None:
    """Load valid lines into bronze and invalid lines into the quarantine, in a single write.

    The input must contain every line of each raw file chunk (``piece``) it covers, because rows from an earlier
    load or rebuild of those chunks are overwritten.
    """
    lakehouse.split_into(
        parse_for_loading(lines), is_valid_line(), (BRONZE, QUARANTINE)
    )


def read_bronze_for_files(
    lakehouse: Lakehouse, file_names: Collection[str]
) -> DataFrame:
    """Return the bronze rows loaded from the given raw files."""
    return lakehouse.read(BRONZE, F.col("file_name").isin(*file_names))


def load_clean_files(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Load only complete, valid, non-duplicate files and return an audit row for every file.

    A file is ``ignored`` if its name lacks the raw suffix, ``rejected`` if it has any invalid line or null key,
    a ``duplicate`` if an earlier file has the same lines in any order, and otherwise ``loaded``. Rejected files
    are quarantined in full.
    """
    if "piece" not in lines.columns:
        lines = lines.withColumn("piece", F.col("file_name"))
    with staged(parse_for_loading(lines), "parsed-lines") as parsed:
        audit = materialize(_audit_files(lines, parsed), "file-audit")
        accepted_lines = parsed.join(
            audit.filter(F.col("status") == "loaded"), "file_name", "left_semi"
        )
        reason = F.format_string(
            "%d unsound lines, %d lines with a null key",
            "unsound_lines",
            "null_key_lines",
        )
        rejected_files = audit.filter(F.col("status") == "rejected").select(
            "file_name", reason.alias("reason")
        )
        run_concurrently(
            lakehouse.spark,
            lambda: lakehouse.replace_partitions(BRONZE, accepted_lines),
            lambda: lakehouse.replace_partitions(
                REJECTED_FILES, lines.join(rejected_files, "file_name")
            ),
        )

    loaded_counts = (
        lakehouse.read_stored(BRONZE)
        .groupBy("file_name")
        .agg(F.count("*").alias("loaded_rows"))
    )
    return audit.join(loaded_counts, "file_name", "left").fillna(0, ["loaded_rows"])


def _audit_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    is_non_blank = ~is_blank("line_text")
    file_stats = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(is_non_blank).alias("line_count"),
        fingerprint("line_text", where=is_non_blank).alias("content"),
    )
    error_counts = parsed.groupBy("file_name").agg(
        F.count_if(~is_valid_line()).alias("unsound_lines"),
        F.count_if(is_valid_line() & ~(has_day_key() & F.isnotnull("batch_id"))).alias(
            "null_key_lines"
        ),
    )
    is_complete = F.col("file_name").endswith(RAW_SUFFIX)
    arrival_rank = F.row_number().over(
        Window.partitionBy("content", is_complete).orderBy("landed_at", "file_name")
    )
    status = (
        F.when(~is_complete, "ignored")
        .when(F.col("unsound_lines") + F.col("null_key_lines") > 0, "rejected")
        .when(arrival_rank > 1, "duplicate")
        .otherwise("loaded")
    )
    return (
        file_stats.join(error_counts, "file_name", "left")
        .fillna(0, ["unsound_lines", "null_key_lines"])
        .select(
            "file_name",
            status.alias("status"),
            "line_count",
            "unsound_lines",
            "null_key_lines",
        )
    )
