"""Read and write raw JSON Lines files in the landing and archive directories.

A raw file may be too large for one task, so it can also be a directory of part files that are read in name order.
A landing or archive directory holds up to three kinds of entries:

* ``<name>.jsonl``: a file written by another producer;
* ``file_name=<name>.jsonl/``: the part files of a copied file;
* ``batch_name=<name>/``: the part files of an ingested batch, whose logical file name is ``<name>.jsonl``.

Part files may be gzipped, since the lines repeat their field names, location and URL. Readers accept either form.

Anything else, such as a partially written ``.jsonl.tmp``, is ignored. Spark writes part files to a hidden staging
directory and commits each entry once the whole job has succeeded, so readers never see incomplete output.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.dates import RAW_SUFFIX, format_file_name
from isohyet.functions.reuse import reused
from isohyet.functions.urls import percent_decode
from isohyet.operators.frames import create_local_df
from isohyet.sources import filesystem

COMPRESSED_SUFFIX = ".gz"
# Gzip files are not splittable, so cap the number of records that one task has to read.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}
_FILE_PREFIX = "file_name="
_BATCH_PREFIX = "batch_name="
_RAW_ENTRY_GLOB = f"{{*{RAW_SUFFIX},{_BATCH_PREFIX}*}}"
# An explicit line separator preserves carriage returns as part of the line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINES_SCHEMA = "file_name string, line_text string, landed_at timestamp, piece string"
_JOB_ID_PATTERN = r"-\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
# The characters that Spark escapes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class HiddenRawFilesError(ValueError):
    """Raised when raw files have names that Spark treats as hidden and skips."""


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every raw line as ``file_name``, ``line_text``, ``landed_at`` and ``piece`` (its part file).

    Raises ``HiddenRawFilesError`` if a raw file's name begins with ``_`` or ``.``, since Spark cannot read it.
    """
    _reject_hidden_files(spark, folder)
    if not filesystem.has_entries(spark, folder, _RAW_ENTRY_GLOB):
        return create_local_df(spark, [], _LINES_SCHEMA)
    return _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(
            filesystem.glob_in(folder, _RAW_ENTRY_GLOB)
        )
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    delivery_bytes: int = filesystem.MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Like ``read_lines``, but stream newly landed files. Checks for hidden files only when the stream is created."""
    _reject_hidden_files(spark, folder)
    reader = filesystem.stream_reader(spark, delivery_bytes).options(**_TEXT_OPTIONS)
    return _with_file_metadata(reader.text(filesystem.glob_in(folder, _RAW_ENTRY_GLOB)))


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a hash that changes when a raw file is added, removed or rewritten. Reads only file metadata."""
    _reject_hidden_files(spark, folder)
    if not filesystem.has_entries(spark, folder, _RAW_ENTRY_GLOB):
        return ""
    files = spark.read.load(
        filesystem.glob_in(folder, _RAW_ENTRY_GLOB),
        "binaryFile",
        recursiveFileLookup=True,
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def is_raw_entry(name: str) -> bool:
    """Return whether an entry name denotes a raw file or a directory of its part files."""
    return name.endswith(RAW_SUFFIX) or name.startswith(_BATCH_PREFIX)


def entry_for_copy(entry: str) -> str:
    """Return the directory name that an entry is copied to. Batches keep their names so they are never refetched."""
    if entry.startswith((_FILE_PREFIX, _BATCH_PREFIX)):
        return entry
    return _FILE_PREFIX + _ESCAPED_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", entry
    )


def file_name_of_entry(entry: str) -> str:
    """Return the logical raw file name of an entry."""
    if entry.startswith(_BATCH_PREFIX):
        return unquote(entry.removeprefix(_BATCH_PREFIX)) + RAW_SUFFIX
    return unquote(entry_for_copy(entry).removeprefix(_FILE_PREFIX))


def write_files(
    lines: DataFrame, folder: str, in_order: bool = True, compress: bool = False
) -> None:
    """Write a DataFrame of lines as raw files, overwriting files with the same names.

    ``in_order`` sorts the lines by ``line_id``. This requires a shuffle and can be disabled for files that are only parsed.
    """
    if in_order:
        # Part files are named by partition number, so range partitioning makes name order match line order.
        lines = lines.repartitionByRange("file_name", "line_id").sortWithinPartitions(
            "file_name", "line_id"
        )
    _write_entries(lines, "file_name", folder, compress)


def write_batches(lines: DataFrame, folder: str, compress: bool = False) -> None:
    """Write ``line_text`` partitioned by ``batch_name``, overwriting only batches with the same names."""
    _write_entries(lines, "batch_name", folder, compress)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``batch_name`` and ``line_text`` of every line written by ``write_batches``."""
    if not filesystem.has_entries(spark, folder, f"{_BATCH_PREFIX}*"):
        return spark.createDataFrame([], "batch_name string, line_text string")
    reader = spark.read.schema("line_text string, batch_name string").options(
        basePath=folder, lineSep="\n"
    )
    return reader.text(filesystem.glob_in(folder, f"{_BATCH_PREFIX}*")).select(
        "batch_name", "line_text"
    )


def list_batch_names(spark: SparkSession, folder: str) -> list[str]:
    """List the batch names in a directory. There is at most one batch per scheduled run."""
    entries = filesystem.list_entry_names(spark, folder, f"{_BATCH_PREFIX}*")
    return [entry.removeprefix(_BATCH_PREFIX) for entry in entries]


def _reject_hidden_files(spark: SparkSession, folder: str) -> None:
    if hidden := filesystem.list_entry_names(spark, folder, f"{{_*,.*,}}{RAW_SUFFIX}"):
        raise HiddenRawFilesError(
            f"Rename {', '.join(hidden)} in {folder}: a raw file's name cannot begin with _ or a dot."
        )


def _write_entries(
    lines: DataFrame, partition_column: str, folder: str, compress: bool
) -> None:
    writer = lines.select(partition_column, "line_text").write.partitionBy(
        partition_column
    )
    if compress:
        writer = writer.options(**_COMPRESSION_OPTIONS)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(folder)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _file_name().alias("file_name"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_replace("_metadata.file_name", _JOB_ID_PATTERN, "").alias("piece"),
    )


@reused
def _file_name() -> Column:
    """Derive the logical raw file name from the path of a standalone file or part file."""
    uri = F.col("_metadata.file_path")
    basename = F.substring_index(uri, "/", -1)
    parent = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    # Partition values are escaped twice: once in the directory name and again in the URI.
    partition_value = percent_decode(percent_decode(F.substring_index(parent, "=", -1)))
    return (
        F.when(parent.startswith(_FILE_PREFIX), partition_value)
        .when(parent.startswith(_BATCH_PREFIX), format_file_name(partition_value))
        .otherwise(
            percent_decode(
                F.when(basename.endswith(RAW_SUFFIX), basename).otherwise(parent)
            )
        )
    )
