"""Compact the small files that repeated loads leave in a partitioned table."""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from isohyet.functions.exact import fingerprint
from isohyet.operators.frames import join_null_safe, create_local_df
from isohyet.operators.packing import with_packed_measures
from isohyet.schemas import to_ddl
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# Small files compress poorly, so the first pass can only estimate the number of output files.
_MAX_PASSES = 4
# Adjacent rows compress well together, so they are shuffled in chunks of one row per this many bytes of target size.
_TARGET_BYTES_PER_RUN_ROW = 2**17


class RowMismatchError(RuntimeError):
    """Raised when rewritten partitions do not contain the same rows as before."""


def get_partition_file_stats(lakehouse: Lakehouse, table: Table) -> DataFrame:
    """Return each partition's number of ``files``, total ``bytes`` and ``largest`` file size. Reads no data columns."""
    partition_columns = list(table.partition_columns)
    files = (
        lakehouse.read_stored(table)
        .select(*partition_columns, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(*partition_columns).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("file_size").alias("largest"),
    )


def compact(
    lakehouse: Lakehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite partitions whose average file size is under half the target, or whose largest is over twice the target.

    All other files are left untouched, and a partition keeps its old files if its rewrite fails. Every row is
    preserved, including duplicates, which is verified by reading the partitions back.
    """
    needs_compaction = (F.col("files") > 1 + 2 * F.col("bytes") / target_bytes) | (
        F.col("largest") > 2 * target_bytes
    )
    for _ in range(_MAX_PASSES):
        partitions = (
            get_partition_file_stats(lakehouse, table)
            .filter(needs_compaction)
            .collect()
        )
        if not partitions:
            return
        log.info(
            "Rewriting %d files in %d partitions",
            sum(row.files for row in partitions),
            len(partitions),
        )
        _rewrite_partitions(lakehouse, table, partitions, target_bytes)


def _rewrite_partitions(
    lakehouse: Lakehouse, table: Table, partitions: Sequence[Row], target_bytes: int
) -> None:
    """Rewrite the partitions with one task per output file, so that large partitions are written in parallel."""
    columns = list(table.partition_columns)
    file_counts = [math.ceil(row.bytes / target_bytes) for row in partitions]
    plan_rows = [
        (*row[: len(columns)], *task_range)
        for row, *task_range in zip(
            partitions, accumulate(file_counts, initial=0), file_counts
        )
    ]
    plan = create_local_df(
        lakehouse.spark,
        plan_rows,
        to_ddl({**table.partition_columns, "_first": "int", "_files": "int"}),
    )
    chunk_index = F.floor(
        F.col("_metadata.row_index")
        / math.ceil(target_bytes / _TARGET_BYTES_PER_RUN_ROW)
    )
    # Only Parquet exposes a row's index within its file.
    chunk_hash = (
        F.hash("_metadata.file_name", chunk_index)
        if lakehouse.table_format == "parquet"
        else F.hash(*table.columns)
    )

    def read_partitions() -> DataFrame:
        df = lakehouse.read_stored(table).withColumn("_run", chunk_hash)
        for column in columns:
            values = {row[column] for row in partitions}
            df = df.filter(
                F.col(column).isin(*values - {None})
                | (F.isnull(column) & F.lit(None in values))
            )
        return join_null_safe(df, F.broadcast(plan), columns)

    def compute_checksum() -> Row:
        return (
            read_partitions()
            .agg(F.count("*"), fingerprint(*table.stored_columns))
            .first()
        )

    expected_checksum = compute_checksum()
    task_id = F.col("_first") + F.pmod("_run", "_files")
    repartitioned = with_packed_measures(
        read_partitions(), lambda df: df.repartitionById(sum(file_counts), task_id)
    )
    lakehouse.swap_in(table, repartitioned.select(*table.stored_columns))
    if compute_checksum() != expected_checksum:
        raise RowMismatchError(
            f"Compaction changed the rows of {lakehouse.name(table)}. Rebuild it from the raw files."
        )
