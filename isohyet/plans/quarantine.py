"""Quarantine replay: apply repair rules and move the recovered lines into bronze."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.bronze import Repair, is_valid_line, parse_lines
from isohyet.schemas import MEASURES
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import materialize
from isohyet.sources.tables import BRONZE, QUARANTINE

REPAIRS = (
    Repair("day_first_date", ("time",), r"(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1"),
    Repair("decimal_comma", MEASURES, r"(-?\d+),(\d+)", "$1.$2"),
)


def replay_quarantine(
    lakehouse: Lakehouse,
    repairs: Sequence[Repair] = REPAIRS,
    on_loaded: Callable[[DataFrame], None] = lambda readings: None,
) -> DataFrame:
    """Move lines that are valid after repair into bronze, and return the ``parse_lines`` output for all replayed lines.

    Recovered rows are written to a separate bronze partition, named after their raw file chunk (``piece``) and the
    repairs applied. This prevents duplicates if a replay is rerun, or interrupted before the quarantine is rewritten.
    ``on_loaded`` is called with the recovered readings before they leave the quarantine, and must also be idempotent.
    Raw files are not modified, so a rebuild quarantines the same lines again.
    """
    quarantined = lakehouse.read_stored(QUARANTINE).withColumnRenamed(
        "reason", "first_reason"
    )
    replayed = materialize(parse_lines(quarantined, repairs), "replayed-lines")
    recovered = replayed.filter(is_valid_line())
    if file_names := [
        row.file_name for row in recovered.select("file_name").distinct().collect()
    ]:
        lakehouse.replace_partitions(
            BRONZE, recovered.withColumn("piece", F.concat_ws("-", "piece", "repairs"))
        )
        on_loaded(recovered.select(*BRONZE.columns))
        file_filter = F.col("file_name").isin(file_names)
        still_invalid = replayed.filter(file_filter & ~is_valid_line()).withColumn(
            "reason", F.col("first_reason")
        )
        lakehouse.replace(QUARANTINE, still_invalid, file_filter)
    return replayed
