"""Sequential, incremental processing of the run calendar on top of existing history."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import RAW_SUFFIX
from isohyet.operators.bronze import to_bronze
from isohyet.operators.frames import create_single_row_df
from isohyet.plans import incremental
from isohyet.plans.concurrency import run_concurrently
from isohyet.plans.ingest import Ingest, RunOutcome
from isohyet.plans.layers import replace_bronze
from isohyet.plans.loads import load_lines, read_bronze_for_files
from isohyet.sources import landing
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.tables import BY_LOAD, SILVER, Table

RUN_LOG = Table(
    "gold",
    "run_log",
    {
        "run_id": "bigint",
        "landed": "boolean",
        "record_count": "bigint",
        "new_days": "bigint",
        "refetched_days": "bigint",
        "silver_rows": "bigint",
    },
    (BY_LOAD,),
)


def import_history(lakehouse: Lakehouse, history: DataFrame) -> None:
    """Initialize all layers from historical readings.

    A rebuild reads only the raw files, so export the readings to the landing folder to preserve them across rebuilds.
    """
    run_concurrently(
        lakehouse.spark,
        lambda: replace_bronze(lakehouse, history),
        lambda: incremental.initialize_from_history(lakehouse, history),
    )


def run_schedule(
    ingest: Ingest, lakehouse: Lakehouse, runs: DataFrame
) -> list[RunOutcome]:
    """Process every run not marked as completed in ``RUN_LOG`` and return their outcomes.

    Pending runs are landed and loaded together. Batches already landed by any job are not refetched. The runs are
    then applied to silver and gold one at a time. A run's day counts are logged before silver is updated and its
    ``silver_rows`` afterwards, so a run interrupted in between is reapplied and keeps its original counts.
    """
    lakehouse.create(RUN_LOG, SILVER)
    entries_by_run_id = {
        entry.run_id: entry.asDict() for entry in lakehouse.read(RUN_LOG).collect()
    }
    completed_run_ids = [
        run_id
        for run_id, entry in entries_by_run_id.items()
        if entry["silver_rows"] is not None
    ]
    silver_row_count = lakehouse.read(SILVER).count()
    outcomes = []
    for outcome, readings in _land_and_load(
        ingest, lakehouse, runs.filter(~F.col("run_id").isin(completed_run_ids))
    ):
        entry = {
            "run_id": outcome.run_id,
            "landed": outcome.landed,
            "record_count": outcome.record_count,
        }
        entry |= {"new_days": 0, "refetched_days": 0, "silver_rows": None}
        if outcome.record_count:
            changes = incremental.SilverChanges.of(lakehouse, readings)
            day_counts = {
                "new_days": changes.new_days,
                "refetched_days": changes.refetched_days,
            }
            entry = entries_by_run_id.get(outcome.run_id) or entry | day_counts
            _write_run_log(lakehouse, entry)
            incremental.apply_readings(lakehouse, readings, changes=changes)
            silver_row_count += changes.new_days
        _write_run_log(lakehouse, entry | {"silver_rows": silver_row_count})
        outcomes.append(outcome)
    return outcomes


def _land_and_load(
    ingest: Ingest, lakehouse: Lakehouse, runs: DataFrame
) -> Iterator[tuple[RunOutcome, DataFrame]]:
    """Land the runs and load them into bronze, then yield each run's outcome and readings in start time order."""
    already_landed = ingest.landed(runs)
    with ingest.fetched(runs) as fetched:
        ingest.land(fetched.lines)
        outcomes = sorted([*already_landed, *fetched.outcomes])
        runs_per_batch = Counter(
            outcome.batch_name for outcome in outcomes if outcome.record_count
        )
        lines = landing.read_lines(lakehouse.spark, ingest.landing_folder)
        load_lines(
            lakehouse,
            lines.filter(
                F.col("file_name").isin([name + RAW_SUFFIX for name in runs_per_batch])
            ),
        )
        for outcome in outcomes:
            if runs_per_batch[outcome.batch_name] > 1:
                yield outcome, to_bronze(
                    fetched.lines.filter(F.col("run_id") == outcome.run_id)
                )
            else:
                yield outcome, read_bronze_for_files(
                    lakehouse, [outcome.batch_name + RAW_SUFFIX]
                )


def _write_run_log(lakehouse: Lakehouse, entry: dict) -> None:
    lakehouse.write_load(
        RUN_LOG,
        create_single_row_df(lakehouse.spark, **entry),
        f"run-{entry['run_id']}",
    )
