"""Ingest weather data for a run calendar and location list into JSON Lines batches in the landing folder."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.dates import batch_id_of, format_batch_name
from isohyet.operators.payloads import is_usable, validate_responses, transport_failure
from isohyet.operators.raw_lines import (
    batch_name,
    build_daily_records,
    serialize_readings,
    serialize_records,
)
from isohyet.operators.requests import ServiceConfig, plan_gap_requests, plan_requests
from isohyet.sources import landing
from isohyet.sources.scratch import materialize, staged
from isohyet.sources.service import LiveTransport, ResponseSource, Transport

log = logging.getLogger(__name__)


class RunAbortedError(RuntimeError):
    """Raised when an ingest in strict mode encounters a bad response."""


def fetch(requests: DataFrame, transport: Transport) -> DataFrame:
    """Send every request and materialize its response and ``outcome``, so downstream steps and retries never refetch."""
    outcome = F.coalesce(transport_failure(), F.lit("fetched"))
    return materialize(transport(requests).withColumn("outcome", outcome), "responses")


@dataclass(frozen=True)
class RequestedResponses:
    """A response source that fetches each location's lookback window through a transport.

    If ``gaps_of`` is set to a DataFrame of readings, the dates missing from it are fetched instead.
    """

    transport: Transport = LiveTransport()
    service: ServiceConfig = ServiceConfig()
    gaps_of: DataFrame | None = None

    def __call__(self, runs: DataFrame, locations: DataFrame) -> DataFrame:
        if self.gaps_of is None:
            return fetch(plan_requests(runs, locations, self.service), self.transport)
        return fetch(
            plan_gap_requests(runs, self.gaps_of, locations, self.service),
            self.transport,
        )


class BadResponse(NamedTuple):
    """A response that aborts its run, with its status as the reason."""

    response_id: int | None
    location_id: str
    reason: str


@dataclass(frozen=True, order=True)
class RunOutcome:
    """The result of a run, ordered by start time. A single bad response aborts the run, so no records are written."""

    started_at: datetime
    run_id: int
    batch_name: str
    record_count: int
    bad_responses: int = 0
    first_bad: BadResponse | None = field(default=None, compare=False)

    @property
    def landed(self) -> bool:
        """Whether the run succeeded with no bad responses."""
        return self.bad_responses == 0


@dataclass(frozen=True)
class FetchedRuns:
    """Run outcomes ordered by start time, and the serialized lines of the successful runs."""

    outcomes: list[RunOutcome]
    lines: DataFrame


@dataclass(frozen=True)
class Ingest:
    """Writes each run to the landing folder as one batch, atomically and at most once.

    Runs that start within the same second share a batch. With ``strict``, an aborted run raises ``RunAbortedError``
    before any batch is written. With ``compress``, a batch's part files are gzipped.
    """

    responses: ResponseSource
    locations: DataFrame
    landing_folder: str
    source: str = "weather-archive"
    strict: bool = False
    compress: bool = False

    def run(self, runs: DataFrame) -> list[RunOutcome]:
        """Write all pending runs in one Spark job and return an outcome for each run that had responses."""
        with self.fetched(runs) as fetched:
            self.land(fetched.lines)
            return fetched.outcomes

    def land(self, lines: DataFrame) -> None:
        """Write the lines of fetched runs to the landing folder."""
        landing.write_batches(lines, self.landing_folder, self.compress)

    def land_in_steps(
        self, fetched: FetchedRuns, batches_per_write: int | None = None
    ) -> Iterator[Sequence[str]]:
        """Write fetched runs in groups of ``batches_per_write``, yielding the batch names after each write.

        Smaller groups limit how much an interrupted backfill has to rewrite.
        """
        names = dict.fromkeys(
            outcome.batch_name for outcome in fetched.outcomes if outcome.record_count
        )
        for group in batched(names, batches_per_write or max(len(names), 1)):
            self.land(fetched.lines.filter(F.col("batch_name").isin(*group)))
            yield group

    @contextmanager
    def fetched(self, runs: DataFrame) -> Iterator[FetchedRuns]:
        """Fetch and parse the responses of pending runs, keeping them staged until the context exits."""
        pending = runs.filter(~self._has_landed(runs))
        with staged(
            validate_responses(self.responses(pending, self.locations)),
            "judged-responses",
        ) as validated:
            outcomes = _collect_run_outcomes(validated, pending)
            aborted_run_ids = [
                outcome.run_id for outcome in outcomes if not outcome.landed
            ]
            if aborted_run_ids and self.strict:
                raise RunAbortedError(
                    f"Bad responses stopped the runs {aborted_run_ids}."
                )
            usable = validated.filter(~F.col("run_id").isin(aborted_run_ids))
            yield FetchedRuns(
                outcomes,
                serialize_records(
                    build_daily_records(usable, pending, self.locations, self.source)
                ),
            )

    def landed(self, runs: DataFrame) -> list[RunOutcome]:
        """Return outcomes for runs whose batch already exists. A shared batch's records count toward its first run."""
        landed_runs = sorted(
            runs.filter(self._has_landed(runs))
            .select("started_at", "run_id", _batch_name())
            .collect()
        )
        counts = _count_lines_by_batch(
            runs.sparkSession,
            self.landing_folder,
            {run.batch_name for run in landed_runs},
        )
        return [RunOutcome(*run, counts.pop(run.batch_name, 0)) for run in landed_runs]

    def _has_landed(self, runs: DataFrame) -> Column:
        return _batch_name().isin(
            landing.list_batch_names(runs.sparkSession, self.landing_folder)
        )


def _batch_name() -> Column:
    return format_batch_name(batch_id_of(F.col("started_at"))).alias("batch_name")


def _collect_run_outcomes(validated: DataFrame, runs: DataFrame) -> list[RunOutcome]:
    """Collect and log one outcome for each run in the calendar that has responses."""
    response_id = (
        F.col("response_id")
        if "response_id" in validated.columns
        else F.lit(None).cast("bigint")
    )
    bad_count = F.count_if(~is_usable())
    run_stats = (
        validated.groupBy("run_id")
        .agg(
            F.when(bad_count == 0, F.sum("day_count")).otherwise(0).alias("records"),
            bad_count.alias("bad"),
            F.min(
                F.when(
                    ~is_usable(),
                    F.struct("fetched_at", response_id, "location_id", "status"),
                )
            ).alias("first"),
        )
        .join(runs, "run_id")
        .select("started_at", "run_id", _batch_name(), "records", "bad", "first")
    )
    outcomes = sorted(
        RunOutcome(*stats, first_bad and BadResponse(*first_bad[1:]))
        for *stats, first_bad in run_stats.collect()
    )
    for outcome in outcomes:
        if outcome.landed:
            log.info(
                "Run %d has %d records for %s",
                outcome.run_id,
                outcome.record_count,
                outcome.batch_name,
            )
        else:
            log.warning(
                "Run %d is stopped by %s, one of %d",
                outcome.run_id,
                outcome.first_bad,
                outcome.bad_responses,
            )
    return outcomes


def export_readings(readings: DataFrame, folder: str) -> dict[str, int]:
    """Write typed readings as landing-format batches and return the record count of each batch written."""
    landing.write_batches(serialize_readings(readings), folder)
    names = [
        row.batch_name for row in readings.select(batch_name()).distinct().collect()
    ]
    counts = _count_lines_by_batch(readings.sparkSession, folder, names)
    for name, count in counts.items():
        log.info("Exported %d records to %s", count, name)
    return counts


def _count_lines_by_batch(
    spark: SparkSession, folder: str, batch_names: Collection[str]
) -> dict[str, int]:
    if not batch_names:
        return {}
    lines = landing.read_batches(spark, folder).filter(
        F.col("batch_name").isin(*batch_names)
    )
    return dict(sorted(lines.groupBy("batch_name").count().collect()))
