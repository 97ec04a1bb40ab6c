"""The daily refresh: ingest, archive, rebuild the layers and run data quality checks."""

import hashlib
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from enum import IntEnum, StrEnum, auto

from pyspark.sql import DataFrame, Row

from isohyet.functions.dates import DEFAULT_DAYS_BACK
from isohyet.operators.frames import create_single_row_df
from isohyet.operators.quality import Rule, build_check_report
from isohyet.operators.requests import create_single_run
from isohyet.plans import layers
from isohyet.plans.archive import Archive
from isohyet.plans.ingest import Ingest, RunOutcome
from isohyet.sources import landing
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.tables import BRONZE, BY_LOAD, QUARANTINE, Table

log = logging.getLogger(__name__)

# Checkpoint holding the digest of a completed bronze build until silver and gold are rebuilt.
PENDING_BUILD = Table("bronze", "pending_build", {"digest": "string"}, (BY_LOAD,))


class RefreshStep(StrEnum):
    """Steps after which a refresh has persisted its progress."""

    LANDING = auto()
    ARCHIVE = auto()
    BRONZE = auto()
    SILVER = auto()
    GOLD = auto()


class ExitStatus(IntEnum):
    """Exit codes reported to the scheduler. Code 2 is reserved for command-line usage errors."""

    SUCCEEDED = 0
    CHECKS_FAILED = 1
    FETCH_FAILED = 3


@dataclass(frozen=True)
class RefreshReport:
    """Outcomes of the pending runs, and one result row per data quality check."""

    runs: Sequence[RunOutcome]
    checks: Sequence[Row] = ()

    @property
    def failed_checks(self) -> list[Row]:
        """The checks that did not pass."""
        return [check for check in self.checks if not check.passed]

    @property
    def verdict(self) -> ExitStatus:
        """The exit status. Failed runs take precedence over failed checks; invalid lines alone are not a failure."""
        if not all(run.landed for run in self.runs):
            return ExitStatus.FETCH_FAILED
        return ExitStatus.CHECKS_FAILED if self.failed_checks else ExitStatus.SUCCEEDED


@dataclass(frozen=True)
class Refresh:
    """The refresh job for one deployment.

    The job holds no in-memory state. Landed batches and archived files are skipped and tables are overwritten, so
    a refresh interrupted at any point can be resumed by rerunning it with the same runs. A bronze table completed
    by the interrupted refresh is reused, provided that neither it nor any raw file has changed since.
    """

    ingest: Ingest
    lakehouse: Lakehouse
    archive: Archive = Archive()
    strict: bool = False
    rules: Sequence[Rule] = layers.LAYER_RULES

    def run_day(
        self, run_date: date | None = None, days_back: int = DEFAULT_DAYS_BACK
    ) -> RefreshReport:
        """Refresh with a single new run starting at ``run_date``, which defaults to now."""
        return self.run(create_single_run(self.lakehouse.spark, run_date, days_back))

    def run(self, runs: DataFrame) -> RefreshReport:
        """Refresh with all pending runs in a run calendar, and return the run outcomes and check results.

        Failed runs and quarantined lines do not abort the refresh; any other error does. The tables stay published
        regardless of the exit status.
        """
        outcomes = []
        for step in self.steps(runs, on_fetched=outcomes.extend):
            log.info("Finished the %s step", step)
        report = RefreshReport(
            outcomes,
            sorted(
                build_check_report(
                    layers.read_layer_tables(self.lakehouse), self.rules
                ).collect()
            ),
        )
        if report.failed_checks:
            log.warning(
                "The tables are published but did not pass. %s",
                layers.ChecksFailedError(report.failed_checks),
            )
        log.info("The refresh ended with the verdict %s", report.verdict.name)
        return report

    def steps(
        self,
        runs: DataFrame,
        batches_per_write: int | None = None,
        on_fetched: Callable[[Sequence[RunOutcome]], None] = lambda outcomes: None,
    ) -> Iterator[RefreshStep]:
        """Run every step before the data quality checks, yielding each time progress is persisted."""
        with self.ingest.fetched(runs) as fetched:
            on_fetched(fetched.outcomes)
            for _ in self.ingest.land_in_steps(fetched, batches_per_write):
                yield RefreshStep.LANDING
        self.archive.store(
            self.lakehouse.spark, self.ingest.landing_folder, only_changed=True
        )
        yield RefreshStep.ARCHIVE
        bronze = self._build_or_resume_bronze()
        yield RefreshStep.BRONZE
        layers.publish_silver(self.lakehouse, bronze)
        yield RefreshStep.SILVER
        layers.publish_gold(self.lakehouse)
        self.lakehouse.clear(PENDING_BUILD)
        yield RefreshStep.GOLD

    def _build_or_resume_bronze(self) -> DataFrame:
        lakehouse = self.lakehouse
        landing_folder = self.ingest.landing_folder
        # Fingerprint before the build so that a file landing mid-build is detected as a change.
        raw_fingerprint = landing.fingerprint(lakehouse.spark, landing_folder)
        pending_build = (
            lakehouse.read(PENDING_BUILD).first()
            if lakehouse.has_rows(PENDING_BUILD)
            else None
        )
        if pending_build and pending_build.digest == self._build_digest(
            raw_fingerprint
        ):
            log.info(
                "Resuming from the bronze table that a stopped refresh has finished"
            )
            return lakehouse.read(BRONZE)
        bronze = layers.publish_bronze(lakehouse, landing_folder, self.strict)
        if digest := self._build_digest(raw_fingerprint):
            lakehouse.write_load(
                PENDING_BUILD,
                create_single_row_df(lakehouse.spark, digest=digest),
                BRONZE.name,
            )
        return bronze

    def _build_digest(self, raw_fingerprint: str) -> str | None:
        """Hash the raw file fingerprint, the strict flag, and the bronze and quarantine data file paths.

        Every write creates new file names, so it changes the digest. Returns None if no data files are listed.
        """
        files = []
        for table in filter(self.lakehouse.exists, (BRONZE, QUARANTINE)):
            self.lakehouse.create(table)
            self.lakehouse.spark.catalog.refreshTable(self.lakehouse.name(table))
            files += self.lakehouse.read_stored(table).inputFiles()
        return (
            hashlib.sha256(
                repr((raw_fingerprint, self.strict, sorted(files))).encode()
            ).hexdigest()
            if files
            else None
        )
