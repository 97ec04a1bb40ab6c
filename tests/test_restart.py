"""Tests that a restart skips completed work and rebuilds stale output. All rows and malformed lines are synthetic."""

from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest

from isohyet.plans import layers
from isohyet.plans.ingest import Ingest
from isohyet.plans.refresh import PENDING_BUILD, Refresh, RefreshStep
from isohyet.sources.service import RecordedResponses
from isohyet.sources.tables import BRONZE, QUARANTINE, SILVER
from tests import builders
from tests.builders import raw_line, make_reading
from tests.comparison import assert_same_rows


@pytest.fixture
def refresh(lakehouse, tmp_path):
    (tmp_path / "old.jsonl").write_text(raw_line(make_reading("b")) + "\n{broken\n")
    recorded_responses = RecordedResponses(builders.responses(builders.make_response()))
    return Refresh(
        Ingest(
            recorded_responses, builders.locations(builders.location()), str(tmp_path)
        ),
        lakehouse,
    )


def run_until(refresh: Refresh, last_step: RefreshStep) -> set[str]:
    """Run the refresh up to and including `last_step` and return the bronze table's data files."""
    with closing(refresh.steps(builders.runs(builders.run()))) as steps:
        assert last_step in steps
    return set(refresh.lakehouse.read(BRONZE).inputFiles())


def test_restart_reuses_completed_bronze_and_next_refresh_rebuilds_it(spark, refresh):
    bronze_files = run_until(refresh, RefreshStep.BRONZE)
    # Simulate a new process, which must discover the tables from their directories alone.
    for table in (BRONZE, QUARANTINE, PENDING_BUILD):
        spark.sql(f"DROP TABLE {refresh.lakehouse.name(table)}")
    assert run_until(replace(refresh), RefreshStep.GOLD) == bronze_files
    assert_same_rows(refresh.lakehouse.read(SILVER).select("location_id"), zip("aab"))
    assert run_until(refresh, RefreshStep.BRONZE).isdisjoint(bronze_files)


def test_restart_rebuilds_bronze_after_any_change(refresh):
    def assert_restart_loads(location_ids: str):
        run_until(refresh, RefreshStep.BRONZE)
        assert_same_rows(
            refresh.lakehouse.read(BRONZE).select("location_id"), zip(location_ids)
        )

    landing_folder = Path(refresh.ingest.landing_folder)
    assert_restart_loads("aab")
    (landing_folder / "new.jsonl").write_text(raw_line(make_reading("c")))
    assert_restart_loads("aabc")
    (landing_folder / "new.jsonl").write_text(raw_line(make_reading("d")))
    assert_restart_loads("aabd")
    layers.replace_bronze(refresh.lakehouse, builders.readings(make_reading("e")))
    assert_restart_loads("aabd")
    with pytest.raises(layers.InvalidLinesError):
        run_until(replace(refresh, strict=True), RefreshStep.BRONZE)
