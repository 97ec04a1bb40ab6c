"""Shared fixtures: a local Spark session, per-test workspaces and input data directories."""

import os
from pathlib import Path

import pytest

from isohyet.queries.workspace import Workspace
from isohyet.session import LOCAL_SETTINGS, build_session
from tests.awkward import write_edge_case_tables

JAVA_OPTIONS_KEY = "spark.driver.extraJavaOptions"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            # Tests run many short queries, so tune the JIT for fast startup rather than peak performance.
            JAVA_OPTIONS_KEY: LOCAL_SETTINGS[JAVA_OPTIONS_KEY]
            + " -XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def lakehouse(workspace):
    return workspace.lakehouse


@pytest.fixture
def spark_setting(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
