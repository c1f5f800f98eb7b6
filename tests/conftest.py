"""Shared fixtures for the Spark session and the input table directories used by the query tests."""

import os

import pytest

from pairmill.session import build_session
from tests.awkward import write_edge_case_tables
from tests.query_runs import QueryRuns
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def usual_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["usual", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="session")
def query_runs(spark, usual_tables, awkward_tables):
    """Run the jobs on the standard tables with Spark defaults, and on the edge-case tables with auto-broadcast off."""
    sessions = {usual_tables: spark.newSession(), awkward_tables: spark.newSession()}
    sessions[awkward_tables].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    runs = QueryRuns(sessions)
    yield runs
    runs.stop()


@pytest.fixture(scope="session", autouse=True)
def early_start(request):
    """Start the jobs in the background, alongside other tests, if any selected test needs their results."""
    if any("query_runs" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("query_runs")


@pytest.fixture
def rows_of(query_runs, folder):
    return lambda job: query_runs.rows(job, folder)
