"""Spark session and data directory fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyglot.plans.catalog import all_queries
from tallyglot.runtime.session import build_session
from tests.support import plain
from tests.support.awkward_tables import write_edge_case_tables, write_tables
from tests.support.queries import SESSION_FIXTURE_BY_DATASET, run_query


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that plans small tables like large ones, in a time zone far from UTC.

    Automatic broadcast joins and adaptive coalescing of shuffle partitions are disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_runs(request, tmp_path_factory):
    """Run a test module's queries concurrently, since a single query leaves most cores idle."""
    queries = all_queries()
    get_fixture = request.getfixturevalue
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module and "run" in item.fixturenames:
            query_name, dataset = item.callspec.params["run"]
            inputs = (
                get_fixture(SESSION_FIXTURE_BY_DATASET[dataset]),
                get_fixture(f"{dataset}_dir"),
            )
            output_dir = tmp_path_factory.mktemp("output")
            futures[item.nodeid] = pool.submit(
                run_query, queries[query_name], *inputs, output_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    """Wait for and return the query run requested with ``@parametrize_query_runs``."""
    return started_runs.pop(request.node.nodeid).result()


@pytest.fixture
def library(run):
    return plain.library(run.data_dir)
