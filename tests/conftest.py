"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runaudit.plans.common import scratch_store
from runaudit.session import build_session
from runaudit.sources.lake import Lake
from runaudit.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.retainedExecutions": "20",
    # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
    "spark.sql.session.timeZone": "America/St_Johns",
}
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def side_by_side(request) -> Callable[[Callable], None]:
    """Run a check concurrently for all selected cases of a parametrized test and report the current case's result.

    Small Spark jobs are dominated by single-threaded query planning, so several can run in parallel.
    """

    def run_concurrently(check: Callable) -> None:
        if OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(max_workers=4) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[OUTCOME_KEY] = pool.submit(
                            check, **item.callspec.params
                        )
        request.node.stash[OUTCOME_KEY].result()

    return run_concurrently


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing one month of realistic sample data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def lake_of(spark, tmp_path_factory) -> Callable[..., Lake]:
    """Return a factory that builds a Lake from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: Lake(
        spark, write_tables(tmp_path_factory.mktemp("lake"), **tables)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def store_of(lake_of) -> Callable[..., Store]:
    """Return a factory that builds a Store backed by a Lake with the given rows."""
    return lambda **tables: scratch_store(lake_of(**tables))
