"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymark.session import build_session
from tallymark.sources.merge_table import BUCKETS_SETTING
from tallymark.storage import CHECKPOINT_DIR_SETTING
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    QueryResultCache,
    create_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny query plans, which is fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        BUCKETS_SETTING: "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallymark-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    return create_session(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session", params=["spark", "cluster_like"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def runs(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[QueryResultCache]:
    """Cache built-in query results. Queries for the selected tests run concurrently, as planning is the bottleneck."""
    cases = {
        "sample": ({}, sample_dir),
        "awkward": ({}, awkward_dir),
        "awkward_split": (CLUSTER_LIKE_SETTINGS, awkward_dir),
        "empty": ({}, empty_dir),
    }
    with QueryResultCache(spark, cases) as result_cache:
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if "query" in params and "case" in params:
                result_cache.start(params["query"], params["case"])
        yield result_cache
