"""Pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.tables import generate_edge_case_tables, write_tables
from wattledger import settings
from wattledger.session import build_session

_FAILURE_INTERVAL_SECONDS = 1.5
_NUM_FAILURES = 8


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a non-UTC time zone with daylight saving time, to expose time zone dependencies."""
    config = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@contextmanager
def tiny_size_limits(spark: SparkSession) -> Iterator[None]:
    """Lower size thresholds to force the large-table code paths: slicing, salted joins and quantile refinement."""
    limits = {
        settings.BROADCAST_BYTES.key: 0,
        settings.MIN_SLICE_ROWS.key: 1,
        settings.QUANTILE_SORT_ROWS.key: 8,
    }
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in limits:
            spark.conf.unset(key)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with tiny_size_limits(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor failures by periodically dropping all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(_NUM_FAILURES):
            if not stop_event.wait(_FAILURE_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=inject_failures)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against each data directory. The edge-case data also uses the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
