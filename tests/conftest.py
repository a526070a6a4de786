"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from propensa.session import build_session
from tests.deliveries import make_edge_case_tables, write_extracts

pytest.register_assert_rewrite("tests.compare")

TEST_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Tests that check job metrics read them from a single uncompressed event log.
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    # Use a time zone with daylight saving time to expose DST-dependent arithmetic.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start Spark in an empty directory so that workers lack the package, as on a cluster."""
    with chdir(tmp_path_factory.mktemp("session")):
        return build_session("propensa-tests", TEST_CONF)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def apply_overrides(overrides: Mapping[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
