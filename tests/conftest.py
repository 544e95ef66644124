"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from countyloom.session import get_or_create_session
from tests.made_up import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support")


def get_folder_from_env(env_var: str) -> Path:
    """Return the directory set in `env_var`, failing the test if the variable is unset."""
    if env_var not in os.environ:
        pytest.fail(f"set {env_var}, as the README describes", pytrace=False)
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_folder_from_env("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(get_folder_from_env("TEST_DATA_DIR") / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the synthetic edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
