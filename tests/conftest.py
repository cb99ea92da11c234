"""Shared pytest fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from lexibind.operators.lookup import BROADCAST_LIMIT_SETTING
from lexibind.session import build_session
from tests.support import settings, write_tables

TEST_SETTINGS = {
    "spark.driver.memory": "3g",
    # Tests run many small plans once each, so full JIT optimisation of generated code costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(local_cores=4, settings=TEST_SETTINGS)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a function that writes the given rows as imported tables and returns their folder."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def staged_folders(tmp_path, monkeypatch) -> Callable[[], set[str]]:
    """Isolate the shared scratch folder for this test, and return a function that lists its staged table names."""
    monkeypatch.setattr(
        "lexibind.sources.scratch.shared_folder", lambda spark: f"{tmp_path}/shared"
    )
    return lambda: {folder.name for folder in tmp_path.glob("shared/lexibind/stage-*")}


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
