"""Shared pytest fixtures for the SparkSession and test data folders."""

import os
from pathlib import Path

import pytest

from fitloom.session import build_local_session
from fitloom.sources.reports import OUTPUT_DIR_CONFIG_KEY
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_local_session(os.cpu_count(), settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> str:
    """Return a folder containing the small tables with edge-case rows added."""
    return write_edge_case_tables(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["medium", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def outputs(configure, tmp_path) -> Path:
    """Redirect job reports to a temporary folder and return its path."""
    configure(OUTPUT_DIR_CONFIG_KEY, tmp_path / "outputs")
    return tmp_path / "outputs"


@pytest.fixture
def scattered(configure) -> None:
    """Keep small inputs split across multiple partitions and Arrow batches to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
