"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest

from tests import worlds
from touchline.plans.dataset import Dataset
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs many tiny jobs, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return worlds.write(
        worlds.generate_edge_case_dataset(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return worlds.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def _results_by_folder():
    return defaultdict(dict)


@pytest.fixture
def shared_linkage(monkeypatch, _results_by_folder):
    """Cache the linkage and summary per data directory across jobs to speed up the suite."""
    original_init = Dataset.__init__

    def init_with_shared_state(self, spark, data_dir):
        self.__dict__ = _results_by_folder[data_dir]
        original_init(self, spark, data_dir)

    monkeypatch.setattr(Dataset, "__init__", init_with_shared_state)
