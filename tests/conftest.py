"""Shared fixtures: one local Spark session and the stored table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from lapsewise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def smallest(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    work = str(tmp_path_factory.mktemp("work"))
    session = build_session(
        "local[*]",
        shuffle_partitions=8,
        **{"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": work},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()
