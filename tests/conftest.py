"""Shared fixtures: one local Spark session and the table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="polarity-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("polarity-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="polarity-case-")
