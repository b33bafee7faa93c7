"""Shared fixtures: one local session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="freightlens-tests-")
    session = (SparkSession.builder
               .master("local[4]")
               .appName("freightlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"
