"""Shared fixtures: one local Spark session and DuckDB views of the tables.

Test data comes from the folder named by ``TEST_DATA_DIR`` (holding the
sf0.001, sf0.01 and sf0.1 table folders and ``odd``).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from acctsentry.session import RECOMMENDED_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="acctsentry-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("acctsentry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, root) -> str:
    return os.path.join(root, request.param)
