"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["shop_orders", "shop_customers", "shop_products", "retail_sales", "sales_versions", "sales_deletions", "load_marks"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf* table sets", returncode=2)
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # A configured shared folder is kept; tests only fill in a missing one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
