"""Shared fixtures: one local Spark session and DuckDB views over the store tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

STORE_TABLES = (
    "merchant", "buyer", "product", "purchase", "purchase_detail", "stock",
    "inventory_movement", "behavior", "change_message", "event_message", "realtime_event",
)


def data_root(name: str) -> str:
    """A folder of store tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="marketlens-case-")
