"""Shared Spark session and data folders for the tests.

The session is local, with small shuffle partitions, no web UI, and a warehouse and
checkpoint folder of its own under a fresh temporary folder (a cluster names a shared
``spark.checkpoint.dir`` instead). ``TEST_DATA_DIR`` names the folder holding ``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subscriber_analytics.session import apply_recommended


@pytest.fixture(scope="session")
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(work_dir):
    builder = (SparkSession.builder.master("local[8]").appName("subscriber-analytics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.warehouse.dir", f"{work_dir}/warehouse")
               .config("spark.checkpoint.dir", f"{work_dir}/checkpoints"))
    session = apply_recommended(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")
