"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="revplan-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sample_dirs():
    return {name: str(DATA_DIR / name) for name in ["sf0.001", "sf0.01", "odd"] if (DATA_DIR / name).exists()}
