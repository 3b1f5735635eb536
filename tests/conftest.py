"""Shared Spark session and small event fixtures."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sessionflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sessionflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


# Shop events made up for the tests: category, product, user, and seconds after
# 2026-03-02 00:00:00 UTC. Idle times of exactly 300 s and of 301 s occur.
SAMPLE = [
    ("garden", "watering can", "ada", [0, 120, 420]),
    ("garden", "rake", "ada", [60, 721]),
    ("garden", "seed tray", "bo", [1000, 1000, 1045]),
    ("lamps", "desk lamp", "ada", [30, 90]),
    ("lamps", "bulb", "ada", [390]),
    ("lamps", "desk lamp", "cy", [50]),
    ("lamps", "bulb", "cy", [2000, 2059]),
    ("toys", "kite", "bo", [500, 740, 980]),
    ("toys", "yo-yo, red", "dee", [10]),
]

BASE_EPOCH = 1772409600  # 2026-03-02 00:00:00 UTC


def time_text(seconds):
    return f"2026-03-02 {seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def sample_rows():
    return [(cat, prod, user, time_text(t), "page_view") for cat, prod, user, times in SAMPLE for t in times]
