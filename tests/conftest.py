"""Shared fixtures: a local Spark session and helpers to build small inputs."""

from __future__ import annotations

import os
import sys
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

UTC = timezone.utc
BASE = datetime(2025, 1, 1, 14, 23, 0, tzinfo=UTC)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hushflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hushflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def at(seconds: float) -> datetime:
    """An instant ``seconds`` after the fixtures' base time."""
    return BASE + timedelta(seconds=seconds)


FEED_SCHEMA = "feed_offset BIGINT, shard INT, received_at TIMESTAMP, raw STRING"


def feed_frame(spark, messages):
    """A feed table from ``(offset, received_at, raw)`` triples."""
    return spark.createDataFrame(
        [(o, 0, r, raw) for o, r, raw in messages], FEED_SCHEMA
    )
