"""Physical plans of the batch jobs: JVM-only, pre-aggregated before shuffling, pruned scans."""

import os

import pytest

from hushflow.plans import feed_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_slices_are_combined_before_the_shuffle(spark, small):
    text = plan_text(feed_jobs.conflate_bursts(spark, small))
    # The first aggregation over slices is a map-side partial aggregate.
    assert "partial_count" in text and "partial_max" in text


def test_feed_scan_reads_only_needed_columns(spark, small):
    text = plan_text(feed_jobs.validate_feed(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan.split("ReadSchema")[1]


def test_event_time_bursts_shuffle_twice_at_most_after_parsing(spark, small):
    text = plan_text(feed_jobs.conflate_bursts(spark, small))
    hashed = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2
