"""Large inputs: messages are dealt over tasks, parsed once, and read back in splits."""

import json
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from conftest import at, feed_frame
from hushflow.sources.feed import feed_events, labelled_feed, read_feed
from hushflow.streaming import event_time

MESSAGES = 400


@pytest.fixture()
def folder(spark, tmp_path):
    """A feed whose file is one row group; its messages are made up for the test."""
    rows = [(i, at(i), json.dumps({"id": f"k{i % 7}", "timestamp": at(i).isoformat(), "payload": {"n": i}})) for i in range(MESSAGES)]
    feed_frame(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/event_feed.parquet")
    return str(tmp_path)


def most_rows(df):
    return max(row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture()
def small_splits(spark):
    """Treat the small feed like a large one when Spark sizes splits and partitions."""
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_row_group_is_dealt_over_tasks(spark, folder, small_splits):
    feed = read_feed(spark, f"{folder}/event_feed.parquet")
    assert feed.count() == MESSAGES
    assert most_rows(feed) < MESSAGES / 2


def test_validation_is_compiled(spark, folder, capsys):
    """The JVM interprets generated methods of more than 8,000 bytes."""
    labelled_feed(spark.read.parquet(f"{folder}/event_feed.parquet")).select(
        "feed_offset", "received_at", "raw", "error_code", "error", "id", "ts", "payload").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8_000


def test_event_time_stream_parses_each_message_once(spark, folder, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def count(frames, seen):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    def counted(feed):
        events = feed_events(feed)
        return events.mapInPandas(partial(count, seen=parsed), events.schema)

    monkeypatch.setattr(event_time, "feed_events", counted)
    event_time.run_event_time_stream(spark, folder, f"{folder}/out")
    assert event_time.stream_counters(spark, f"{folder}/out").first().events_processed == MESSAGES
    assert parsed.value == MESSAGES
