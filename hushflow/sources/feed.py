"""The event feed: one row per message taken off the event stream.

Columns: ``feed_offset`` (unique position), ``shard``, ``received_at`` (the
arrival clock) and ``raw`` (the message text, NULL for an empty message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushflow.operators.validate import clean_events, label_messages, quarantine
from hushflow.sources.parallelism import spread

FEED_SCHEMA = "feed_offset BIGINT, shard INT, received_at TIMESTAMP, raw STRING"

FEED_COLUMNS = ("feed_offset", "shard", "received_at", "raw")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed messages from Parquet with a fixed schema, spread for parsing."""
    return spread(spark.read.schema(FEED_SCHEMA).parquet(path))


def labelled_feed(feed: DataFrame) -> DataFrame:
    """Every feed message with its validation label and, when clean, its event."""
    return label_messages(feed.select(*FEED_COLUMNS), "raw")


def feed_events(feed: DataFrame, payload: bool = True) -> DataFrame:
    """Clean feed events: ``feed_offset, received_at, id, ts, payload``.

    Repeated messages stay repeated: each delivery is an event.  Jobs that
    don't look at payloads save the work of writing them out.
    """
    return clean_events(labelled_feed(feed), keep=("feed_offset", "received_at"), payload=payload)


def feed_rejects(feed: DataFrame, rejected_at=None) -> DataFrame:
    """Rejected feed messages, in the quarantine layout keyed by ``feed_offset``."""
    return quarantine(labelled_feed(feed), "raw", keep=("feed_offset",),
                      rejected_at=rejected_at)
