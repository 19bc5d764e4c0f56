"""Jobs over the event feed table (``event_feed.parquet`` in a data folder).

Every job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  Clean events are the feed rows that pass validation, keyed by
the normalised id, timed by the normalised timestamp, sequenced by
``feed_offset`` and clocked on arrival by ``received_at``.  Repeated
deliveries of one message are separate events.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.operators import conflate as C
from hushflow.operators.anomalies import anomalies_per_key as _anomalies_per_key
from hushflow.operators.lateness import late_events
from hushflow.operators.load import service_load
from hushflow.operators.rows import keep_if
from hushflow.operators.validate import label_messages
from hushflow.plans.staging import written
from hushflow.operators.summaries import (
    burst_count_by_gap as _burst_count_by_gap,
    bursts_per_key as _bursts_per_key,
    daily_ingest_metrics,
    distinct_events,
    burst_size_profile as _burst_size_profile,
    ingest_summary as _ingest_summary,
    key_variants as _key_variants,
)
from hushflow.sources.feed import feed_events, feed_rejects, labelled_feed, read_feed

# Moment the end-of-input records of a file run are stamped with.
FILE_RUN_AS_OF = datetime(2026, 3, 20, tzinfo=timezone.utc)
# Moment at which the live engine's state is inspected.
LIVE_AS_OF = datetime(2026, 3, 9, 12, tzinfo=timezone.utc)
# Lateness allowance of the event-time stream.
LATENESS_SECONDS = 7 * 86_400.0

SEQ = "feed_offset"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/event_feed.parquet")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed events: ``feed_offset, received_at, id, ts, payload``."""
    return feed_events(feed(spark, data_dir))


def written_events(spark: SparkSession, data_dir: str, payload: bool = True, received_by: datetime | None = None) -> DataFrame:
    """Clean feed events written once as a table, for jobs that read them twice.

    Jobs that don't return payloads leave them out, and those that look at a
    moment read only what was ``received_by`` then.
    """
    messages = feed(spark, data_dir)
    if received_by is not None:
        messages = messages.where(F.col("received_at") <= F.lit(received_by).cast("timestamp"))
    return written(feed_events(messages, payload), "feed-events")


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message with the first validation rule it breaks (NULL when clean)."""
    return label_messages(feed(spark, data_dir).select("feed_offset", "raw")).select("feed_offset", "error_code")


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouping key of every object message that has an ``id`` (NULL when empty)."""
    lab = labelled_feed(feed(spark, data_dir))
    return keep_if(lab, F.col("json_ok") & F.col("is_object") & F.col("has_id"),
                   ["feed_offset", F.col("key").alias("id")])


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC instant of every object message that has a ``timestamp`` (NULL when invalid)."""
    lab = labelled_feed(feed(spark, data_dir))
    return keep_if(lab, F.col("json_ok") & F.col("is_object") & F.col("has_timestamp"),
                   ["feed_offset", F.col("event_ts").alias("ts")])


def quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: rejected messages with text, error code, message and rejection time."""
    return written(feed_rejects(feed(spark, data_dir)), "feed-quarantine")


def distinct_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean feed event once, redelivered copies folded into the first delivery."""
    return distinct_events(labelled_feed(feed(spark, data_dir)))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected message counts and distinct keys among accepted messages."""
    return _ingest_summary(labelled_feed(feed(spark, data_dir)))


def daily_ingest_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: message counts and an estimate of distinct keys."""
    return daily_ingest_metrics(labelled_feed(feed(spark, data_dir)))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, how many raw id spellings fold into it."""
    return _key_variants(feed(spark, data_dir))


def conflate_by_key(spark: SparkSession, data_dir: str, as_of=FILE_RUN_AS_OF) -> DataFrame:
    """One record per key over the whole feed, stamped ``as_of``."""
    return C.conflate_by_key(events(spark, data_dir), as_of, seq=SEQ)


def conflate_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """One record per 30-second event-time burst of each key."""
    return C.conflate_bursts(events(spark, data_dir), gap_seconds, seq=SEQ)


def conflate_arrivals(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """One record per burst of arrivals (30 s without arrivals ends one)."""
    return C.conflate_arrivals(events(spark, data_dir), gap_seconds, seq=SEQ)


def conflate_capped(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0,
                    max_events: int = 10_000) -> DataFrame:
    """Event-time burst records cut into chunks of at most 10,000 events."""
    out = C.conflate_capped(written_events(spark, data_dir), gap_seconds, max_events,
                            seq=SEQ, first_seq=SEQ, store=lambda slices: written(slices, "feed-slices"))
    return out.withColumnRenamed(f"first_{SEQ}", "first_offset")


def burst_count_by_gap(spark: SparkSession, data_dir: str,
                       gaps=(30, 1800, 21600, 86400)) -> DataFrame:
    """Number of event-time bursts over all keys at several quiet gaps."""
    return _burst_count_by_gap(events(spark, data_dir), gaps, seq=SEQ)


def bursts_per_key(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """Per key: events, bursts, largest burst, longest burst duration, first and last time."""
    return _bursts_per_key(events(spark, data_dir), gap_seconds, seq=SEQ)


def _arrival_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sequence_arrivals(written_events(spark, data_dir, payload=False), seq=SEQ)


def flag_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event with the previous arrival's timestamp in its chunk and a skew flag."""
    return _arrival_flags(spark, data_dir).select(
        "feed_offset", "id", "ts", "prev_ts", "clock_skew"
    )


def flag_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event flagged when strictly older than the previous arrival in its chunk."""
    return _arrival_flags(spark, data_dir).select("feed_offset", "id", "ts", "out_of_order")


def anomalies_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: events, skewed, out-of-order and doubly flagged events."""
    return _anomalies_per_key(_arrival_flags(spark, data_dir))


def replay_live_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live debouncer replayed over the feed log: one record per capped arrival chunk."""
    return C.replay_engine(written_events(spark, data_dir), seq=SEQ).select(
        *C.RECORD_COLUMNS, "first_received_at", "skewed_events", "out_of_order_events"
    )


def service_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live debouncer's load per hour, to size its state: events, records, open keys, longest hold."""
    clean = written_events(spark, data_dir, payload=False)
    records = C.replay_engine(clean, seq=SEQ).select("first_received_at", "conflation_timestamp")
    return service_load(clean, written(records, "record-times"))


def open_bursts(spark: SparkSession, data_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    """Keys whose live burst is still open at ``as_of``."""
    return C.open_bursts(written_events(spark, data_dir, payload=False, received_by=as_of), as_of, seq=SEQ)


def conflation_summary(spark: SparkSession, data_dir: str, as_of=LIVE_AS_OF) -> DataFrame:
    """The live engine's counters at ``as_of``."""
    return C.conflation_summary(written_events(spark, data_dir, payload=False, received_by=as_of), as_of, seq=SEQ)


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event's rank among its key's events in ``(ts, feed_offset)`` order."""
    return C.order_events(written_events(spark, data_dir, payload=False), seq=SEQ).select(
        "feed_offset", "id", "ts", "event_rank"
    )


def late_rows_dropped(spark: SparkSession, data_dir: str,
                      lateness_seconds: float = LATENESS_SECONDS) -> DataFrame:
    """Clean events more than the lateness allowance behind the greatest earlier timestamp."""
    return late_events(written_events(spark, data_dir, payload=False), lateness_seconds, seq=SEQ).where(
        "late"
    ).select("feed_offset", "id", "ts", "received_at", "max_ts_before", "behind_us")


def event_time_bursts_on_time(spark: SparkSession, data_dir: str,
                              gap_seconds: float = 30.0,
                              lateness_seconds: float = LATENESS_SECONDS) -> DataFrame:
    """Event-time burst records over the clean events that are not late."""
    on_time = late_events(events(spark, data_dir), lateness_seconds, seq=SEQ).where(~F.col("late"))
    return C.conflate_bursts(on_time, gap_seconds, seq=SEQ)


def burst_size_profile(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """Size and duration quantiles of the feed's event-time bursts, to choose caps and gaps."""
    return _burst_size_profile(conflate_bursts(spark, data_dir, gap_seconds), gap_seconds)
