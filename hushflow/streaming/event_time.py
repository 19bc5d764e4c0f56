"""Streaming event-time burst records with a lateness allowance.

An event is late, and dropped, when its timestamp lies more than the
allowance before the greatest timestamp of any earlier event (in arrival
order).  The rule is per event, so the result does not depend on how the
stream is cut into micro-batches: after the input is drained and the last
bursts are flushed, the output equals batch conflation of the on-time events.

State between micro-batches is the slice summaries (see
:mod:`hushflow.operators.bursts`) of bursts that may still grow, plus the
greatest timestamp seen.  A burst is emitted once its last timestamp plus
the gap lies before that greatest timestamp minus the allowance, the horizon:
no on-time event can reach it any more.

The state is kept in periods of event time (see :mod:`hushflow.sinks.parts`).
A batch reads and rewrites the periods that its events fall in and those up to
the horizon, where bursts end, and leaves the rest alone.  A burst that ends
before the horizon has all its slices there, so no other period can change it.
Each batch writes a version of its own, so a replayed batch starts from the
same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushflow.operators.bursts import number_bursts, seconds_to_micros, slice_summaries
from hushflow.operators.lateness import late_events
from hushflow.sinks.parts import manifest, read_parts, replace_parts, versions
from hushflow.sources.feed import feed_events
from hushflow.streaming.common import (
    batch_ids,
    batch_path,
    latest_before,
    read_batches,
    run_to_end,
    staging_table,
    write_batch,
)
from hushflow.streaming.intake import feed_stream

RECORD_SCHEMA = (
    "id STRING, first_event_timestamp TIMESTAMP, last_event_timestamp TIMESTAMP, "
    "total_events BIGINT, final_payload STRING, conflation_timestamp TIMESTAMP"
)
LATE_SCHEMA = (
    "feed_offset BIGINT, id STRING, ts TIMESTAMP, received_at TIMESTAMP, "
    "max_ts_before TIMESTAMP, behind_us BIGINT"
)
STATE_SCHEMA = (
    "id STRING, _slice BIGINT, n BIGINT, lo BIGINT, hi BIGINT, "
    "last STRUCT<_o0: BIGINT, _o1: BIGINT, _payload: STRING>"
)
META_SCHEMA = "max_ts_us BIGINT, events BIGINT, dropped BIGINT, emitted BIGINT"

#: Periods of state that the lateness allowance is cut into.
PERIODS = 64


def _period_slices(gap_us: int, lateness_us: int) -> int:
    """Slices in one period of state."""
    return max(1, lateness_us // (PERIODS * gap_us))


def _merged(slices: DataFrame) -> DataFrame:
    return slices.groupBy("id", "_slice").agg(
        F.sum("n").cast("long").alias("n"), F.min("lo").alias("lo"),
        F.max("hi").alias("hi"), F.max("last").alias("last"),
    )


def _records(numbered: DataFrame, gap_us: int) -> DataFrame:
    return numbered.groupBy("id", "burst").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.sum("n").cast("long").alias("n"), F.max("last").alias("last"),
    ).select(
        "id",
        F.timestamp_micros("lo").alias("first_event_timestamp"),
        F.timestamp_micros("hi").alias("last_event_timestamp"),
        F.col("n").alias("total_events"),
        F.col("last._payload").alias("final_payload"),
        F.timestamp_micros(F.col("hi") + gap_us).alias("conflation_timestamp"),
    )


def _previous_meta(spark: SparkSession, root: str, batch_id: int):
    path = latest_before(spark, root, "meta", batch_id)
    if path is None:
        return None, 0, 0, 0
    row = spark.read.schema(META_SCHEMA).parquet(path).first()
    return row.max_ts_us, row.events, row.dropped, row.emitted


def event_time_batch(root: str, gap_seconds: float, lateness_seconds: float):
    """A ``foreachBatch`` function advancing the event-time burst state by one batch."""
    gap_us = seconds_to_micros(gap_seconds)
    lateness_us = int(round(lateness_seconds * 1_000_000))
    slices = _period_slices(gap_us, lateness_us)
    stage = staging_table(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed, events_so_far, dropped_so_far, emitted_so_far = _previous_meta(spark, root, batch_id)
        flagged = late_events(stage(feed_events(batch)), lateness_seconds, seq="feed_offset")
        best = F.greatest(F.unix_micros("max_ts_before"), F.lit(seed).cast("long"))
        flagged = (
            flagged.withColumn("_best", best)
            .withColumn("behind_us", F.col("_best") - F.unix_micros("ts"))
            .withColumn("max_ts_before", F.timestamp_micros("_best"))
            .withColumn("late", F.coalesce(F.col("behind_us") > lateness_us, F.lit(False)))
            .persist()
        )
        try:
            late = flagged.where("late").select(
                "feed_offset", "id", "ts", "received_at", "max_ts_before", "behind_us"
            )
            write_batch(late, root, "late", batch_id)
            totals = flagged.agg(
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(F.col("late"), 1)).alias("dropped"),
                F.max(F.unix_micros("ts")).alias("max_ts_us"),
            ).first()
            on_time = flagged.where(~F.col("late")).withColumn("_payload", F.col("payload"))
            ts_us = F.unix_micros(F.col("ts"))
            fresh = slice_summaries(on_time, "id", ts_us, [ts_us, F.col("feed_offset")],
                                    gap_us, last_fields=("_payload",)).drop("first")
            max_ts = max((v for v in (seed, totals.max_ts_us) if v is not None), default=None)
            horizon = None if max_ts is None else max_ts - lateness_us
            period = F.floor(F.col("_slice") / slices).cast("long")
            fresh = fresh.persist()
            # One row per period that the batch touches.
            touched = {str(row.p) for row in fresh.select(period.alias("p")).distinct().collect()}
            if horizon is not None:
                touched |= {p for p in manifest(spark, f"{root}/state", batch_id) if int(p) <= horizon // gap_us // slices}
            held = read_parts(spark, f"{root}/state", STATE_SCHEMA, batch_id, touched)
            numbered = number_bursts(_merged(fresh.unionByName(held)), "id", gap_us).withColumn(
                "_burst_hi", F.max("hi").over(Window.partitionBy("id", "burst"))
            )
            closed = F.lit(False) if horizon is None else (F.col("_burst_hi") + gap_us) < F.lit(horizon)
            numbered = numbered.withColumn("_closed", closed).persist()
            try:
                write_batch(_records(numbered.where("_closed"), gap_us), root, "records", batch_id)
                still_open = numbered.where(~F.col("_closed")).select(
                    "id", "_slice", "n", "lo", "hi", "last", period.alias("_period"))
                # Rows of one period go to one file, or to several if they are many.
                replace_parts(still_open.hint("rebalance", "_period"), f"{root}/state", F.col("_period"), touched, batch_id)
            finally:
                numbered.unpersist()
                fresh.unpersist()
            emitted = spark.read.parquet(batch_path(root, "records", batch_id)).count()
            meta = spark.createDataFrame(
                [(max_ts, events_so_far + totals.events, dropped_so_far + totals.dropped,
                  emitted_so_far + emitted)],
                META_SCHEMA,
            )
            write_batch(meta.coalesce(1), root, "meta", batch_id)
        finally:
            flagged.unpersist()

    return handle


def flush(spark: SparkSession, root: str, gap_seconds: float) -> None:
    """Close every burst still held in state and clear it, as at the end of input.

    The records are written under ``flushed`` before the state is cleared, so
    a flush that broke off can be run again.
    """
    gap_us = seconds_to_micros(gap_seconds)
    state = read_parts(spark, f"{root}/state", STATE_SCHEMA)
    if state.isEmpty():
        return
    newest = versions(spark, f"{root}/state")[-1]
    write_batch(_records(number_bursts(state, "id", gap_us), gap_us), root, "flushed", newest)
    replace_parts(spark.createDataFrame([], STATE_SCHEMA), f"{root}/state", F.lit(None), manifest(spark, f"{root}/state", newest), newest)


def start_event_time_stream(spark: SparkSession, data_dir: str, root: str,
                            gap_seconds: float = 30.0, lateness_seconds: float = 7 * 86_400.0,
                            max_files_per_trigger: int | None = None):
    """Start the event-time burst stream over the feed (``availableNow``)."""
    return (
        feed_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(event_time_batch(root, gap_seconds, lateness_seconds))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def run_event_time_stream(spark: SparkSession, data_dir: str, root: str,
                          gap_seconds: float = 30.0,
                          lateness_seconds: float = 7 * 86_400.0) -> None:
    """Run the stream over everything available, then flush the last bursts."""
    run_to_end(start_event_time_stream(spark, data_dir, root, gap_seconds, lateness_seconds))
    flush(spark, root, gap_seconds)


def emitted_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record the stream emitted, including the final flush."""
    return read_batches(spark, root, "records", RECORD_SCHEMA).unionByName(
        read_batches(spark, root, "flushed", RECORD_SCHEMA)
    )


def dropped_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event the stream dropped as late."""
    return read_batches(spark, root, "late", LATE_SCHEMA)


def stream_counters(spark: SparkSession, root: str) -> DataFrame:
    """One row: events read, late events dropped and records emitted (after the flush)."""
    ids = batch_ids(spark, root, "meta")
    if not ids:
        return spark.createDataFrame([(0, 0, 0)],
                                     "events_processed BIGINT, events_dropped BIGINT, records_emitted BIGINT")
    meta = spark.read.schema(META_SCHEMA).parquet(batch_path(root, "meta", ids[-1]))
    flushed = read_batches(spark, root, "flushed", RECORD_SCHEMA).count()
    return meta.select(
        F.col("events").alias("events_processed"),
        F.col("dropped").alias("events_dropped"),
        (F.col("emitted") + F.lit(flushed)).cast("long").alias("records_emitted"),
    )
