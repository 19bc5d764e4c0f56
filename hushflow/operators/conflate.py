"""Conflation: one summary record per key, per burst, or per capped chunk of a burst.

Events are rows with a key, an event timestamp, a JSON payload, a sequence
(``seq``: one or more columns, unique within a key, that break timestamp ties
and stand for arrival order among equal clocks) and, for the arrival-time
operators, an arrival clock.  A record is::

    id, first_event_timestamp, last_event_timestamp, total_events,
    final_payload, conflation_timestamp

Three meanings of "a burst ended" are offered:

* :func:`conflate_by_key` - at the end of the input (a file run);
* :func:`conflate_bursts` - after ``gap`` of quiet in event time;
* :func:`conflate_arrivals` - after ``gap`` without arrivals, first and last
  taken in arrival order, as a live service sees them.

:func:`conflate_capped` and :func:`replay_engine` also cut bursts into chunks
of at most ``max_events`` events.  The emit time of a record is computed, not
read from a wall clock: the end of the quiet gap for an idle close, the
arrival of the next event for a cap close, ``as_of`` otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushflow.operators.bursts import (
    bursts_from_slices,
    chunked,
    number_bursts,
    place_events,
    seconds_to_micros,
    sequence_events,
    slice_of,
    slice_summaries,
    with_close_markers,
)

RECORD_COLUMNS = (
    "id",
    "first_event_timestamp",
    "last_event_timestamp",
    "total_events",
    "final_payload",
    "conflation_timestamp",
)

DEFAULT_GAP_SECONDS = 30.0
DEFAULT_MAX_EVENTS = 10_000
DEFAULT_SKEW_TOLERANCE_SECONDS = 300.0


def _seq_cols(seq: str | Sequence[str]) -> list[Column]:
    names = [seq] if isinstance(seq, str) else list(seq)
    return [F.col(s) for s in names]


def _as_timestamp(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def _micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def conflate_by_key(
    events: DataFrame,
    as_of,
    key: str = "id",
    ts: str = "ts",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
) -> DataFrame:
    """One record per key over all events: what a file run emits.

    First and last are the earliest and latest ``ts``; the payload is that of
    the event with the greatest ``(ts, seq)``.  Events far apart in time still
    give one record.  A single hash aggregate with map-side combining, so a
    hot key costs no more than any other.
    """
    latest = F.max(F.struct(F.col(ts), *_seq_cols(seq), F.col(payload).alias("_p")))
    return events.groupBy(key).agg(
        F.min(ts).alias("first_event_timestamp"),
        F.max(ts).alias("last_event_timestamp"),
        F.count(F.lit(1)).alias("total_events"),
        latest["_p"].alias("final_payload"),
    ).select(
        F.col(key).alias("id"),
        "first_event_timestamp",
        "last_event_timestamp",
        "total_events",
        "final_payload",
        _as_timestamp(as_of).alias("conflation_timestamp"),
    )


def event_time_bursts(
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    key: str = "id",
    ts: str = "ts",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
) -> DataFrame:
    """Per burst in event time: ``id, burst, n, lo, hi`` (microseconds) and last payload.

    The building block of :func:`conflate_bursts` and the burst statistics.
    """
    gap_us = seconds_to_micros(gap_seconds)
    ts_us = F.unix_micros(F.col(ts))
    slices = slice_summaries(
        events.withColumn("_payload", F.col(payload)),
        key, ts_us, [ts_us, *_seq_cols(seq)], gap_us,
        last_fields=("_payload",),
    )
    return bursts_from_slices(slices, key, gap_us).select(
        F.col(key).alias("id"), "burst", "n", "lo", "hi",
        F.col("last._payload").alias("final_payload"),
    )


def conflate_bursts(
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    key: str = "id",
    ts: str = "ts",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
) -> DataFrame:
    """One record per burst, a burst ending after more than ``gap`` of event-time quiet.

    Events of equal timestamp are in one burst; ``conflation_timestamp`` is the
    burst's last timestamp plus the gap.  The payload is that of the burst's
    greatest ``(ts, seq)``.
    """
    gap_us = seconds_to_micros(gap_seconds)
    bursts = event_time_bursts(events, gap_seconds, key, ts, seq, payload)
    return bursts.select(
        "id",
        _micros_to_ts(F.col("lo")).alias("first_event_timestamp"),
        _micros_to_ts(F.col("hi")).alias("last_event_timestamp"),
        F.col("n").alias("total_events"),
        "final_payload",
        _micros_to_ts(F.col("hi") + gap_us).alias("conflation_timestamp"),
    )


def conflate_arrivals(
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    key: str = "id",
    ts: str = "ts",
    arrival: str = "received_at",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
) -> DataFrame:
    """One record per burst of arrivals, first and last taken in arrival order.

    A burst ends after more than ``gap`` without an arrival for the key.  The
    first and last event timestamps are those of the first and last arrival,
    so the last may precede the first.  Adds ``first_received_at``.
    """
    gap_us = seconds_to_micros(gap_seconds)
    arrival_us = F.unix_micros(F.col(arrival))
    slices = slice_summaries(
        events.withColumn("_ts", F.col(ts)).withColumn("_payload", F.col(payload)),
        key, arrival_us, [arrival_us, *_seq_cols(seq)], gap_us,
        first_fields=("_ts",), last_fields=("_ts", "_payload"),
    )
    bursts = bursts_from_slices(slices, key, gap_us)
    return bursts.select(
        F.col(key).alias("id"),
        F.col("first._ts").alias("first_event_timestamp"),
        F.col("last._ts").alias("last_event_timestamp"),
        F.col("n").alias("total_events"),
        F.col("last._payload").alias("final_payload"),
        _micros_to_ts(F.col("hi") + gap_us).alias("conflation_timestamp"),
        _micros_to_ts(F.col("lo")).alias("first_received_at"),
    )


def conflate_capped(
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    max_events: int = DEFAULT_MAX_EVENTS,
    key: str = "id",
    ts: str = "ts",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
    first_seq: str | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Event-time burst records, each burst cut into chunks of at most ``max_events``.

    Chunks follow ``(ts, seq)`` order.  A full chunk followed by another closes
    at the next chunk's first timestamp; any other chunk at its last timestamp
    plus the gap.  ``first_seq`` names a column to report for each chunk's
    first event (as ``first_<name>``).

    Bursts within the cap come straight from slice summaries.  Only the events
    of longer bursts are ranked, so the per-event pass touches the rare long
    bursts alone; ``events`` is read twice, so pass a stored table.  ``store``
    writes the slice summaries and reads them back; without it Spark summarises
    the events once more.
    """
    gap_us = seconds_to_micros(gap_seconds)
    ts_us = F.unix_micros(F.col(ts))
    seq_cols = _seq_cols(seq)
    staged = events.withColumn("_ts", F.col(ts)).withColumn("_payload", F.col(payload))
    staged = staged.withColumn("_first_seq", F.col(first_seq) if first_seq else F.lit(None))
    slices = slice_summaries(staged, key, ts_us, [ts_us, *seq_cols], gap_us,
                             first_fields=("_first_seq",), last_fields=("_payload",))
    numbered = number_bursts(slices, key, gap_us)
    if store is not None:
        numbered = store(numbered)
    within = numbered.where(F.col("burst_n") <= max_events).groupBy(key, "burst").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").cast("long").alias("n"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    ).select(
        F.col(key).alias("id"),
        _micros_to_ts(F.col("lo")).alias("first_event_timestamp"),
        _micros_to_ts(F.col("hi")).alias("last_event_timestamp"),
        F.col("n").alias("total_events"),
        F.col("last._payload").alias("final_payload"),
        _micros_to_ts(F.col("hi") + gap_us).alias("conflation_timestamp"),
        F.col("first._first_seq").alias("_first_seq"),
    )
    seqd = place_events(staged.withColumn("_slice", slice_of(ts_us, gap_us)),
                        numbered.where(F.col("burst_n") > max_events), key, [ts_us, *seq_cols])
    marked = with_close_markers(chunked(seqd, max_events), key, "_ts")
    order = F.struct(F.unix_micros("_ts").alias("a"),
                     *[c.alias(f"s{i}") for i, c in enumerate(seq_cols)])
    ev = F.col("_is_event") == 1
    cut = marked.groupBy(key, "burst", "chunk").agg(
        F.min(F.when(ev, F.col("_ts"))).alias("first_event_timestamp"),
        F.max(F.when(ev, F.col("_ts"))).alias("last_event_timestamp"),
        F.sum("_is_event").cast("long").alias("total_events"),
        F.max(F.when(ev, F.struct(order.alias("o"), F.col("_payload").alias("p")))).alias("_last"),
        F.min(F.when(ev, F.struct(order.alias("o"), F.col("_first_seq").alias("f")))).alias("_first"),
        F.max("_close").alias("_close"),
    ).select(
        F.col(key).alias("id"),
        "first_event_timestamp",
        "last_event_timestamp",
        "total_events",
        F.col("_last.p").alias("final_payload"),
        F.coalesce(
            F.col("_close"),
            _micros_to_ts(F.unix_micros("last_event_timestamp") + gap_us),
        ).alias("conflation_timestamp"),
        F.col("_first.f").alias("_first_seq"),
    )
    records = within.unionByName(cut)
    if first_seq:
        return records.withColumnRenamed("_first_seq", f"first_{first_seq}")
    return records.drop("_first_seq")


def sequence_arrivals(
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    max_events: int | None = DEFAULT_MAX_EVENTS,
    tolerance_seconds: float = DEFAULT_SKEW_TOLERANCE_SECONDS,
    key: str = "id",
    ts: str = "ts",
    arrival: str = "received_at",
    seq: str | Sequence[str] = "seq",
) -> DataFrame:
    """Each event in its arrival burst and chunk, compared with the previous arrival.

    Adds ``burst``, ``chunk``, ``pos``, ``chunk_start``, ``prev_ts`` (the
    previous arrival's timestamp within the chunk, NULL for a chunk's first
    event), ``clock_skew`` (``|ts - prev_ts| > tolerance``) and
    ``out_of_order`` (``ts < prev_ts``).  The previous arrival is compared,
    not the running maximum; neither flag removes the event.
    """
    gap_us = seconds_to_micros(gap_seconds)
    tolerance_us = int(round(tolerance_seconds * 1_000_000))
    arrival_us = F.unix_micros(F.col(arrival))
    staged = events.withColumn("_ts_carry", F.col(ts))
    seqd = sequence_events(
        staged, key, arrival_us, [arrival_us, *_seq_cols(seq)], gap_us,
        carry=("_ts_carry",),
    )
    cut = chunked(seqd, max_events)
    prev = F.when(~F.col("chunk_start"), F.col("prev__ts_carry"))
    diff = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    return (
        cut.withColumn("prev_ts", prev)
        .withColumn("clock_skew", F.coalesce(F.abs(diff) > tolerance_us, F.lit(False)))
        .withColumn("out_of_order", F.coalesce(F.col(ts) < prev, F.lit(False)))
        .drop("_ts_carry", "prev__ts_carry")
    )


def replay_engine(
    events: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    max_events: int | None = DEFAULT_MAX_EVENTS,
    tolerance_seconds: float = DEFAULT_SKEW_TOLERANCE_SECONDS,
    key: str = "id",
    ts: str = "ts",
    arrival: str = "received_at",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
) -> DataFrame:
    """Replay the live debouncer over an arrival log: one record per chunk.

    Arrival bursts (``gap`` without arrivals ends one) are cut into chunks of
    ``max_events``.  Columns are the record's plus ``first_received_at``,
    ``last_received_at``, ``skewed_events`` and ``out_of_order_events``.  A
    full chunk followed by another closes at that chunk's first arrival, any
    other chunk at its last arrival plus the gap.
    """
    gap_us = seconds_to_micros(gap_seconds)
    seqd = sequence_arrivals(events.withColumn("_arrival", F.col(arrival)),
                             gap_seconds, max_events, tolerance_seconds,
                             key, ts, arrival, seq)
    marked = with_close_markers(seqd, key, "_arrival")
    ev = F.col("_is_event") == 1
    order = F.struct(F.unix_micros("_arrival").alias("a"),
                     *[c.alias(f"s{i}") for i, c in enumerate(_seq_cols(seq))])
    records = marked.groupBy(key, "burst", "chunk").agg(
        F.min(F.when(ev, F.struct(order.alias("o"), F.col(ts).alias("t")))).alias("_first"),
        F.max(F.when(ev, F.struct(order.alias("o"), F.col(ts).alias("t"),
                                  F.col(payload).alias("p")))).alias("_last"),
        F.sum("_is_event").cast("long").alias("total_events"),
        F.min(F.when(ev, F.col("_arrival"))).alias("first_received_at"),
        F.max(F.when(ev, F.col("_arrival"))).alias("last_received_at"),
        F.sum(F.when(ev & F.col("clock_skew"), 1).otherwise(0)).cast("long")
        .alias("skewed_events"),
        F.sum(F.when(ev & F.col("out_of_order"), 1).otherwise(0)).cast("long")
        .alias("out_of_order_events"),
        F.max("_close").alias("_close"),
    )
    return records.select(
        F.col(key).alias("id"),
        F.col("_first.t").alias("first_event_timestamp"),
        F.col("_last.t").alias("last_event_timestamp"),
        "total_events",
        F.col("_last.p").alias("final_payload"),
        F.coalesce(
            F.col("_close"),
            _micros_to_ts(F.unix_micros("last_received_at") + gap_us),
        ).alias("conflation_timestamp"),
        "first_received_at",
        "last_received_at",
        "skewed_events",
        "out_of_order_events",
        F.col("_close").isNotNull().alias("closed_by_cap"),
    )


def _received_by(events: DataFrame, arrival: str, as_of) -> DataFrame:
    return events.where(F.col(arrival) <= _as_timestamp(as_of))


def open_chunks(
    events: DataFrame,
    as_of,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    max_events: int | None = DEFAULT_MAX_EVENTS,
    tolerance_seconds: float = DEFAULT_SKEW_TOLERANCE_SECONDS,
    key: str = "id",
    ts: str = "ts",
    arrival: str = "received_at",
    seq: str | Sequence[str] = "seq",
    payload: str = "payload",
) -> DataFrame:
    """Replayed chunks of the events received by ``as_of``, with an ``open`` flag.

    A chunk is closed once it is followed by another chunk or its last
    arrival plus the gap lies before ``as_of``; each key has at most one open
    chunk.  Because bursts only depend on earlier arrivals, replaying the
    events received by ``as_of`` gives the live engine's state at that moment.
    """
    gap_us = seconds_to_micros(gap_seconds)
    chunks = replay_engine(_received_by(events, arrival, as_of), gap_seconds,
                           max_events, tolerance_seconds, key, ts, arrival, seq, payload)
    idle_closed = (F.unix_micros("last_received_at") + gap_us) < F.unix_micros(_as_timestamp(as_of))
    return chunks.withColumn("open", ~(F.col("closed_by_cap") | idle_closed))


def open_bursts(events: DataFrame, as_of, gap_seconds: float = DEFAULT_GAP_SECONDS,
                max_events: int | None = DEFAULT_MAX_EVENTS, **cols) -> DataFrame:
    """Keys whose live burst is still open at ``as_of``, with what it holds so far."""
    return open_chunks(events, as_of, gap_seconds, max_events, **cols).where("open").select(
        "id", "first_received_at", "last_received_at", "total_events"
    )


def flush_bursts(events: DataFrame, as_of, gap_seconds: float = DEFAULT_GAP_SECONDS,
                 max_events: int | None = DEFAULT_MAX_EVENTS, **cols) -> DataFrame:
    """Close every burst open at ``as_of`` and emit its partial record, stamped ``as_of``."""
    return open_chunks(events, as_of, gap_seconds, max_events, **cols).where("open").select(
        "id",
        "first_event_timestamp",
        "last_event_timestamp",
        "total_events",
        "final_payload",
        _as_timestamp(as_of).alias("conflation_timestamp"),
        "first_received_at",
    )


def conflation_summary(events: DataFrame, as_of, gap_seconds: float = DEFAULT_GAP_SECONDS,
                       max_events: int | None = DEFAULT_MAX_EVENTS,
                       tolerance_seconds: float = DEFAULT_SKEW_TOLERANCE_SECONDS,
                       **cols) -> DataFrame:
    """The live engine's counters at ``as_of``, as one row.

    ``events_processed`` counts events received by then, ``records_emitted``
    closed chunks, ``active_ids`` open ones; the anomaly counters count flagged
    events.  ``events_dropped`` is always 0: the engine never drops an event.
    """
    chunks = open_chunks(events, as_of, gap_seconds, max_events, tolerance_seconds, **cols)
    return chunks.agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("events_processed"),
        F.count(F.when(~F.col("open"), 1)).alias("records_emitted"),
        F.count(F.when(F.col("open"), 1)).alias("active_ids"),
        F.coalesce(F.sum("skewed_events"), F.lit(0)).cast("long").alias("clock_skew_events"),
        F.coalesce(F.sum("out_of_order_events"), F.lit(0)).cast("long").alias("out_of_order_events"),
        F.lit(0).cast("long").alias("events_dropped"),
    )


def order_events(
    events: DataFrame,
    key: str = "id",
    ts: str = "ts",
    seq: str | Sequence[str] = "seq",
) -> DataFrame:
    """Add ``event_rank``: the 1-based position of each event in its key's ``(ts, seq)`` order.

    Ranks are computed per one-minute slice plus slice offsets, so a hot key
    is ranked by many tasks instead of one global sort.
    """
    ts_us = F.unix_micros(F.col(ts))
    seqd = sequence_events(events, key, ts_us, [ts_us, *_seq_cols(seq)], None)
    return seqd.withColumn("event_rank", F.col("pos") + 1).drop(
        "pos", "burst", "burst_n", "_slice"
    )
