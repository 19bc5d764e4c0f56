"""Burst detection ("conflation") over keyed events, without hot-key bottlenecks.

A burst is a maximal run of one key's events in which each event follows the
previous one, in a chosen clock, by at most ``gap``.  The naive plan (a window
partitioned by key and ordered by clock) sorts every key in one task, so one
key holding a third of the data becomes one giant task.  Instead:

1. **Slices.** Each event falls in the slice ``floor(clock / gap)`` of its key.
   Two events of one slice are less than ``gap`` apart, so *a slice never
   spans two bursts*.  Slices are plain hash aggregates with partial
   (map-side) aggregation, so a hot key is combined on every mapper.
2. **Bursts.** Only the slice summaries of one key are ordered.  There are at
   most ``time span / gap`` of them per key however many events the key has;
   a new burst starts where a slice begins more than ``gap`` after the
   previous slice ends.
3. **Positions** (only where an event's rank matters: size caps, previous
   event comparisons, ranks).  Slice offsets come from running sums over the
   slice summaries; events join back to their slice on ``(key, slice)`` and
   are ranked within it, which spreads a hot key over all its slices.

Everything is built-in DataFrame operations: hash aggregates, windows over
small per-key slice lists, and one equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Width of the slices used when only ranks are needed (no gap): one minute.
RANK_SLICE_MICROS = 60 * MICROS_PER_SECOND


def seconds_to_micros(seconds: float) -> int:
    micros = int(round(seconds * MICROS_PER_SECOND))
    if micros <= 0:
        raise ValueError("gap must be positive")
    return micros


def slice_of(clock_us: Column, width_us: int) -> Column:
    return F.floor(clock_us / F.lit(width_us)).cast("long")


def _first_last_struct(order: Sequence[Column], fields: Sequence[str]) -> Column:
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                    *[F.col(f) for f in fields])


def slice_summaries(
    events: DataFrame,
    key: str,
    clock_us: Column,
    order: Sequence[Column],
    gap_us: int,
    first_fields: Sequence[str] = (),
    last_fields: Sequence[str] = (),
) -> DataFrame:
    """One row per (key, slice): count, clock range and first / last event.

    ``order`` must start with the clock and totally order a key's events;
    ``first`` and ``last`` are structs holding the order values and the named
    fields of the earliest and latest event of the slice.
    """
    return (
        events.withColumn("_clock", clock_us)
        .withColumn("_slice", slice_of(F.col("_clock"), gap_us))
        .groupBy(key, "_slice")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_clock").alias("lo"),
            F.max("_clock").alias("hi"),
            F.min(_first_last_struct(order, first_fields)).alias("first"),
            F.max(_first_last_struct(order, last_fields)).alias("last"),
        )
    )


def number_bursts(slices: DataFrame, key: str, gap_us: int | None) -> DataFrame:
    """Add ``burst`` (1-based per key), ``opens`` and ``offset`` / ``burst_n`` to slices.

    With ``gap_us`` None every key is one burst (used for plain ranking).
    ``offset`` is the number of the burst's events in earlier slices.  An
    optional ``_rank`` column orders slices sharing one ``_slice`` value.
    """
    slice_order = ["_slice", "_rank"] if "_rank" in slices.columns else ["_slice"]
    by_key = Window.partitionBy(key).orderBy(*slice_order)
    prev_hi = F.lag("hi").over(by_key)
    opens = prev_hi.isNull()
    if gap_us is not None:
        opens = opens | ((F.col("lo") - prev_hi) > gap_us)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = slices.withColumn("opens", opens).withColumn(
        "burst", F.sum(F.col("opens").cast("long")).over(running)
    )
    by_burst = Window.partitionBy(key, "burst").orderBy(*slice_order)
    before = by_burst.rowsBetween(Window.unboundedPreceding, -1)
    return numbered.withColumn(
        "offset", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long")
    ).withColumn(
        "burst_n", F.sum("n").over(Window.partitionBy(key, "burst")).cast("long")
    ).withColumn(
        "prev_last", F.when(~F.col("opens"), F.lag("last").over(by_key))
    )


def bursts_from_slices(slices: DataFrame, key: str, gap_us: int) -> DataFrame:
    """Merge slice summaries into one row per burst: n, lo, hi, first, last."""
    numbered = number_bursts(slices, key, gap_us)
    return numbered.groupBy(key, "burst").agg(
        F.sum("n").cast("long").alias("n"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def sequence_events(
    events: DataFrame,
    key: str,
    clock_us: Column,
    order: Sequence[Column],
    gap_us: int | None,
    carry: Sequence[str] = (),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Each event with its burst and 0-based position in the burst.

    Adds ``burst``, ``pos``, ``burst_n`` and, for every column in ``carry``,
    ``prev_<column>``: that column of the previous event of the same burst in
    ``order`` (NULL for a burst's first event).  With ``gap_us`` None the
    whole key is one burst and ``pos`` is the key-wide rank.

    The events are shuffled once on (key, slice); the slice summaries and the
    per-event ranking both read that one shuffle.

    ``seed`` continues bursts left open by earlier input (a stream's previous
    micro-batches): one row per key with ``_seed_n`` (events already in its
    open burst), ``_seed_clock`` (clock of its last event, in µs) and
    ``_seed_last`` (a struct like the slices' ``last``: the order values and
    ``carry`` columns of that event).  Seeded bursts keep counting positions
    from ``_seed_n`` and compare their first new event with ``_seed_last``.
    Later events must not precede a key's seed in ``order``.
    """
    width = gap_us if gap_us is not None else RANK_SLICE_MICROS
    ordered = events.withColumn("_clock", clock_us).withColumn(
        "_slice", slice_of(F.col("_clock"), width)
    )
    for i, o in enumerate(order):
        ordered = ordered.withColumn(f"_o{i}", o)
    order_cols = [F.col(f"_o{i}") for i in range(len(order))]
    spread = ordered.repartition(key, "_slice")
    slices = spread.groupBy(key, "_slice").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_clock").alias("lo"),
        F.max("_clock").alias("hi"),
        F.max(F.struct(*order_cols, *[F.col(c) for c in carry])).alias("last"),
    )
    if seed is not None:
        slices = slices.withColumn("_rank", F.lit(1)).unionByName(
            seed.select(
                key,
                slice_of(F.col("_seed_clock"), width).alias("_slice"),
                F.col("_seed_n").cast("long").alias("n"),
                F.col("_seed_clock").alias("lo"),
                F.col("_seed_clock").alias("hi"),
                F.col("_seed_last").alias("last"),
                F.lit(0).alias("_rank"),
            )
        )
    numbered = number_bursts(slices, key, gap_us)
    if seed is not None:
        numbered = numbered.where(F.col("_rank") == 1)
    out = place_events(spread, numbered, key, order_cols, carry)
    return out.drop("_clock", *[f"_o{i}" for i in range(len(order))])


def place_events(events: DataFrame, numbered: DataFrame, key: str, order: Sequence[Column],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Rank events, which carry their ``_slice``, within the bursts of ``numbered`` slices.

    Adds ``burst``, ``burst_n``, ``pos`` and ``prev_<column>`` as
    :func:`sequence_events` does.  Events of slices not in ``numbered`` go.
    """
    meta = numbered.select(key, "_slice", "burst", "offset", "burst_n", *["prev_last"] * bool(carry))
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    out = events.join(meta, [key, "_slice"]).withColumn("_rn", F.row_number().over(in_slice))
    out = out.withColumn("pos", F.col("offset") + F.col("_rn") - 1)
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"prev_last.{c}")).otherwise(
                F.lag(c).over(in_slice)
            ),
        )
    return out.drop("_rn", "offset", "prev_last")


def chunked(sequenced: DataFrame, cap: int | None) -> DataFrame:
    """Add ``chunk`` (0-based within the burst) and ``chunk_start`` for a size cap.

    A burst is cut, in order, into chunks of exactly ``cap`` events and a
    final remainder; a burst of exactly ``cap`` events is one chunk.
    """
    if cap is None:
        return sequenced.withColumn("chunk", F.lit(0).cast("long")).withColumn(
            "chunk_start", F.col("pos") == 0
        )
    if cap < 1:
        raise ValueError("cap must be at least 1")
    return sequenced.withColumn(
        "chunk", F.floor(F.col("pos") / F.lit(cap)).cast("long")
    ).withColumn("chunk_start", (F.col("pos") % F.lit(cap)) == 0)


def with_close_markers(chunks: DataFrame, key: str, close_col: str) -> DataFrame:
    """Duplicate each event that starts a later chunk as a close marker of the chunk before.

    A chunk cut by the cap closes when the next chunk's first event arrives.
    Rows get ``_is_event`` (1 for events, 0 for markers) and ``_close`` (the
    marker's ``close_col`` value); one generator pass, no extra join or window.
    """
    marker = F.when(
        F.col("chunk_start") & (F.col("chunk") > 0),
        F.struct((F.col("chunk") - 1).alias("c"), F.lit(0).alias("e"),
                 F.col(close_col).alias("x")),
    )
    own = F.struct(F.col("chunk").alias("c"), F.lit(1).alias("e"),
                   F.lit(None).cast("timestamp").alias("x"))
    return (
        chunks.withColumn("_m", F.explode(F.filter(F.array(own, marker),
                                                   lambda m: m.isNotNull())))
        .withColumn("chunk", F.col("_m.c"))
        .withColumn("_is_event", F.col("_m.e"))
        .withColumn("_close", F.col("_m.x"))
        .drop("_m")
    )
