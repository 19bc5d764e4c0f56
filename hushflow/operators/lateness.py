"""Per-event lateness against the greatest event time seen so far in arrival order.

An event is late when its timestamp lies more than ``lateness`` before the
greatest timestamp of any earlier event, "earlier" meaning earlier in
``(arrival, seq)`` order.  Unlike a micro-batch watermark, this rule gives the
same answer however a stream is cut into batches.

The running maximum is a prefix scan over all keys.  It is computed in
levels so that no task orders more than one hour's slices or one second's
events:

1. the greatest timestamp of each one-second arrival slice (a hash aggregate);
2. the greatest timestamp of each hour, and a running maximum over the hour
   list (one row per hour of arrival span);
3. within each hour, a running maximum over its slices, seeded with the
   maximum of all earlier hours;
4. within each slice, a running maximum over its own events, seeded with the
   maximum of all earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROS = 1_000_000
SLICES_PER_BLOCK = 3_600


def late_events(
    events: DataFrame,
    lateness_seconds: float,
    ts: str = "ts",
    arrival: str = "received_at",
    seq: str | Sequence[str] = "seq",
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """Add ``max_ts_before``, ``behind_us`` and ``late`` to every event."""
    lateness_us = int(round(lateness_seconds * 1_000_000))
    seq_cols = [seq] if isinstance(seq, str) else list(seq)
    staged = events.withColumn(
        "_slice", F.floor(F.unix_micros(F.col(arrival)) / F.lit(slice_micros)).cast("long")
    ).withColumn("_ts_us", F.unix_micros(F.col(ts)))
    per_slice = staged.groupBy("_slice").agg(F.max("_ts_us").alias("_slice_max")).withColumn(
        "_block", F.floor(F.col("_slice") / SLICES_PER_BLOCK).cast("long")
    )
    per_block = per_slice.groupBy("_block").agg(F.max("_slice_max").alias("_block_max"))
    block_seeds = per_block.select(
        "_block",
        F.max("_block_max").over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_block_seed"),
    )
    in_block = Window.partitionBy("_block").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = per_slice.join(block_seeds, "_block").select(
        "_slice",
        F.greatest(F.col("_block_seed"), F.max("_slice_max").over(in_block)).alias("_seed"),
    )
    within = Window.partitionBy("_slice").orderBy(F.col(arrival), *seq_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = staged.join(seeds, "_slice")
    best = F.greatest(F.col("_seed"), F.max("_ts_us").over(within))
    return (
        joined.withColumn("_best", best)
        .withColumn("max_ts_before", F.timestamp_micros(F.col("_best")))
        .withColumn("behind_us", F.col("_best") - F.col("_ts_us"))
        .withColumn("late", F.coalesce(F.col("behind_us") > lateness_us, F.lit(False)))
        .drop("_slice", "_ts_us", "_seed", "_best")
    )
