"""How busy the live service is, hour by hour.

The number of records open at once is a running sum over every opening and
closing.  It is taken in levels, as instants within a second, seconds within an
hour and hours, so no task orders more than one second's instants or one
hour's seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND, HOUR = 1_000_000, 3_600_000_000


def _floor(us: Column, width: int) -> Column:
    return (F.floor(us / F.lit(width)) * width).cast("long")


def _peaks(changes: DataFrame, at: str, width: int, outer: list[str]) -> DataFrame:
    """Fold ``changes`` (``at``, ``net``, ``peak``) into intervals ``width`` wide.

    ``peak`` is the greatest level within an interval over the level before it.
    """
    before = Window.partitionBy("_at", *outer).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("net").over(before), F.lit(0)) + F.col("peak")
    # The level from before lasts into the interval unless something changes at its start.
    held = F.when(F.min(at) > F.col("_at"), 0)
    return (changes.withColumn("_at", _floor(F.col(at), width)).withColumn("_level", level)
            .groupBy("_at", *outer).agg(F.greatest(F.max("_level"), held).alias("peak"), F.sum("net").alias("net"))
            .withColumnRenamed("_at", f"{at}_"))


def service_load(events: DataFrame, records: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Per UTC hour: events in, records out, most records open at once and the longest hold.

    ``records`` are those of ``replay_engine`` over ``events``, with a quiet gap
    of less than an hour.  A record is open from ``first_received_at`` until just
    before its ``conflation_timestamp``.  ``longest_hold_us`` is NULL for an
    hour that emits nothing.
    """
    opened, closed = F.unix_micros("first_received_at"), F.unix_micros("conflation_timestamp")
    spans = records.select(opened.alias("opened"), closed.alias("closed"))
    steps = spans.select(F.explode(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("net")),
                                           F.struct(F.col("closed").alias("at"), F.lit(-1).alias("net")))).alias("s"))
    instants = steps.groupBy("s.at").agg(F.sum("s.net").alias("net")).withColumn("peak", F.col("net"))
    hours = _peaks(_peaks(instants, "at", SECOND, []), "at_", HOUR, []).withColumnRenamed("at__", "hour")
    carried = F.sum("net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("hour", (F.coalesce(carried, F.lit(0)) + F.col("peak")).alias("peak_open_ids"))
    arrived = events.groupBy(_floor(F.unix_micros(arrival), HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("events_processed"))
    emitted = spans.groupBy(_floor(F.col("closed"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("records_emitted"), F.max(F.col("closed") - F.col("opened")).alias("longest_hold_us"))
    found = hours.join(arrived, "hour", "full").join(emitted, "hour", "full")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("events_processed", "records_emitted", "peak_open_ids")]
    return found.select(F.timestamp_micros("hour").alias("hour"), *counts, "longest_hold_us")
