"""Ordering anomalies: clock skew and out-of-order arrivals.

The flags themselves come from
:func:`hushflow.operators.conflate.sequence_arrivals`, which compares each
event with the previous arrival of its chunk.  This module rolls them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anomalies_per_key(flagged: DataFrame, key: str = "id") -> DataFrame:
    """Per key: ``events``, ``skewed_events``, ``out_of_order_events`` and ``both_events``.

    Every key with an event appears, with zeros when it has no anomaly.  A
    hash aggregate with map-side combining, safe for hot keys.
    """
    skew = F.col("clock_skew")
    ooo = F.col("out_of_order")
    return flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(skew, 1)).alias("skewed_events"),
        F.count(F.when(ooo, 1)).alias("out_of_order_events"),
        F.count(F.when(skew & ooo, 1)).alias("both_events"),
    ).withColumnRenamed(key, "id")
