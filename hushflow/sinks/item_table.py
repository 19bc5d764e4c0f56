"""A table of typed items, one per key, that takes puts like a key-value store.

A put replaces the key's item unless the table holds one of a later record, so
puts that are repeated, or arrive in another order, leave the same table.  It
is kept in hash buckets (see :mod:`hushflow.sinks.parts`): a put rewrites only
the buckets of its keys, and readers see all of it or nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.operators.records import store_item
from hushflow.sinks.parts import merge_buckets, read_parts

ITEM_SCHEMA = (
    "id STRING, conflation_timestamp TIMESTAMP, item STRUCT<id: STRUCT<S: STRING>, "
    "last_event_timestamp: STRUCT<S: STRING>, total_events: STRUCT<N: STRING>, "
    "payload: STRUCT<S: STRING>, conflation_timestamp: STRUCT<S: STRING>>"
)


def _latest(items: DataFrame) -> DataFrame:
    """The item of each key's latest record; of records emitted at one time, the greatest item."""
    latest = F.max(F.struct("conflation_timestamp", "item"))
    return items.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")


def put_into_table(records: DataFrame, root: str) -> None:
    """Put one typed item per record into the item table at ``root``."""
    items = store_item(records, keep=("conflation_timestamp",))
    merge_buckets(items, root, ITEM_SCHEMA, _latest)


def table_items(spark: SparkSession, root: str) -> DataFrame:
    """The table's items: ``id, item``."""
    return read_parts(spark, root, ITEM_SCHEMA).select("id", "item")


def item_table_sink(root: str) -> Callable[[DataFrame, int], None]:
    """An ``on_records`` hook of the live service that puts each batch's records into the table."""
    def deliver(records: DataFrame, batch_id: int) -> None:
        put_into_table(records, root)
    return deliver
