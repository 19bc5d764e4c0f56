"""Landed event files processed as they arrive, keeping one running record per key.

Each micro-batch reads newly landed files once (the stream checkpoint
remembers which), quarantines their rejected elements and folds their clean
events into the keyed output.  A key's running record is a mergeable
aggregate (first and last time, count, payload of the greatest ``(ts,
file_id, position)``), so folding batch by batch gives exactly the file run
over all files so far.  ``conflation_timestamp`` is the landing time of the
newest file that changed the record, which keeps replays deterministic.

The keyed output is kept in hash buckets (see :mod:`hushflow.sinks.parts`), and
a batch rewrites only the buckets of the keys it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.operators.rows import keep_if
from hushflow.sinks.parts import merge_buckets, read_parts
from hushflow.sources.landed_files import FILES_SCHEMA, labelled_elements
from hushflow.streaming.common import run_to_end, table_stream, write_batch

STATE_SCHEMA = (
    "id STRING, first_event_timestamp TIMESTAMP, last_event_timestamp TIMESTAMP, "
    "total_events BIGINT, latest STRUCT<ts: TIMESTAMP, file_id: BIGINT, position: INT, "
    "payload: STRING>, conflation_timestamp TIMESTAMP"
)


def _merged(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(
        F.min("first_event_timestamp").alias("first_event_timestamp"),
        F.max("last_event_timestamp").alias("last_event_timestamp"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.max("latest").alias("latest"),
        F.max("conflation_timestamp").alias("conflation_timestamp"),
    )


def landed_batch(root: str):
    """A ``foreachBatch`` function folding one batch of landed files into the keyed records."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = labelled_elements(batch).persist()
        try:
            rejects = keep_if(
                labelled, F.col("error_code").isNotNull(),
                ["file_id", "position", F.col("element").alias("event_data"), "error_code", "error"],
            ).withColumn("rejected_at", F.current_timestamp())
            write_batch(rejects, root, "quarantine", batch_id)
            clean = keep_if(labelled, F.col("error_code").isNull(),
                            ["id", "ts", "file_id", "position", "payload", "landed_at"])
            fresh = clean.groupBy("id").agg(
                F.min("ts").alias("first_event_timestamp"),
                F.max("ts").alias("last_event_timestamp"),
                F.count(F.lit(1)).alias("total_events"),
                F.max(F.struct("ts", "file_id", "position", "payload")).alias("latest"),
                F.max("landed_at").alias("conflation_timestamp"),
            )
            merge_buckets(fresh, f"{root}/records", STATE_SCHEMA, _merged, version=batch_id)
        finally:
            labelled.unpersist()
    return handle


def start_landed_files_stream(spark: SparkSession, data_dir: str, root: str,
                              max_files_per_trigger: int | None = None):
    """Start the landed-files stream over the landed-file table (``availableNow``)."""
    return (
        table_stream(spark, data_dir, "event_files", FILES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(landed_batch(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The keyed records after the latest processed batch."""
    state = read_parts(spark, f"{root}/records", STATE_SCHEMA)
    return state.select(
        "id", "first_event_timestamp", "last_event_timestamp", "total_events",
        F.col("latest.payload").alias("final_payload"), "conflation_timestamp",
    )


def run_landed_files_stream(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Process every landed file available now and return the keyed records."""
    run_to_end(start_landed_files_stream(spark, data_dir, root))
    return current_records(spark, root)
