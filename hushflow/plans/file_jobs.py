"""Jobs over landed event files (``event_files.parquet`` in a data folder).

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  A landed file
is one JSON array of event messages; its elements are validated exactly like
feed messages and sequenced by ``(file_id, position)``.  A file landed twice
is read twice: every copy counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.functions.timestamps import utc_date
from hushflow.operators import conflate as C
from hushflow.operators.rows import keep_if
from hushflow.plans import feed_jobs
from hushflow.sinks.parts import read_parts
from hushflow.sinks.writers import write_by_date
from hushflow.sources.landed_files import file_elements, labelled_elements, read_landed_files
from hushflow.streaming.common import new_run_folder

FILE_SEQ = ("file_id", "position")


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_files(spark, f"{data_dir}/event_files.parquet")


def file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean file events: ``file_id, position, id, ts, payload``."""
    lab = labelled_elements(files(spark, data_dir))
    return keep_if(lab, F.col("error_code").isNull(),
                   ["file_id", "position", "id", "ts", "payload"])


def read_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every readable landed file, with file and position."""
    return file_elements(files(spark, data_dir)).select(
        "file_id", "path", "landed_at", "position", "element"
    )


def validate_file_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every readable file with the first rule it breaks, or NULL."""
    return labelled_elements(files(spark, data_dir)).select("file_id", "position", "error_code")


def quarantine_file_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected elements of readable files with text, error code, message and time."""
    lab = labelled_elements(files(spark, data_dir))
    return keep_if(
        lab, F.col("error_code").isNotNull(),
        ["file_id", "position", F.col("element").alias("event_data"), "error_code", "error"],
    ).withColumn("rejected_at", F.current_timestamp())


def ingest_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: readable, element count, accepted, rejected and distinct keys."""
    lab = labelled_elements(files(spark, data_dir), keep_unreadable=True)
    is_element = F.col("position").isNotNull()
    ok = is_element & F.col("error_code").isNull()
    return lab.groupBy("file_id").agg(
        F.first("path").alias("path"),
        F.first("readable").alias("readable"),
        F.first("elements").alias("elements"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(is_element & ~ok, 1)).alias("rejected"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("distinct_ids"),
    )


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed messages and file elements per error code, plus unreadable files."""
    feed_codes = feed_jobs.validate_feed(spark, data_dir).select(
        F.lit("feed").alias("source"), "error_code"
    )
    lab = labelled_elements(files(spark, data_dir), keep_unreadable=True)
    file_codes = lab.select(
        F.lit("files").alias("source"),
        F.when(~F.col("readable"), F.lit("unreadable_file"))
        .when(F.col("position").isNotNull(), F.col("error_code")).alias("error_code"),
    )
    rejected = keep_if(feed_codes.unionByName(file_codes), F.col("error_code").isNotNull(),
                       ["source", "error_code"])
    return rejected.groupBy("source", "error_code").agg(F.count(F.lit(1)).alias("rejected"))


def file_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """One record per 30-second event-time burst of each key over all landed files."""
    return C.conflate_bursts(file_events(spark, data_dir), gap_seconds, seq=FILE_SEQ)


def file_batch_conflation(spark: SparkSession, data_dir: str,
                          as_of=feed_jobs.FILE_RUN_AS_OF) -> DataFrame:
    """The file run: one record per key over every clean element of the landed files."""
    return C.conflate_by_key(file_events(spark, data_dir), as_of, seq=FILE_SEQ)


def history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed events and clean file events together, ordered feed before files on ties."""
    feed_side = feed_jobs.events(spark, data_dir).select(
        "id", "ts", "payload", F.lit(0).alias("source_rank"),
        F.col("feed_offset").alias("seq_a"), F.lit(0).cast("int").alias("seq_b"),
    )
    file_side = file_events(spark, data_dir).select(
        "id", "ts", "payload", F.lit(1).alias("source_rank"),
        F.col("file_id").alias("seq_a"), F.col("position").alias("seq_b"),
    )
    return feed_side.unionByName(file_side)


def history_backfill_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = 30.0,
                            output: str | None = None, days: tuple[date, date] | None = None) -> DataFrame:
    """30-second bursts rebuilt from feed history and landed files, written by day.

    ``output`` is the table to rebuild days of, a new one by default, and
    ``days`` are the first and last day rebuilt, by default those with bursts.
    Returns the table.
    """
    bursts = C.conflate_bursts(history_events(spark, data_dir), gap_seconds,
                               seq=("source_rank", "seq_a", "seq_b"))
    bursts = bursts.withColumn("burst_date", utc_date(F.col("first_event_timestamp")))
    output = output or new_run_folder(spark, "bursts-by-day")
    if days:
        bursts = bursts.where(F.col("burst_date").between(*days))
    write_by_date(bursts, output, days=days)
    return read_parts(spark, output, bursts.schema)
