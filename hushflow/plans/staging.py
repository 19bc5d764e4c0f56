"""Written intermediate tables for jobs that read their input twice.

Ranking events within bursts needs two passes over the events: one to
summarise slices and one to rank each event against those summaries.  Spark
cannot share one scan between the two branches once they prune different
columns, so jobs of that kind first write the validated events as a Parquet
table in a fresh folder under ``spark.checkpoint.dir`` and read it twice.
Parsing then happens once, and the written table cuts the lineage, so a lost
executor does not send Spark back to the raw messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hushflow.streaming.common import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the work root and return it read back."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
