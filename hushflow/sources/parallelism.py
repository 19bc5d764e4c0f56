"""Input parallelism for sources stored in few, large row groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


#: Tasks that each split's messages are dealt to: unpacked text is several times as large as stored.
TASKS_PER_SPLIT = 4


def parse_tasks(df: DataFrame) -> int:
    """How many tasks should parse a stored table: more for a larger one, and at least ``defaultParallelism``."""
    return max(df.sparkSession.sparkContext.defaultParallelism, TASKS_PER_SPLIT * df.rdd.getNumPartitions())


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster before they are parsed.

    JSON parsing is CPU-bound and happens right after the scan.  Spark splits a
    file by its bytes, but a row group is read whole by the task in whose split
    its middle lies: the other splits are empty, so their number doesn't tell
    how the rows are dealt.
    """
    return df.repartition(parse_tasks(df))


@contextmanager
def shuffles_sized_for(table: DataFrame) -> Iterator[None]:
    """While the block runs, shuffles have as many partitions as a stored table's size asks for.

    With a fixed number of partitions each task of a shuffle reads more the
    larger a batch is.  A larger configured number stays as it is, and so does
    the session's setting after the block.
    """
    conf, name = table.sparkSession.conf, "spark.sql.shuffle.partitions"
    configured = conf.get(name)
    conf.set(name, str(max(int(configured), parse_tasks(table))))
    try:
        yield
    finally:
        conf.set(name, configured)
