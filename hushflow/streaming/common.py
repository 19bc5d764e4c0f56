"""Shared pieces of the streaming jobs: sources, work folders and batch outputs.

Every streaming job here is a ``readStream`` with a ``foreachBatch`` sink.
Each micro-batch writes its outputs to folders named after the batch id,
overwriting them, so a batch replayed after a failure or restart replaces
its own earlier attempt: outputs are exactly once per batch id, and the
checkpoint decides where a resumed stream starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hushflow.sinks.files import list_names

BATCH_PREFIX = "batch="


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    On a cluster this must name shared storage.  When it is unset and Spark
    runs in local mode, a folder in the machine's temporary space is set as
    the checkpoint folder, as tests need.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    import tempfile

    root = tempfile.mkdtemp(prefix="hushflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<data_dir>/<table>.parquet``, one file or a folder where part files land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{table}.parque[t]")  # a pattern, as Spark streams no single file by its plain name


def batch_path(root: str, name: str, batch_id: float) -> str:
    return f"{root}/{name}/{BATCH_PREFIX}{batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: float) -> None:
    """Write one micro-batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def staging_table(root: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a micro-batch's rows as a table and returns it read back.

    For batches that are read several times: they are parsed once, and tasks read
    the table in splits of bounded size however large a batch is.  Each batch
    replaces the rows of the one before; every start of a stream has its own folder.
    """
    path = f"{root}/_staged-{uuid.uuid4().hex[:12]}"

    def stage(df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return stage


def batch_ids(spark: SparkSession, root: str, name: str) -> list[float]:
    """Batch ids written under ``root/name``, ascending."""
    ids = [leaf.removeprefix(BATCH_PREFIX) for leaf in list_names(spark, f"{root}/{name}") if leaf.startswith(BATCH_PREFIX)]
    return sorted(float(i) if "." in i else int(i) for i in ids)


def step_after(last: float) -> float:
    """The id of a step taken between two runs of a stream, after batch or step ``last``.

    A stream numbers its batches itself, so such steps count in thousandths.
    """
    return round(last + 0.001, 3)


def latest_before(spark: SparkSession, root: str, name: str, batch_id: float) -> str | None:
    """Path of the newest batch output strictly before ``batch_id``, if any."""
    earlier = [b for b in batch_ids(spark, root, name) if b < batch_id]
    return batch_path(root, name, earlier[-1]) if earlier else None


def read_batches(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batch outputs of ``root/name`` as one table (empty when there are none)."""
    if not batch_ids(spark, root, name):
        return spark.createDataFrame([], schema)
    columns = StructType.fromDDL(schema).names  # the batch folders would add a column
    return spark.read.schema(schema).parquet(f"{root}/{name}").select(*columns)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
