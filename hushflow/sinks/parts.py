"""Tables kept in parts, of which a write replaces some and leaves the rest alone.

A part holds the rows with one value of a column: a day of a backfill, or a
hash bucket of a keyed state.  Each write puts its parts in a folder of its own
and then switches to a new manifest, a small file that tells for every part
where it lies.  Readers so see all parts of a write or none, a part that has
become empty is gone with the same switch, and a write that is run again
replaces its own earlier attempt.  Folders that no manifest names any more stay
for readers still using them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hushflow.sinks.files import list_names, read_text, replace_text

_PART = "_part"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The versions of a table, oldest first."""
    names = list_names(spark, f"{root}/_manifests")
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))


def manifest(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Where each part lies in the newest version, or in the newest one below ``before``."""
    known = [v for v in versions(spark, root) if before is None or v < before]
    return json.loads(read_text(spark, f"{root}/_manifests/{known[-1]}.json")) if known else {}


def read_parts(spark: SparkSession, root: str, schema: str | StructType, before: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
    """The table, or some of its parts, as one DataFrame; parts that it lacks are empty."""
    places = manifest(spark, root, before)
    wanted = places if parts is None else set(map(str, parts)) & set(places)
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(places[part] for part in sorted(wanted)))


def replace_parts(table: DataFrame, root: str, part: Column, replaced: Callable[[list[str]], Iterable[str]] | Iterable[str] = (),
                  version: int | None = None) -> list[str]:
    """Write the parts found in ``table`` and drop those of ``replaced`` that it has no rows for.

    ``part`` gives a row's part, a value that reads well as text, such as a
    date or a number.  ``replaced`` names the parts rebuilt by this write, or
    works them out from those found.  ``version`` numbers the write, by default
    one above the newest; a version written again starts from the one before
    it.  Returns the parts written.
    """
    spark = table.sparkSession
    version = version if version is not None else max(versions(spark, root), default=-1) + 1
    folder = f"{root}/data-{uuid.uuid4().hex}"
    table.withColumn(_PART, part.cast("string")).write.partitionBy(_PART).parquet(folder)
    found = sorted(n.removeprefix(f"{_PART}=") for n in list_names(spark, folder) if n.startswith(f"{_PART}="))
    gone = set(map(str, replaced(found) if callable(replaced) else replaced))
    places = {name: place for name, place in manifest(spark, root, version).items() if name not in gone}
    places |= {name: f"{folder}/{_PART}={name}" for name in found}
    replace_text(spark, f"{root}/_manifests/{version}.json", json.dumps(places))
    return found


def merge_buckets(fresh: DataFrame, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], key: str = "id",
                  buckets: int = 64, version: int | None = None) -> list[str]:
    """Merge ``fresh`` rows into a keyed table, rewriting only the hash buckets of their keys.

    ``merge`` gets the old and the fresh rows of these buckets together and
    returns one row per key.  The number of buckets must stay the same for one
    table.  Returns the buckets written.
    """
    spark = fresh.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    touched = [str(row.b) for row in fresh.select(bucket.alias("b")).distinct().collect()]  # at most ``buckets`` rows
    if not touched:
        return replace_parts(spark.createDataFrame([], schema), root, bucket, version=version)
    old = read_parts(spark, root, schema, version, touched)
    merged = merge(old.unionByName(fresh.select(*old.columns)))
    return replace_parts(merged.repartition(bucket), root, bucket, touched, version)
