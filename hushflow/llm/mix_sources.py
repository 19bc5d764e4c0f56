"""Mix sources to target weights with the cube method of balanced sampling.

A document's expected number of copies is its source's target over the
source's size.  Whole copies are certain; the fraction left is an inclusion
probability.  The cube method moves these fractions to 0 or 1 within the null
space of the balancing constraints, so a source keeps both its total of words
and its number of documents, until no more fractions than constraints are
left.  Only those few are then rounded: the landing.

Each flight works on a bounded group of one source's documents; what a group
leaves open flies on with the rest of other groups, so no task ever holds a
whole source.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.plans.staging import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A document is taken at most so many times.
MOST_COPIES = 3
#: Documents in one group of a flight.
GROUP_ROWS = 5_000
#: Up to so many sources, a table with a row for each is sent to every task.
MOST_SENT = 100_000
#: Documents of a source that are kept for the landing.
LANDING_ROWS = 12
_SCHEMA = "source string, grp long, key long, size double, chance double"


def _by_source(rows: DataFrame, facts: DataFrame, sources: int) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row for each of so many sources."""
    facts = facts.withColumnRenamed("source", "its_source")
    facts = F.broadcast(facts) if sources <= MOST_SENT else facts
    return rows.join(facts, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows with source and size, one row per source.

    ``target`` is the words wanted of a source: all words shared by weight, at
    most ``most`` times its size.  What a source cannot take is shared again
    among the others by weight, so all others get the same words per weight.
    """
    order = F.col("source").asc_nulls_last()
    # An id holds the number of its partition and the row's place there.
    sources = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")).repartitionByRange(order).sortWithinPartitions(order)
                      .withColumn("id", F.monotonically_increasing_id()), "sources")
    before, offsets = 0, []
    for part, n in sorted(sources.groupBy(F.shiftright("id", 33)).count().collect()):  # one row per partition
        offsets.append((part, before))
        before += n
    parts = sized.sparkSession.createDataFrame(offsets, "part long, before long")
    place = F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int"))
    weighed = written(sources.join(F.broadcast(parts), F.shiftright("id", 33) == F.col("part"))
                      .select("source", "source_size", (most * F.col("source_size")).cast("double").alias("cap"), weight.alias("weight")), "weights")
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") < level * F.col("weight")
        total, taken, open_, now = weighed.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("cap")).otherwise(0.0)),
                                               F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.count_if(capped)).first()
        if now == full or not open_:
            return weighed.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))
        level, full = (total - taken) / open_, now


def fly(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their sum of sizes.

    At most two stay between 0 and 1.
    """
    chance = chance.copy()
    held: list[int] = []
    for unit in np.flatnonzero((chance > 1e-9) & (chance < 1 - 1e-9)).tolist():
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = (float(size[i]) for i in held)
        # The direction that changes neither the count nor the words of three documents.
        way = (b - c, c - a, a - b)
        if way == (0.0, 0.0, 0.0):
            way = (1.0, -1.0, 0.0)
        steps = []
        for sign in (1, -1):
            steps.append(min((1 - chance[i]) / (sign * w) if sign * w > 0 else chance[i] / (-sign * w) for i, w in zip(held, way, strict=True) if w))
        up, down = steps
        # Deterministic draw; a move is as likely as the other move is long, so the expectation stays.
        draw = ((unit * 2654435761 + int(a) * 40503) % 1_000_003) / 1_000_003
        move = up if draw * (up + down) < down else -down
        for i, w in zip(held, way, strict=True):
            chance[i] = min(1.0, max(0.0, chance[i] + move * w))
        held = [i for i in held if 1e-9 < chance[i] < 1 - 1e-9]
    return chance


def land(chance: np.ndarray, size: np.ndarray, held: int = LANDING_ROWS) -> np.ndarray:
    """A last flight that ends with every probability at 0 or 1.

    ``held`` documents of all sizes stay out of the flight; they and what it
    leaves are the landing problem, solved over all choices for the least
    change of words, and then of documents.
    """
    chance = chance.copy()
    open_ = np.flatnonzero((chance > 1e-9) & (chance < 1 - 1e-9))
    back = open_[np.unique(np.linspace(0, len(open_) - 1, held).astype(int))] if len(open_) else open_
    rest = np.setdiff1d(open_, back)
    chance[rest] = fly(chance[rest], size[rest])
    left = np.concatenate([back, rest[(chance[rest] > 1e-9) & (chance[rest] < 1 - 1e-9)]])
    choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    change = choices - chance[left]
    cost = np.abs(change @ size[left]) + 0.05 * size[left].mean() * np.abs(change.sum(axis=1)) if len(left) else np.zeros(1)
    chance[left] = choices[int(np.argmin(cost))]
    return chance


def _flight(rows: DataFrame, last: bool) -> DataFrame:
    """Fly every group, in order of size; the last flight lands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def fly_held() -> Iterator[pa.RecordBatch]:
            if held:
                whole = pa.concat_batches(held)
                size = whole.column("size").to_numpy()
                moved = (land if last else fly)(whole.column("chance").to_numpy(), size)
                yield whole.set_column(whole.schema.get_field_index("chance"), "chance", pa.array(moved))
                held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("grp").to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                if held and held[-1].column("grp")[0].as_py() != group[a]:
                    yield from fly_held()
                held.append(batch.slice(a, b - a))
        yield from fly_held()

    return rows.repartition("grp").sortWithinPartitions("grp", F.desc("size"), "key").select("source", "grp", "key", "size", "chance").mapInArrow(run, _SCHEMA)


def balanced_choice(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Choose rows (source, key, size, chance) by the cube method; returns source, key and chosen."""
    done = []
    while True:
        # Each source's rows are dealt to groups of about ``group_rows``.
        groups = written(rows.groupBy("source").agg(F.greatest(F.lit(1), F.round(F.count("*") / group_rows)).cast("long").alias("groups")), "groups")
        sources, most = groups.agg(F.count("*"), F.max("groups")).first()
        last = (most or 1) == 1
        dealt = _by_source(rows, groups, sources).withColumn("grp", F.xxhash64("source", F.pmod(F.xxhash64("key"), F.col("groups"))))
        flown = written(_flight(dealt, last), "flight")
        open_ = (F.col("chance") > 1e-9) & (F.col("chance") < 1 - 1e-9)
        done.append(flown.where(~open_).select("source", "key", (F.col("chance") > 0.5).alias("chosen")))
        if last:
            return reduce(DataFrame.union, done)
        rows = flown.where(open_)


def n_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", F.col("text").cast("string"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Take each document 0 to ``most`` times, so that sources reach their target words.

    Adds ``size`` (words), ``source_size``, ``target`` and ``taken`` (words
    taken, repeats counted) to doc_id, source and ``key``, a hash of the row.  Null sources are one source
    and come last; a null text has size 0 and is taken with 0 words.  Rows
    that share a doc_id are one document each, except that exact repeats of a
    row are taken equally often.  The same rows always give the same mix.
    """
    text = F.col("text").cast("string")
    sized = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                n_words(text).alias("size"), _row_key().alias("key")), "sizes")
    sources = written(source_targets(sized, weights, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rated = _by_source(sized, sources, sources.count()).withColumn("rate", rate)
    units = (rated.where("size > 0").dropDuplicates(["key"])
             .select("source", "key", F.col("size").cast("double").alias("size"), (F.col("rate") - F.floor("rate")).alias("chance")))
    chosen = balanced_choice(units).where("chosen").select("key", F.lit(1).alias("extra"))
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    return (rated.join(chosen, "key", "left")
            .select("doc_id", "source", "key", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken")))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the weighted mix of all sources."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("source", "key")


def mixed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of times each is to be read.

    Rows without doc_id, and rows that share one, are taken each by its own text.
    """
    docs = docs.drop("copies")
    taken = (mix_sources(docs).where("taken > 0")
             .select(F.col("key").alias("mix_key"), F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"),
                     (F.col("taken") / F.col("size")).cast("int").alias("copies")).distinct())
    same = ((_row_key() == F.col("mix_key")) & F.col("doc_id").cast("long").eqNullSafe(F.col("mix_id"))
            & F.col("source").cast("string").eqNullSafe(F.col("mix_source")))
    return docs.join(taken, same).select(*docs.columns, "copies")
