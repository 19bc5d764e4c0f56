"""Hard negatives by exact integer scores from float32 matrix products.

Inner products of integer vectors are worked out in a residue number system:
component matrices are reduced modulo a few small primes, multiplied in
float32, where products of such small numbers are exact, and each signed score
is put together again by Chinese remaindering.  The number of primes follows
from the longest vector, so that no score can be mistaken for another.

Anchors are scored against all rows, one bounded block of anchors at a time.
The first pass over the rows finds each anchor's positives: its best rows of
the same label.  The second finds, for each positive, the best rows of other
labels whose score lies in a window below the positive's.  A task keeps only
the best rows for each anchor, so neither a hot label nor a vector that many
rows share gathers anywhere.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushflow.plans.staging import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A component x counts as floor(SCALE * x).
SCALE = 256
#: Rows with this squared length or more, in scaled components, take no part.
LONGEST = float(1 << 56)
POSITIVES, NEGATIVES = 5, 3
#: A negative's score is at least and at most this percentage of its positive's.
WINDOW = (50, 95)
#: Anchors that are scored in one pass over the rows, on average.
BLOCK_ANCHORS = 16_384
#: Scores held at a time.
_TILE = 1 << 20
#: Sums of products of two residues stay below this in float32.
_EXACT = 1 << 24
_FOUND = "anchor int, slot int, vec_id long, score long"


def primes_for(bound: int, most: int = 1021) -> list[int]:
    """Falling primes from ``most`` on whose product tells apart all scores up to ``bound``."""
    primes, product, candidate = [], 1, most
    while product < 2 * bound + 4 * most or len(primes) < 2:
        if all(candidate % d for d in range(2, int(candidate ** 0.5) + 1)):
            primes.append(candidate)
            product *= candidate
        candidate -= 1
    return primes


def _reduce(values: np.ndarray, prime: int) -> np.ndarray:
    """Subtract the nearest multiple of ``prime``, in place."""
    multiple = values * values.dtype.type(1 / prime)
    np.rint(multiple, out=multiple)
    multiple *= values.dtype.type(prime)
    values -= multiple
    return values


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Whole-numbered vectors modulo each prime, as float32 around zero."""
    return [_reduce(np.fmod(vectors, prime), prime).astype(np.float32) for prime in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products between the rows of ``left`` and ``right``, given as residues."""
    digits: list[np.ndarray] = []
    for place, (a, b, prime) in enumerate(zip(left, right, primes, strict=True)):
        step = max(1, _EXACT // ((prime + 1) // 2 + 1) ** 2)
        digit = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], step):
            digit += _reduce(a[:, at:at + step] @ b[:, at:at + step].T, prime)
        _reduce(digit, prime)
        # What is left after the smaller places, in units of their primes' product.
        for smaller, unit in zip(digits, primes[:place]):
            digit -= smaller
            inverse = pow(unit, -1, prime)
            digit *= np.float32(inverse if inverse <= prime // 2 else inverse - prime)
            _reduce(digit, prime)
        digits.append(digit)
    size = reduce(int.__mul__, primes)
    kind = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 52 else np.int64
    score = digits.pop().astype(kind, copy=False)
    while digits:
        score *= kind(primes[len(digits) - 1])
        score += digits.pop().astype(kind, copy=False)
    return score


class Best:
    """The ``most`` best (score, smaller vec_id first) rows of each slot seen so far."""

    def __init__(self, slots: int, most: int):
        self.most = most
        self.least = np.full(slots, np.iinfo(np.int64).min)  # a score below it can't enter the slot
        self.rows = [np.empty((3, 0), np.int64)]

    def add(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        self.rows.append(np.stack([slot.astype(np.int64), score.astype(np.int64), vec_id]))
        if sum(r.shape[1] for r in self.rows) > 2 * self.rows[0].shape[1] + 10_000:
            self.settle()

    def settle(self) -> np.ndarray:
        slot, score, vec_id = rows = np.concatenate(self.rows, axis=1)
        order = np.lexsort((vec_id, -score, slot))
        rows = rows[:, order]
        head = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(head, np.diff(head, append=rows.shape[1]))
        full = rank == self.most - 1
        self.least[rows[0, full]] = rows[1, full]
        self.rows = [rows[:, rank < self.most]]
        return self.rows[0]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Scaled whole components of a list column; shorter vectors end in zeros."""
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE)


def _search(rows: DataFrame, primes: list[int], width: int, most: int, slots: int, shared) -> DataFrame:
    """The ``most`` best rows of each anchor's slots, over all rows.

    ``shared`` holds the anchors' residues, labels and ids and each slot's
    score window, or no windows to look for rows of the anchor's own label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, labels, ids, low, high = shared.value
        best = Best(len(ids) * slots, most)
        own = low is None
        groups = {label: np.flatnonzero(labels == label) for label in np.unique(labels)} if own else {None: np.arange(len(ids))}
        for batch in batches:
            vec_id, label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = residues(_matrix(batch.column("vector"), width), primes)
            for name, group in groups.items():
                some = np.flatnonzero(label == name) if own else np.arange(len(label))
                left = [a[group] for a in anchors]
                for first in range(0, len(some), step := max(1, _TILE // len(group))):
                    row = some[first:first + step]
                    score = exact_scores(left, [v[row] for v in vectors], primes)
                    least = best.least.reshape(-1, slots)[group]
                    if own:
                        at, to = np.nonzero(score >= least.astype(score.dtype))
                        keep = ids[group[at]] != vec_id[row[to]]
                        at, to = at[keep], to[keep]
                        best.add(group[at], score[at, to], vec_id[row[to]])
                        continue
                    least = np.maximum(least, low)
                    bottom, top = (x[:, None].astype(score.dtype) for x in (least.min(axis=1), high.max(axis=1)))
                    at, to = np.nonzero((score >= bottom) & (score <= top))
                    differs = labels[at] != label[row[to]]
                    at, to = at[differs], to[differs]
                    found = score[at, to]
                    for slot in range(slots):
                        inside = (found >= least[at, slot]) & (found <= high[at, slot])
                        best.add(at[inside] * slots + slot, found[inside], vec_id[row[to[inside]]])
        slot, score, vec_id = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(slot // slots, pa.int32()), pa.array(slot % slots, pa.int32()), pa.array(vec_id), pa.array(score)],
                                         names=["anchor", "slot", "vec_id", "score"])

    ranked = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` needs vec_id, label and vector; other columns are ignored.
    ``is_anchor`` tells which rows are anchors.  An anchor's positives are its
    best ``positives`` other rows of its label; each gets the best
    ``negatives`` rows of other labels whose score is within ``window`` percent
    of the positive's.  Equal scores go by the smaller vec_id.  A positive
    without such rows, as any with a negative score, has no result.

    Rows without vec_id, label or vector, or with a component that is null or
    not finite, take no part, nor do vectors of ``LONGEST`` or more.  A shorter
    vector ends in zeros.  Rows that share a vec_id are rows of their own that
    never are each other's positives.
    """
    scaled = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0)))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
            .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
            .withColumn("square", scaled).where(F.col("square") < LONGEST))
    rows = written(rows, "vectors")
    facts = rows.agg(F.max("square"), F.max(F.size("vector")), F.count_if("is_anchor")).first()
    bound, width, count = int(facts[0] or 0), facts[1] or 0, facts[2]
    primes = primes_for(bound)
    blocks = max(1, -(-count // block_anchors))
    rows = rows.withColumn("block", F.when(F.col("is_anchor"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))))
    context, out = rows.sparkSession.sparkContext, []
    others = rows.select("vec_id", "label", "vector")
    for block in range(blocks):
        held = others.where(rows["block"] == block).toArrow().combine_chunks()  # about block_anchors rows
        ids, labels = (held.column(c).to_numpy() for c in ("vec_id", "label"))
        anchors = residues(_matrix(held.column("vector").combine_chunks(), width), primes) if len(ids) else []
        if not len(ids):
            continue
        near = _search(others, primes, width, positives, 1, context.broadcast((anchors, labels, ids, None, None))).toArrow()  # ``positives`` an anchor
        anchor, place = near.column("anchor").to_numpy(), near.column("rank").to_numpy() - 1
        score = np.full((len(ids), positives), -1)
        score[anchor, place] = near.column("score").to_numpy()
        low, high = -(-score * window[0] // 100), score * window[1] // 100
        low[score < 0], high[score < 0] = 1, 0
        found = _search(others, primes, width, negatives, positives, context.broadcast((anchors, labels, ids, low, high)))
        pairs = rows.sparkSession.createDataFrame(pa.table({
            "anchor": anchor, "slot": place.astype(np.int32), "anchor_id": ids[anchor], "positive_id": near.column("vec_id"),
            "positive_score": near.column("score")}))
        out.append(written(found.join(F.broadcast(pairs), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    if not out:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, out)
