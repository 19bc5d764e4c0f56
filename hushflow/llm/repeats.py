"""Exact search for long repeated runs of bytes or words across documents.

Every run of ``length`` tokens holds one sampled gram: the run's shortest
hash among its ``gram``-token pieces.  Equal runs sample the same gram at the
same place, so comparing the surroundings of equal grams finds every repeat
while only one token in about ``(length - gram) / 2`` enters a shuffle.

1. ``sampled_grams`` lists each sampled gram with a hash of its context, the
   tokens that any run holding it can reach.
2. ``judge_contexts`` marks grams whose whole context occurred earlier: all of
   it is repeated.
3. ``edge_spans`` compares single runs, but only around grams that occur in
   differing contexts, where a repeat begins or ends.

Copies that meet in one task are settled there, so a passage shared by a
third of all documents reaches the shuffle as a few rows per task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushflow.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAMS = "gram long, context long, doc_id long, start int, stop int"
SPANS = "doc_id long, start int, stop int"

#: Distinct contexts of one gram that one task compares; runs of more crowded grams are grouped singly.
CROWD = 20_000


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    length: tokens in the shortest repeat.
    gram: tokens in a sampled gram.
    words: tokens are white-space separated words instead of bytes.
    within: a run that starts earlier in the same document counts too.
    """

    length: int
    gram: int
    words: bool
    within: bool

    @property
    def reach(self) -> int:
        """Tokens that a run can hold before its sampled gram."""
        return self.length - self.gram


def tokens(data: np.ndarray, offsets: np.ndarray, words: bool):
    """Token hashes, each text's first token, and the tokens' first and last byte."""
    if not words:
        at = np.arange(len(data) + 1)
        return tb.byte_values(data), offsets, at[:-1], at[1:]
    starts, ends, first = tb.word_spans(tb.space_words(data), offsets)
    return tb.word_hashes(data, starts, ends), first, starts, ends


def _minima(values: np.ndarray, first: np.ndarray, how: Repeats):
    """Gram hashes, the least gram of each run (0 across a text's end), each token's text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = tb.run_hashes(values, how.gram)
    least = tb.sliding(np.minimum, grams, how.reach + 1)
    least = np.where(text[:len(least)] == text[how.length - 1:], least, np.uint64(0))
    return grams, least, text


def sample(values: np.ndarray, first: np.ndarray, how: Repeats):
    """Places, hashes and contexts of the sampled grams, and the text of each."""
    if len(values) < how.length:
        return (np.empty(0, np.int64), *(np.empty(0, np.uint64),) * 2, np.empty(0, np.int64))
    grams, least, text = _minima(values, first, how)
    edge = np.zeros(how.reach, np.uint64)
    at = np.flatnonzero(tb.sliding(np.maximum, np.concatenate([edge, least, edge]), how.reach + 1) == grams)
    low = np.maximum(at - how.reach, first[text[at]])
    high = np.minimum(at + how.length, first[text[at] + 1])
    context = ((at - low) * (how.length + 1) + high - at).astype(np.uint64)
    for step in range(-how.reach, how.length, how.gram):
        context = tb.pair(context, grams[np.clip(at + step, low, high - how.gram)])
    return at, grams[at], context, text[at]


def _settle(keys: tuple[np.ndarray, ...], doc: np.ndarray, at: np.ndarray, within: bool) -> np.ndarray:
    """True where the same key occurs earlier among these rows."""
    if not len(doc):
        return np.empty(0, bool)
    order = np.lexsort((at, doc, *keys))
    new = np.ones(len(doc), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.empty(len(doc), bool)
    doc_then, at_then = doc[order], at[order]
    later[order] = (doc_then != doc_then[head]) | (within & (at_then != at_then[head]))
    return later


def _is_later(keys: list[str], within: bool) -> Column:
    """The same on a cluster: true unless the row is at its key's first place."""
    same = Window.partitionBy(*keys).orderBy("doc_id", "start")
    place = F.struct("doc_id", "start") if within else F.col("doc_id")
    return place > F.first(place).over(same)


def _rows(schema: str, *columns) -> pa.RecordBatch:
    kinds = [pa.int32() if c.endswith(" int") else pa.int64() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        names=[c.split()[0] for c in schema.split(", ")])


def sampled_grams(docs: DataFrame, how: Repeats,
                  wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """One row per sampled gram (``start`` is its place), settled within each batch.

    Spans already known to be repeated come as rows with ``stop`` set.
    ``wanted`` may drop grams known to occur once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for piece, data, offsets in tb.text_slices(batch):
                values, first, _, _ = tokens(data, offsets, how.words)
                at, gram, context, text = sample(values, first, how)
                if wanted is not None:
                    keep = wanted(gram)
                    at, gram, context, text = at[keep], gram[keep], context[keep], text[keep]
                parts.append((gram, context, piece.column("doc_id").to_numpy()[text], at - first[text]))
            if not parts:
                continue
            gram, context, doc, at = (np.concatenate(x) for x in zip(*parts, strict=True))
            later = _settle((gram, context), doc, at, how.within)
            owner, start, stop = tb.merge_spans(doc[later], np.maximum(at[later] - how.reach, 0), at[later] + how.length)
            kept = ~later
            yield _rows(GRAMS, tb.signed(gram[kept]), tb.signed(context[kept]), doc[kept], at[kept],
                        pa.nulls(int(kept.sum()), pa.int32()))
            yield _rows(GRAMS, tb.signed(tb.mix(owner)), np.zeros(len(owner), np.int64), owner, start, stop)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    return texts.mapInArrow(run, GRAMS)


def judge_contexts(grams: DataFrame, how: Repeats) -> DataFrame:
    """Add ``later`` (the whole context occurred earlier) and ``crowd``.

    ``crowd`` is the number of rows of a gram seen in differing contexts, else 0.
    """
    gram = Window.partitionBy("gram")
    return (grams.repartition("gram").sortWithinPartitions("gram", "context", "doc_id", "start")
            .withColumn("later", _is_later(["gram", "context"], how.within))
            .withColumn("crowd", F.when(F.min("context").over(gram) != F.max("context").over(gram),
                                        F.count("*").over(gram)).otherwise(0)))


def context_spans(judged: DataFrame, how: Repeats) -> DataFrame:
    """The spans that ``judge_contexts`` or a single task settled."""
    return judged.where("later OR stop IS NOT NULL").select(
        "doc_id",
        F.when(F.col("stop").isNull(), F.greatest(F.col("start") - how.reach, F.lit(0))).otherwise(F.col("start")).cast("int").alias("start"),
        F.coalesce("stop", F.col("start") + how.length).cast("int").alias("stop"))


def _pieces(docs: DataFrame, edges: DataFrame, how: Repeats) -> DataFrame:
    """The text of all runs that sample an edge gram, one row per gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch):
                values, first, begin, end = tokens(data, offsets, how.words)
                if len(values) < how.length:
                    continue
                grams, least, _ = _minima(values, first, how)
                lists = piece.column("edges")
                flat = lists.flatten()
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                at = first[text] + flat.field("start").to_numpy()
                crowd = flat.field("crowd").to_numpy()
                own = (at < first[text + 1]) & (at < len(grams))
                at, text, crowd = at[own], text[own], crowd[own]
                # Runs that sample the gram at `at` start at most `reach` tokens before it.
                low, high = np.full(len(at), -1), np.full(len(at), -1)
                for back in range(how.reach + 1):
                    run_at = np.clip(at - back, 0, len(least) - 1)
                    hit = (at - back >= first[text]) & (at - back < len(least)) & (least[run_at] == grams[at])
                    low = np.where(hit, at - back, low)
                    high = np.where(hit & (high < 0), at - back, high)
                found = low >= 0
                at, text, crowd, low, high = at[found], text[found], crowd[found], low[found], high[found]
                body = data.tobytes()
                cut = [body[a:b] for a, b in zip(begin[low].tolist(), end[high + how.length - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tb.signed(grams[at])), pa.array(piece.column("doc_id").to_numpy()[text], pa.int64()),
                     pa.array(low - first[text], pa.int32()), pa.array(crowd, pa.int64()), pa.array(cut, pa.binary())],
                    names=["gram", "doc_id", "start", "crowd", "text"])

    lists = edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "crowd")).alias("edges"))
    return docs.join(lists, "doc_id").select("doc_id", "text", "edges").mapInArrow(
        run, "gram long, doc_id long, start int, crowd long, text binary")


def _runs(batch: pa.RecordBatch, how: Repeats):
    """Gram, run hash, document and place of every run in a batch of pieces."""
    parts = []
    for piece, data, offsets in tb.text_slices(batch):
        values, first, _, _ = tokens(data, offsets, how.words)
        runs = tb.run_hashes(values, how.length)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        at = np.flatnonzero(text[:len(runs)] == text[how.length - 1:]) if len(runs) else np.empty(0, np.int64)
        text = text[at]
        parts.append((piece.column("gram").to_numpy()[text], runs[at], piece.column("doc_id").to_numpy()[text],
                      piece.column("start").to_numpy()[text] + at - first[text]))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _by_gram(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by gram into batches that hold whole grams."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        gram = batch.column("gram").to_numpy()
        while len(gram):
            if held and sum(b.num_rows for b in held) >= rows:
                last = held[-1].column("gram")[-1].as_py()
                cut = int(np.argmax(gram != last)) if (gram != last).any() else len(gram)
                held.append(batch.slice(0, cut))
                batch, gram = batch.slice(cut), gram[cut:]
                if len(gram):
                    yield pa.concat_batches(held)
                    held = []
            else:
                take = min(len(gram), rows)
                held.append(batch.slice(0, take))
                batch, gram = batch.slice(take), gram[take:]
    if held:
        yield pa.concat_batches(held)


def edge_spans(docs: DataFrame, edges: DataFrame, how: Repeats, crowd: int = CROWD) -> DataFrame:
    """Repeated spans around grams whose contexts differ, run by run.

    ``edges`` holds (doc_id, start, crowd), each gram once.  A gram's runs are
    compared in one task up to ``crowd`` rows; beyond that every run is a row
    of its own, grouped by its hash.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_gram(batches, 5_000):
            gram, run, doc, at = _runs(batch, how)
            later = _settle((gram, run), doc, at, how.within)
            yield _rows(SPANS, *tb.merge_spans(doc[later], at[later], at[later] + how.length))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            gram, run, doc, at = _runs(batch, how)
            later = _settle((gram, run), doc, at, how.within)
            owner, start, stop = tb.merge_spans(doc[later], at[later], at[later] + how.length)
            gram, run, doc, at = gram[~later], run[~later], doc[~later], at[~later]
            yield _rows(GRAMS, gram, tb.signed(run), doc, at, pa.nulls(len(at), pa.int32()))
            yield _rows(GRAMS, tb.signed(tb.mix(owner)), np.zeros(len(owner), np.int64), owner, start, stop)

    few = (_pieces(docs, edges.where(F.col("crowd") <= crowd), how).repartition("gram").sortWithinPartitions("gram")
           .mapInArrow(compare, SPANS))
    many = (_pieces(docs, edges.where(F.col("crowd") > crowd), how).mapInArrow(split, GRAMS)
            .withColumn("later", _is_later(["gram", "context"], how.within)).where("later OR stop IS NOT NULL")
            .select("doc_id", "start", F.coalesce("stop", F.col("start") + how.length).cast("int").alias("stop")))
    return few.unionByName(many)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with their repeated spans, as a list column ``spans`` (null for none)."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.join(lists, "doc_id", "left")


def span_table(spans: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's span lists as merged (row, start, stop), cut to the texts' lengths."""
    flat = spans.flatten()
    sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(spans)), sizes)
    start = flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
    stop = np.minimum(flat.field("stop").to_numpy(zero_copy_only=False), lengths[row])
    return tb.merge_spans(row, start, stop)
