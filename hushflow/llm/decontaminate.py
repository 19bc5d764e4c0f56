"""Find benchmark passages in documents with a prefix-filtered set join.

An item's windows (13 consecutive words, or the whole of a shorter item) are
sets of word shingles.  A document holds a window only if it holds all of the
window's shingles, so one of them, the rarest over all documents, is enough to
find every candidate: the window's prefix.  Candidates that would start before
or end after the document are dropped by position and length, and the rest are
compared with the whole window.

The windows and their prefixes are made in tasks over the items and written as
a table.  Blocks of bounded size are loaded from it, one at a time, and sent to
every task; the documents are read once for counting and once for joining per
block, and never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hushflow.llm import text_bytes as tb
from hushflow.plans.staging import written
from hushflow.streaming.common import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: A document is contaminated when at least 1/20 of its words are hit.
HIT_SHARE = 20
#: Bytes of item text, on average, whose windows are sent to the tasks at a time.
BLOCK_BYTES = 4 << 20
#: Leading bits of a shingle's hash that tell most document shingles from those of items.
FILTER_BITS = 22
_WINDOWS = "block long, item long, words array<long>, prefix array<long>, place array<long>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = tb.LOWER[data]
    starts, ends, first = tb.word_spans(tb.plain_words(data), offsets)
    return tb.word_hashes(data, starts, ends), first


@dataclass
class Windows:
    """A block's windows, ordered by the shingle that finds them."""

    words: np.ndarray   # word hashes of all items of the block
    item: np.ndarray    # item id of each window
    start: np.ndarray   # a window's first word in ``words``
    size: np.ndarray    # its number of words
    prefix: np.ndarray  # shingle hash that a document must hold
    place: np.ndarray   # the shingle's place in the window


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    return tb.run_hashes(words, size)


def _lookup(keys: np.ndarray, among: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places in ``keys`` whose value is in sorted ``among``; ``bits`` rules most out first."""
    maybe = np.flatnonzero(bits[(keys >> np.uint64(44)).astype(np.int64)])
    at = np.minimum(np.searchsorted(among, keys[maybe]), len(among) - 1)
    return maybe[among[at] == keys[maybe]]


def _bits(keys: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << 20, bool)
    bits[(keys >> np.uint64(44)).astype(np.int64)] = True
    return bits


def item_words(items: DataFrame) -> DataFrame:
    """Word and shingle hashes of each item with id and words, in order of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch):
                words, first = _words(data, offsets)
                own = [words[a:b] for a, b in zip(first, first[1:])]
                grams = [_shingles(w, min(len(w), SHINGLE_WORDS)) if len(w) else w for w in own]
                lists = [pa.array([tb.signed(x) for x in column], pa.list_(pa.int64())) for column in (own, grams)]
                found = pa.RecordBatch.from_arrays([piece.column("item"), pa.array(np.diff(offsets)), *lists], names=["item", "n_bytes", "words", "grams"])
                yield found.filter(pa.array(np.diff(first) > 0))

    texts = items.select(F.col("item_id").cast("long").alias("item"), F.col("text").cast("string").alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    return texts.mapInArrow(run, "item long, n_bytes long, words array<long>, grams array<long>").withColumn("row", F.monotonically_increasing_id())


def shingle_counts(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """(gram, n): how often each of ``grams`` occurs in all documents; some others are counted too."""
    heads = grams.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("head")).distinct().toArrow()  # at most 2 ** FILTER_BITS rows
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[heads.column("head").to_numpy()] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tb.text_slices(batch, limit=4 << 20):
                words, _ = _words(data, offsets)
                for size in range(1, SHINGLE_WORDS + 1):
                    found = _shingles(words, size)
                    found, n = np.unique(found[bits[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(tb.signed(found)), pa.array(n)], names=["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def rarest_first(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Each item's words and, for each of its windows, the rarest shingle and its place."""
    grams = items.select("row", F.posexplode("grams").alias("at", "gram"))
    counted = grams.join(shingle_counts(docs, grams), "gram", "left").select("row", F.struct("at", F.coalesce("n", F.lit(0)).alias("n")).alias("one"))
    rarity = counted.groupBy("row").agg(F.array_sort(F.collect_list("one")).alias("all")).select("row", F.col("all.n").alias("rarity"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, places = [], []
            for words, grams, rarity in zip(*(batch.column(c) for c in ("words", "grams", "rarity")), strict=True):
                inside = min(len(words), window) - (len(words) - len(grams))
                place = np.lib.stride_tricks.sliding_window_view(rarity.values.to_numpy(), inside).argmin(axis=1)
                places.append(place)
                prefixes.append(grams.values.to_numpy()[np.arange(len(place)) + place])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (prefixes, places)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "item", "words")), *lists], names=["block", "item", "words", "prefix", "place"])

    return items.join(rarity, "row").select("block", "item", "words", "grams", "rarity").mapInArrow(run, _WINDOWS)


def load_windows(table: DataFrame, window: int) -> Windows:
    """The windows of some items, from rows of ``rarest_first``."""
    rows = table.toArrow().combine_chunks()
    lists = {c: rows.column(c).combine_chunks() for c in ("words", "prefix", "place")}
    flat = {c: x.flatten().to_numpy() for c, x in lists.items()}
    n_words, n_windows = (np.array(lists[c].value_lengths(), np.int64) for c in ("words", "prefix"))
    # An item's windows start at each of its first words.
    start = np.arange(n_windows.sum()) + np.repeat(np.cumsum(n_words) - n_words - np.cumsum(n_windows) + n_windows, n_windows)
    item = np.repeat(rows.column("item").to_numpy(), n_windows)
    size = np.repeat(np.minimum(n_words, window), n_windows)
    prefix = flat["prefix"].view(np.uint64)
    order = np.argsort(prefix, kind="stable")
    return Windows(flat["words"].view(np.uint64), item[order], start[order], size[order], prefix[order], flat["place"][order])


def _occurrences(words: np.ndarray, first: np.ndarray, windows: Windows, by_size, bits):
    """(window, place in ``words``) of every window that occurs whole inside one text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out_window, out_at = [], []
    for k, rows in by_size.items():
        prefix = windows.prefix[rows]
        grams = _shingles(words, k)
        if not len(grams):
            continue
        at = _lookup(grams, prefix, bits[k])
        low, high = np.searchsorted(prefix, grams[at]), np.searchsorted(prefix, grams[at], "right")
        many = high - low
        at = np.repeat(at, many)
        window = rows[np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
        begin = at - windows.place[window]
        fits = (begin >= first[text[at]]) & (begin + windows.size[window] <= first[text[at] + 1])
        window, begin = window[fits], begin[fits]
        step = 0
        while len(window) and step < int(windows.size[window].max()):
            inside = np.minimum(step, windows.size[window] - 1)
            same = words[begin + inside] == windows.words[windows.start[window] + inside]
            window, begin = window[same], begin[same]
            step += 1
        out_window.append(window)
        out_at.append(begin)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *out_window]).astype(np.int64), np.concatenate([none, *out_at]).astype(np.int64)


def _join_block(docs: DataFrame, windows: Windows) -> DataFrame:
    """Word count, hit spans and items found, for each row of ``docs`` (columns row, text)."""
    shingle = np.minimum(windows.size, SHINGLE_WORDS)
    by_size = {int(k): np.flatnonzero(shingle == k) for k in np.unique(shingle)}
    bits = {k: _bits(windows.prefix[rows]) for k, rows in by_size.items()}
    fields = [f for f in docs.schema.fields if f.name != "text"]
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch):
                words, first = _words(data, offsets)
                window, at = _occurrences(words, first, windows, by_size, bits)
                text = np.searchsorted(first, at, "right") - 1
                row, start, stop = tb.merge_spans(text, at - first[text], at - first[text] + windows.size[window])
                spans = [[] for _ in range(piece.num_rows)]
                for r, a, b in zip(row.tolist(), start.tolist(), stop.tolist(), strict=True):
                    spans[r].append({"start": a, "stop": b})
                items = [set() for _ in range(piece.num_rows)]
                for r, name in zip(text.tolist(), windows.item[window].tolist(), strict=True):
                    items[r].add(name)
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in fields), pa.array(np.diff(first).astype(np.int64)),
                     pa.array(spans, pa.list_(span)), pa.array([sorted(x) for x in items], pa.list_(pa.int64()))],
                    names=[*(f.name for f in fields), "n_words", "hits", "items"])

    found = StructType.fromDDL("n_words long, hits array<struct<start:int,stop:int>>, items array<long>")
    schema = StructType([*fields, *found.fields])
    return docs.mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated, text_hash) for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``items`` lists the item ids found.  A null text has no words; an item
    without id, text or words has no window; items that share an id count
    once.  Rows that share a doc_id, or have none, are judged each by their own
    text; ``text_hash``, the xxhash64 of the text, tells them apart.
    """
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    items = written(item_words(items), "items")
    total = items.agg(F.sum("n_bytes")).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    items = items.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    path = new_run_folder(docs.sparkSession, "windows")
    rarest_first(docs, items, window).write.partitionBy("block").parquet(path)
    table = docs.sparkSession.read.schema(_WINDOWS).parquet(path)
    if blocks == 1:
        hits = _join_block(docs, load_windows(table, window))
    else:
        # A row's hits from all blocks meet under the row's own key.
        keyed = written(docs.withColumn("row", F.monotonically_increasing_id()), "documents")
        hits = reduce(DataFrame.union, (written(_join_block(keyed, load_windows(table.where(F.col("block") == block), window)), "hits")
                                        for block in range(blocks)))
        hits = (hits.groupBy("row", "doc_id", "text_hash", "n_words")
                .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    # Spans are summed in order of their start, counting only what lies beyond the furthest end so far.
    new = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, hit: F.struct((sofar.n + F.greatest(F.lit(0), hit.stop - F.greatest(hit.start, sofar.end))).alias("n"),
                                    F.greatest(sofar.end, hit.stop).alias("end")))
    n_hit = new.n.cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "text_hash").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside 13-word windows of benchmark items."""
    hits = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth."""
    bad = benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("contaminated")
    bad = bad.select(F.col("doc_id").alias("gone"), "text_hash").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone")) & (F.xxhash64(F.col("text").cast("string")) == F.col("text_hash"))
    return docs.join(bad, same, "left_anti").select(*docs.columns)
