"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

A document is its set of distinct word shingles.  SuperMinHash gives each
shingle one random permutation of the signature's slots and puts rank plus a
random fraction into them, so the slots of one signature are correlated and
vary less than independent ones; a document stops as soon as later ranks
cannot lower any slot.  Bands of slots propose pairs, and every link is
confirmed on the full sets.

Equal sets are one node.  Within a band's bucket a node is first compared with
one pivot; only nodes that end in different components are compared further,
with the pivots of all their buckets and then with the nodes of other
components in their buckets.  Before that last step an odd sketch, one parity
bit per hashed class of shingles, rules pairs out: two sets differ in at least
as many shingles as their sketches in bits, so no link is lost.  A large group
of near copies so costs a few text comparisons per node instead of all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.llm import text_bytes as tb
from hushflow.llm.components import components
from hushflow.plans.staging import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in a shingle: in the report, and when a corpus is thinned out.
REPORT_WORDS, CORPUS_WORDS = 2, 5
#: Linked documents share at least this percentage of their united shingles.
PERCENT = 80
#: Bands and slots per band: a pair at 80% is missed with a chance of about 1e-7.
BANDS, SLOTS = 40, 5
#: 64-bit words in a set's odd sketch.
SKETCH_WORDS = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles of ``length`` words, and the text of each, in order.

    A text of fewer words is its own only shingle.
    """
    data = tb.LOWER[data]
    starts, ends, first = tb.word_spans(tb.space_words(data), offsets)
    words = tb.word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    size = np.minimum(np.diff(first), length)[text]
    found, owner = [words[:0]], [text[:0]]
    for n in np.unique(size).tolist():
        last = len(words) - n + 1
        whole = (size[:last] == n) & (text[:last] == text[n - 1:])
        found.append(tb.run_hashes(words, n)[whole])
        owner.append(text[:last][whole])
    shingles, text = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def super_min_hash(items: np.ndarray, owner: np.ndarray, owners: int, slots: int) -> np.ndarray:
    """Signatures of shape (owners, slots); at most 255 slots.

    Equal slots of two signatures occur with the sets' similarity as chance.
    """
    signature = np.full((owners, slots), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.ravel()
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(items), 1))
    live = np.arange(len(items))
    for rank in range(slots):
        if rank:
            # A slot filled at an earlier rank cannot fall any more.
            open_ = signature.max(axis=1) >= np.uint64(rank << 56)
            live = live[open_[owner[live]]]
            if not len(live):
                break
        draw = tb.mix(items[live] + np.uint64(2 * rank + 1))
        pick = rank + (draw % np.uint64(slots - rank)).astype(np.int64)
        slot = order[live, pick]
        order[live, pick] = order[live, rank]
        value = (tb.mix(draw) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(flat, owner[live] * slots + slot, value)
    return signature


def odd_sketch(items: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Sketches of shape (owners, SKETCH_WORDS): each item flips one bit of its owner's."""
    sketch = np.zeros(owners * SKETCH_WORDS, np.uint64)
    bit = tb.mix(items ^ np.uint64(17)) % np.uint64(64 * SKETCH_WORDS)
    np.bitwise_xor.at(sketch, owner * SKETCH_WORDS + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return sketch.reshape(owners, SKETCH_WORDS)


def signatures(docs: DataFrame, bands: int, slots: int, length: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, its band hashes and its odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch, limit=1 << 19):
                items, owner = shingle_sets(data, offsets, length)
                size = np.bincount(owner, minlength=piece.num_rows).astype(np.int64)
                prints = np.zeros((2, piece.num_rows), np.uint64)
                for row, salt in enumerate((11, 13)):
                    np.add.at(prints[row], owner, tb.mix(items ^ np.uint64(salt)))
                filled = super_min_hash(items, owner, piece.num_rows, bands * slots).reshape(piece.num_rows, bands, slots)
                key = np.tile(np.arange(bands, dtype=np.uint64), (piece.num_rows, 1))
                for slot in range(slots):
                    key = tb.pair(key, filled[:, :, slot])
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(tb.signed(x).ravel()))
                         for x in (key, odd_sketch(items, owner, piece.num_rows))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("text_hash"), pa.array(size), pa.array(tb.signed(prints[0])), pa.array(tb.signed(prints[1])), *lists],
                    names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch, "text_a"):
                left, owner = shingle_sets(data, offsets, length)
                total = np.bincount(owner, minlength=piece.num_rows)
                left = tb.pair(left, owner.astype(np.uint64))
                common = np.zeros(piece.num_rows, np.int64)
                row = 0
                for other, data, offsets in tb.text_slices(piece, "text_b"):
                    right, owner = shingle_sets(data, offsets, length)
                    hit = np.isin(tb.pair(right, (owner + row).astype(np.uint64)), left)
                    common[row:row + other.num_rows] = np.bincount(owner[hit], minlength=other.num_rows)
                    total[row:row + other.num_rows] += np.bincount(owner, minlength=other.num_rows)
                    row += other.num_rows
                yield piece.select(["a", "b"]).filter(pa.array(100 * common >= percent * (total - common)))

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def _mixed(buckets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Bucket rows with their component, for buckets that hold more than one."""
    if roots is None:
        rows = buckets.withColumn("root", F.col("node"))
    else:
        rows = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return rows.join(more.select("bucket"), "bucket")


def _pivot_pairs(rows: DataFrame, every: bool) -> DataFrame:
    """Each node with a pivot of its buckets in another component: the first one, or every one."""
    pivots = rows.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", F.lit(every)).alias("rank"), "node", "root")).alias("pivot"))
    met = rows.join(pivots, "bucket").where("root <> pivot.root")
    if every:
        return met.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()
    return met.groupBy("node").agg(F.min("pivot").alias("pivot")).select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))


def _cross_pairs(rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs from two components of a bucket whose sketches allow a link; the largest component's nodes don't meet each other.

    Nodes that share several buckets are a pair in the one with the lowest hash only.
    """
    sizes = rows.groupBy("bucket", "root").count().groupBy("bucket").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    rows = rows.join(sizes, "bucket").join(sketches, ["node", "size"])
    a, b = rows.where("root <> main").alias("a"), rows.alias("b")
    differ = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS))
    differ = F.greatest(differ, F.abs(F.col("a.size") - F.col("b.size")))
    close = (100 + percent) * differ <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    lowest = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.bucket")
    return (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.root") != F.col("b.root")) & once & close & lowest)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = PERCENT, bands: int = BANDS, slots: int = SLOTS, length: int = REPORT_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_hash) for each row of ``docs``.

    Documents are linked when their sets of ``length``-word shingles reach
    ``percent``;
    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    is true for that document.  A null text, or one without words, has no
    shingles and no links.  A row without doc_id is kept and has no links;
    rows that share a doc_id are one document each, judged by their own text,
    and get one component if they are linked; ``text_hash``, the xxhash64 of
    the text, tells them apart.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = written(signatures(docs, bands, slots, length), "shingle-sets")
    same_set = ["set_a", "set_b", "n_shingles"]
    nodes = (sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
             .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    all_buckets = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    shared = all_buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = written(all_buckets.join(shared, "bucket"), "buckets")
    texts = written(docs.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidate-texts")
    sketches = sets.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "sketch", "bands")
    roots = None
    for compared in ("first pivot", "every pivot", "all"):
        mixed = _mixed(buckets, roots)
        pairs = _cross_pairs(mixed, sketches, percent) if compared == "all" else _pivot_pairs(mixed, compared == "every pivot")
        links = confirmed(pairs, texts, percent, length)
        if roots is not None:
            links = links.union(roots.select("node", "root"))
        roots = components(links)
    class_ = sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    class_ = class_.join(roots, "node", "left").select(*same_set, F.coalesce("root", "node").alias("component_id"))
    found = sets.drop("bands", "sketch").join(class_, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (found.withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group, at 80% common two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without near duplicates of a document with a smaller doc_id.

    Of rows that share a doc_id, each stays or goes by its own text.
    """
    dropped = near_duplicates(docs, length=CORPUS_WORDS).where("NOT kept").select(F.col("doc_id").alias("gone"), "text_hash").distinct()
    same = (F.col("doc_id").cast("long") == F.col("gone")) & (F.xxhash64(F.col("text").cast("string")) == F.col("text_hash"))
    return docs.join(dropped, same, "left_anti").select(*docs.columns)
