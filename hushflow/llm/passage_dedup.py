"""Remove word passages that repeat across documents, behind a count-min prefilter.

The first pass counts the sampled gram of every 50-word window (see
``repeats``) in a count-min sketch per partition; the merged sketch can only
overestimate.  The second pass exactly groups the windows whose gram is
estimated to occur at least twice, so no repeated window is lost and most
unique text never enters a shuffle.

The sketch has a fixed size.  On a corpus far beyond it more unique windows
are let through to the exact pass; the result stays the same.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.llm import repeats, text_bytes as tb
from hushflow.llm.repeats import Repeats
from hushflow.plans.staging import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 50
#: Counters in each of the sketch's rows, one byte each.
SKETCH_WIDTH = 1 << 22
SKETCH_ROWS = 3
#: Sketches travel to their merge in blocks of so many counters.
_BLOCK = 1 << 16


def _cells(grams: np.ndarray, width: int, row: int) -> np.ndarray:
    return (tb.mix(grams + np.uint64(row)) % np.uint64(width)).astype(np.int64)


def gram_sketch(docs: DataFrame, how: Repeats, width: int = SKETCH_WIDTH, rows: int = SKETCH_ROWS) -> np.ndarray:
    """A (rows, width) count-min sketch of all sampled grams; counts stop at 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((rows, width), np.uint8)
        for batch in batches:
            for _, data, offsets in tb.text_slices(batch):
                values, first, _, _ = repeats.tokens(data, offsets, how.words)
                _, gram, _, _ = repeats.sample(values, first, how)
                for row in range(rows):
                    cell, seen = np.unique(_cells(gram, width, row), return_counts=True)
                    sketch[row, cell] = np.minimum(sketch[row, cell] + seen, 255)
        flat = sketch.ravel()
        blocks = [b for b in range(0, len(flat), _BLOCK) if flat[b:b + _BLOCK].any()]
        if blocks:
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int64()), pa.array([flat[b:b + _BLOCK].tobytes() for b in blocks], pa.binary())],
                names=["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(0, np.uint8)
        for batch in batches:
            for at, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                if at == block:
                    total = np.minimum(total.astype(np.uint16) + counts, 255).astype(np.uint8)
                    continue
                if block is not None:
                    yield pa.RecordBatch.from_pydict({"block": [block], "counts": [total.tobytes()]})
                block, total = at, counts
        if block is not None:
            yield pa.RecordBatch.from_pydict({"block": [block], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    merged = (docs.select("text").mapInArrow(count, schema)
              .repartition("block").sortWithinPartitions("block").mapInArrow(merge, schema))
    sketch = np.zeros(rows * width, np.uint8)
    for block, counts in merged.toLocalIterator():  # at most rows * width bytes
        sketch[block:block + len(counts)] = np.frombuffer(counts, np.uint8)
    return sketch.reshape(rows, width)


def repeated_passages(docs: DataFrame, how: Repeats, width: int = SKETCH_WIDTH) -> DataFrame:
    """Word spans (doc_id, start, stop) that windows of earlier documents cover."""
    sketch = docs.sparkSession.sparkContext.broadcast(gram_sketch(docs, how, width))

    def repeated(grams: np.ndarray) -> np.ndarray:
        counts = sketch.value
        found = np.ones(len(grams), bool)
        for row in range(len(counts)):
            found &= counts[row, _cells(grams, counts.shape[1], row)] > 1
        return found

    judged = written(repeats.judge_contexts(repeats.sampled_grams(docs, how, repeated), how)
                     .where("later OR stop IS NOT NULL OR crowd > 0"), "passages")
    edges = judged.where("NOT later AND stop IS NULL AND crowd > 0").select("doc_id", "start", "crowd")
    return repeats.context_spans(judged, how).unionByName(repeats.edge_spans(docs, edges, how))


def remove_passages(docs: DataFrame, min_words: int = MIN_WORDS, width: int = SKETCH_WIDTH) -> DataFrame:
    """Cut every word covered by a ``min_words``-word window that a smaller doc_id also holds.

    ``docs`` needs doc_id and text; other columns pass through unless named
    like the results: ``kept`` (the words left, joined by one space),
    ``n_words`` and ``n_removed``.  A null text has no words.  A row without
    doc_id is returned whole and matches nothing; rows that share a doc_id
    count as one document.
    """
    how = Repeats(length=min_words, gram=max(1, min_words // 6), words=True, within=False)
    results = ["kept", "n_words", "n_removed"]
    docs = docs.drop(*results, "spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.select("doc_id", "text")
    marked = repeats.with_spans(docs, repeated_passages(texts, how, width))
    fields = [f for f in marked.schema.fields if f.name != "spans"]

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for piece, data, _ in tb.text_slices(frame, limit=1 << 20):
                words = [(t.as_py() or "").encode().split() for t in piece.column("text")]
                sizes = np.array([len(w) for w in words], np.int64)
                row, start, stop = repeats.span_table(piece.column("spans"), sizes)
                for r, a, b in zip(row[::-1].tolist(), start[::-1].tolist(), stop[::-1].tolist(), strict=True):
                    del words[r][a:b]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in fields), pa.array([b" ".join(w).decode() for w in words], pa.string()),
                     pa.array(sizes), pa.array(np.bincount(row, stop - start, minlength=len(sizes)).astype(np.int64))],
                    names=[*(f.name for f in fields), *results])

    schema = marked.drop("spans").schema.add("kept", "string").add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(cut, schema)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once 50-word passages of earlier documents are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
