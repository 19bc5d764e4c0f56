"""Remove long repeated byte strings with a logarithmic family of suffix arrays.

Documents arrive in batches.  Each batch gets a suffix array: its sampled
suffixes (see ``repeats``), ordered by the hash of their leading bytes and of
their surroundings, each distinct one once.  The new array is merge-scanned
against the arrays of earlier batches, which finds the strings that started
earlier.  The same scan merges two arrays of equal size into one of twice the size, so a
family over ``n`` batches has about ``log2(n)`` arrays and rewrites each entry
as many times.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.llm import repeats, text_bytes as tb
from hushflow.llm.repeats import Repeats
from hushflow.streaming.common import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A repeat is a string of this many bytes that also starts earlier.
MIN_BYTES = 100


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class SuffixArrays:
    """Suffix arrays over batches of documents, added in ascending order of doc_id."""

    def __init__(self, spark: SparkSession, how: Repeats):
        self.spark, self.how = spark, how
        self.root = new_run_folder(spark, "suffix-arrays")
        self.levels: list[tuple[int, str]] = []  # batches held, folder
        self.scans: list[str] = []

    def _read(self, path: str, kind: str) -> DataFrame:
        return self.spark.read.schema(f"{repeats.GRAMS}, later boolean, crowd long, kind string").parquet(path).where(F.col("kind") == kind)

    def add(self, docs: DataFrame, last: bool = False) -> None:
        """Find what a batch repeats of itself and of earlier batches, and index it.

        The scan reads all arrays, so it also writes those of equal size as one.
        After the ``last`` batch nothing is indexed.
        """
        size, merged = 1, []
        while not last and self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            size *= 2
        new = repeats.sampled_grams(docs, self.how).withColumn("stays", F.lit(last))
        old = [self._read(path, "suffix").select(*new.columns[:-1], F.lit(stays).alias("stays"))
               for paths, stays in (([path for _, path in self.levels], True), (merged, False)) for path in paths]
        judged = repeats.judge_contexts(reduce(DataFrame.unionByName, old, new), self.how)
        kind = (F.when(F.col("later") | F.col("stop").isNotNull(), "span")
                .when(~F.col("stays"), "suffix").when(F.col("crowd") > 0, "edge"))
        path = f"{self.root}/scan-{len(self.scans)}"
        # A settled span needs no key any more.
        keys = {c: F.when(F.col("kind") != "span", F.col(c)) for c in ("gram", "context")}
        (judged.withColumn("kind", kind).where("kind IS NOT NULL").drop("stays").withColumns(keys)
         .write.partitionBy("kind").parquet(path))
        for replaced in merged:
            _delete(self.spark, f"{replaced}/kind=suffix")
        self.scans.append(path)
        if not last:
            self.levels.append((size, path))

    def spans(self, docs: DataFrame) -> DataFrame:
        """Repeated spans (doc_id, start, stop) of all documents added so far.

        The newest scan has seen every indexed suffix, so it alone tells which
        grams occur in differing contexts, and how often.
        """
        settled = reduce(DataFrame.unionByName, [self._read(path, "span") for path in self.scans])
        newest = self._read(self.scans[-1], "edge").unionByName(self._read(self.scans[-1], "suffix"))
        edges = newest.where("crowd > 0").select("doc_id", "start", "crowd").distinct()
        return repeats.context_spans(settled, self.how).unionByName(repeats.edge_spans(docs, edges, self.how))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = 3, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``min_bytes``-byte string that also starts earlier.

    ``docs`` needs doc_id and text; other columns pass through unless named
    like the results: ``kept`` (binary, the bytes left), ``n_bytes``,
    ``n_removed`` and ``n_spans``.  Earlier means a smaller doc_id, or an
    earlier place in the same document.  A null text is empty.  A row without
    doc_id is returned whole and matches nothing; rows that share a doc_id
    count as one document, and what one loses all lose.  With
    ``whole_characters`` a character that loses a byte goes as a whole.
    """
    spark = docs.sparkSession
    how = Repeats(length=min_bytes, gram=max(1, min_bytes // 3), words=False, within=True)
    results = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*results, "spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.select("doc_id", "text")
    cuts = texts.where("doc_id IS NOT NULL").approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    cuts = sorted({int(x) for x in cuts})
    arrays = SuffixArrays(spark, how)
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = texts
        if low is not None:
            part = part.where(F.col("doc_id") > low)
        if high is not None:
            part = part.where(F.col("doc_id") <= high)
        arrays.add(part, last=high is None)
    marked = repeats.with_spans(docs, arrays.spans(texts))
    fields = [f for f in marked.schema.fields if f.name != "spans"]

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for piece, data, offsets in tb.text_slices(frame, limit=8 << 20):
                row, start, stop = repeats.span_table(piece.column("spans"), np.diff(offsets))
                keep = np.ones(len(data) + 1, np.int8)
                for a, b in zip((offsets[row] + start).tolist(), (offsets[row] + stop).tolist(), strict=True):
                    keep[a:b] = 0
                keep = keep[:-1]
                if whole_characters and len(data):
                    first = np.flatnonzero((data & 0xC0) != 0x80)  # bytes that begin a character
                    keep = np.repeat(np.minimum.reduceat(keep, first), np.diff(first, append=len(data)))
                body = data[keep.astype(bool)]
                removed = np.diff(offsets) - np.diff(np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[offsets])
                ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
                kept = pa.Array.from_buffers(pa.large_binary(), piece.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(body)])
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in fields), kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(removed),
                     pa.array(np.bincount(row, minlength=piece.num_rows).astype(np.int64))],
                    names=[*(f.name for f in fields), *results])

    schema = marked.drop("spans").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return marked.mapInArrow(cut, schema)


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes seen earlier are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes seen earlier; those left empty by it go."""
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    cut = cut.where("n_removed = 0 OR n_removed < n_bytes").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)
