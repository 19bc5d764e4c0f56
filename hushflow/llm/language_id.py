"""Language identification by prediction with partial matching (PPM).

Each language has a tree of byte contexts of order 0 to ``order``, counted
over all labelled training texts.  A byte's code length is found in the
longest context that has seen it; shorter contexts are reached by escapes
whose probability follows from the number of different successors (method C).
The language that encodes a whole text in the fewest bits wins.

Once counted, the statistics are frozen, so code lengths are worked out once
for every byte seen after a context, in any language.  A byte new to a context
costs that context's escape and its code length in the next shorter one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hushflow.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Longest context, in bytes.
ORDER = 2
#: Symbols in a context: the bytes, from 1 on, and 0 for the places before a text.
SYMBOLS = 257
#: Prediction for a text without letters.
UNDETERMINED = "und"


@dataclass
class Contexts:
    """The contexts of one length that occur in any language; a string is a context and the byte after it."""

    strings: np.ndarray   # sorted numbers of the strings
    bits: np.ndarray      # (strings, languages): code length of a string's last byte
    contexts: np.ndarray  # sorted numbers of the contexts
    escape: np.ndarray    # (contexts, languages): bits to add to the shorter context's for any other byte


@dataclass
class ContextTrees:
    """Frozen statistics: code lengths for each language, by length of context."""

    languages: list[str]
    levels: list[Contexts]


def _strings(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The number of each byte's string of ``order`` + 1 symbols; shorter strings are its remainders."""
    symbols = data.astype(np.int64) + 1
    out, scale = symbols.copy(), SYMBOLS
    for back in range(1, order + 1):
        before = np.concatenate([np.zeros(back, np.int64), symbols])[:len(symbols)]
        for step in range(back):
            head = offsets[:-1] + step
            before[head[head < offsets[1:]]] = 0
        out += before * scale
        scale *= SYMBOLS
    return out


def train(texts: DataFrame, order: int = ORDER) -> ContextTrees:
    """Count the contexts of all rows of ``texts`` (text, lang) that have both."""
    texts = texts.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch, limit=4 << 20):
                names = piece.column("lang").dictionary_encode()
                lang = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(offsets))
                seen, n = np.unique(lang * SYMBOLS ** (order + 1) + _strings(data, offsets, order), return_counts=True)
                lang, string = np.divmod(seen, SYMBOLS ** (order + 1))
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(lang)), pa.array(string), pa.array(n)], names=["lang", "string", "n"])

    rows = texts.mapInArrow(run, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # one row for each string of order + 1 symbols that a language has
    languages = sorted(found["lang"].unique())
    strings = [np.unique(found["string"].to_numpy(np.int64))]
    for depth in range(order, 0, -1):
        strings.insert(0, np.unique(strings[0] % SYMBOLS ** depth))
    strings[0] = np.arange(1, SYMBOLS)  # without a context, every byte has a code
    shorter = [np.searchsorted(strings[d - 1], strings[d] % SYMBOLS ** d) if d else None for d in range(order + 1)]
    levels, places = [], []
    for own in strings:
        contexts, place = np.unique(own // SYMBOLS, return_inverse=True)
        places.append(place)
        levels.append(Contexts(own, np.empty((len(own), len(languages)), np.float32), contexts, np.empty((len(contexts), len(languages)), np.float32)))
    for column, name in enumerate(languages):
        own = found[found["lang"] == name]
        counts = [np.zeros(len(strings[order]))]
        counts[0][np.searchsorted(strings[order], own["string"].to_numpy())] = own["n"].to_numpy()
        for depth in range(order, 0, -1):
            counts.insert(0, np.bincount(shorter[depth], counts[0], len(strings[depth - 1])))
        bits = np.full(SYMBOLS - 1, np.log2(SYMBOLS - 1))
        for depth, (level, place, n) in enumerate(zip(levels, places, counts, strict=True)):
            below = bits[shorter[depth]] if depth else bits
            bits, escape = _code_lengths(n, place, len(level.contexts), below)
            level.bits[:, column], level.escape[:, column] = bits, escape
    return ContextTrees(languages, levels)


def _code_lengths(n: np.ndarray, context: np.ndarray, contexts: int, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each string and of each context's escape, from counts and the bits in the next shorter context."""
    total = np.bincount(context, n, contexts)
    kinds = np.bincount(context, n > 0, contexts)
    # Bytes seen in this context are excluded once the coder has escaped from it.
    free = 1 - np.bincount(context, np.where(n > 0, np.exp2(-below), 0), contexts)
    escapes = (kinds > 0) & (kinds < SYMBOLS - 1)
    total += np.where(escapes, kinds, 0)
    escape = np.log2(np.where(escapes, total * np.maximum(free, 1e-15) / np.maximum(kinds, 1), 1))
    found = np.log2(np.maximum(total[context], 1) / np.maximum(n, 1))
    return np.where(n > 0, found, escape[context] + below), escape


def _among(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in sorted ``known``, and whether it is there."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of every byte of the texts in each language, of shape (bytes, languages)."""
    order = len(trees.levels) - 1
    string = _strings(data, offsets, order)
    at, known = _among(string, trees.levels[order].strings)
    bits = trees.levels[order].bits[at]
    left = np.flatnonzero(~known)
    bits[left] = 0
    for depth in range(order, 0, -1):
        context, known = _among(string[left] // SYMBOLS, trees.levels[depth].contexts)
        bits[left[known]] += trees.levels[depth].escape[context[known]]
        string[left] %= SYMBOLS ** depth
        at, known = _among(string[left], trees.levels[depth - 1].strings)
        bits[left[known]] += trees.levels[depth - 1].bits[at[known]]
        left = left[~known]
    return bits


def as_arrays(trees: ContextTrees) -> tuple[list[str], list[tuple[np.ndarray, ...]]]:
    """The statistics without the classes that hold them."""
    return trees.languages, [(level.strings, level.bits, level.contexts, level.escape) for level in trees.levels]


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing columns of these names.

    ``score`` is the chance of the language among all learned ones, given the
    code lengths per byte of the whole text over its first 64 bytes' worth.
    A null text, one without letters, and any text if nothing was learned,
    get ``und`` and score 0.
    """
    docs = docs.drop("lang_pred", "score", "has_letter")
    # Plain arrays, which workers can load without this package; their size is set by the strings that occur and the languages.
    spread = docs.sparkSession.sparkContext.broadcast(as_arrays(trees))
    marked = docs.withColumn("has_letter", F.coalesce(F.col("text").cast("string").rlike("\\p{L}"), F.lit(False)))
    fields = list(docs.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, levels = spread.value
        trees = ContextTrees(languages, [Contexts(*level) for level in levels])
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch, limit=1 << 18):
                pred = np.full(piece.num_rows, UNDETERMINED, object)
                score = np.zeros(piece.num_rows)
                rows = np.flatnonzero(piece.column("has_letter").to_numpy(zero_copy_only=False))
                if len(rows) and trees.languages:
                    lengths = code_lengths(trees, data, offsets)
                    # Texts with letters aren't empty; bytes of others between them are cut off by their own bounds.
                    bounds = np.stack([offsets[rows], offsets[rows + 1]], axis=1).ravel()
                    bits = np.add.reduceat(np.concatenate([lengths, np.zeros((1, len(trees.languages)), np.float32)]), bounds, axis=0, dtype=np.float64)[::2]
                    best = bits.argmin(axis=1)
                    size = (offsets[rows + 1] - offsets[rows])[:, None]
                    excess = (bits - bits.min(axis=1, keepdims=True)) / size * np.minimum(size, 64)
                    pred[rows] = np.array(trees.languages, object)[best]
                    score[rows] = 1 / np.exp2(-excess).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in fields), pa.array(pred, pa.string()), pa.array(score)],
                                                 names=[*(f.name for f in fields), "lang_pred", "score"])

    return marked.mapInArrow(run, StructType([*fields, *StructType.fromDDL("lang_pred string, score double").fields]))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training leaves out, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    trees = train(docs.where("NOT held_out"))
    return predict(docs.select("doc_id", "text", "held_out"), trees).select("doc_id", "held_out", "lang_pred", "score")
