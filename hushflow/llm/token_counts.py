"""Token counts of documents and of their sections, from one encoding.

Encoding sections one by one would count tokens that the whole text doesn't
have.  Here a whole document is encoded once; each token's byte span follows
from the lengths of the tokens before it, and an interval join gives the
tokens to the sections.  The rule for a token that crosses a boundary: it
belongs to the section in which it begins.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hushflow.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the vocabulary's tokenizer splits text before it looks up byte pairs.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RESULT = "n_tokens long, sections array<struct<start:int,stop:int,n_tokens:int,n_crossing:int>>"
_encoders: dict[int, object] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(ranks: dict[bytes, int]):
    """One encoder and its tokens' lengths for each worker process."""
    import tiktoken

    if id(ranks) not in _encoders:
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        _encoders[id(ranks)] = tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[id(ranks)]


def line_sections(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Section starts, and the first section of each text: a line with its line break is a section."""
    after = np.flatnonzero(data == 10) + 1
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], after[after < len(data)])
    return starts, np.searchsorted(starts, offsets)


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``sections``, replacing columns of these names.

    Each line is a section: its byte span in the text, the tokens that begin
    in it, and how many of those reach into the next.  The sections' tokens
    add up to ``n_tokens``.  A null or empty text has no tokens and no
    sections.
    """
    docs = docs.drop("n_tokens", "sections")
    fields = list(docs.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoder(shared.value)
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch):
                tokens = [encoding.encode_ordinary(t.as_py() or "") for t in piece.column("text")]
                sizes = np.array([len(t) for t in tokens], np.int64)
                ends = np.cumsum(lengths[np.concatenate([np.empty(0, np.int64), *tokens]).astype(np.int64)])
                begins = np.concatenate([[0], ends])[:len(ends)]
                starts, first = line_sections(data, offsets)
                stops = np.append(starts[1:], len(data))[:len(starts)]
                section = np.searchsorted(starts, begins, "right") - 1
                counts = np.bincount(section, minlength=len(starts))
                crossing = np.bincount(section[ends > stops[section]], minlength=len(starts))
                base = np.repeat(offsets[:-1], np.diff(first))
                rows = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (starts - base, stops - base, counts, crossing)],
                                                  names=["start", "stop", "n_tokens", "n_crossing"])
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in fields), pa.array(sizes), pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)],
                    names=[*(f.name for f in fields), "n_tokens", "sections"])

    return docs.mapInArrow(run, StructType([*fields, *StructType.fromDDL(_RESULT).fields]))


def document_token_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``vocabulary`` is a file of ranks; by default ``byte_bpe_multi_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, ranks).drop("text").withColumn("n_sections", F.size("sections"))
