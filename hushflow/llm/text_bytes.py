"""Whole texts as byte arrays: slicing Arrow batches, hashing runs, splitting words.

Worker-side helpers shared by the text operators.  A batch's texts are viewed
as one UTF-8 byte array with offsets, so NumPy works on many documents at
once and no per-document Python strings are made.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text that NumPy works on at a time; a longer single text is one slice.
SLICE_BYTES = 1 << 20

_M1, _M2, _M3 = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
_S30, _S27, _S31, _S32 = (np.uint64(x) for x in (30, 27, 31, 32))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = np.asarray(x, np.uint64) + _M3
    x = (x ^ (x >> _S30)) * _M1
    x = (x ^ (x >> _S27)) * _M2
    return x ^ (x >> _S31)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-sensitive hash of two hashes."""
    x = a * _M3
    x += b
    x ^= x >> _S32
    x *= _M1
    x ^= x >> _S30
    return x


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive values (one per start)."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    span, out = 1, values
    while span * 2 <= length:
        out = pair(out[:-span], out[span:])
        span *= 2
    rest = length - span
    return pair(out[:-rest], out[rest:]) if rest else pair(out, out)


def sliding(op: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every run of ``length`` values."""
    span, out = 1, values
    while span * 2 <= length:
        out = op(out[:-span], out[span:])
        span *= 2
    rest = length - span
    return op(out[:-rest], out[rest:]) if rest else out


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into pieces of about ``limit`` text bytes.

    Yields the piece, its texts' bytes as one array, and the offsets of each
    text in it.  A null text counts as empty.
    """
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


#: Bytes that separate words: space and the controls from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of item words: digits, letters and everything outside ASCII.
_PLAIN = np.ones(256, bool)
_PLAIN[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def space_words(data: np.ndarray) -> np.ndarray:
    """True for the bytes of words that white space separates."""
    return ~_SPACE[data]


def plain_words(data: np.ndarray) -> np.ndarray:
    """True for the bytes of words made of a-z, 0-9 and characters beyond ASCII."""
    return _PLAIN[data]


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends and the first word of each text (with one end entry).

    ``inside`` marks word bytes; words never run from one text into the next.
    """
    n = len(inside)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < n]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


_BYTE = mix(np.arange(256, dtype=np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _BYTE[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: a polynomial in the offset within the word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    powers = np.full(longest, _M3 | np.uint64(1), np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    begin = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    values = _BYTE[data[within + np.repeat(starts, lengths)]] * powers[within]
    return mix(np.add.reduceat(values, begin) + lengths.astype(np.uint64))


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed integers that Spark columns hold."""
    return x.view(np.int64)


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Unite overlapping or touching ``[start, end)`` spans of each owner; sorted output."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    new_owner = np.ones(len(owner), bool)
    new_owner[1:] = owner[1:] != owner[:-1]
    group = np.cumsum(new_owner) - 1
    # One axis for all owners: each group's spans are shifted beyond the group before it.
    width = int(end.max()) + 2
    shift = group * width
    reach = np.maximum.accumulate(end + shift)
    fresh = new_owner.copy()
    fresh[1:] |= start[1:] + shift[1:] > reach[:-1]
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(owner)) - 1
    return owner[heads], start[heads], reach[tails] - shift[tails]
