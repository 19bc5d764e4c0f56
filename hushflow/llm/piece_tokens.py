"""Encode and decode text with a merge-type SentencePiece vocabulary.

A text starts as single characters.  An agenda holds every adjacent pair that
forms a piece of the vocabulary, best score first and leftmost among equals;
taking a pair off the agenda joins it and puts the pairs on it that the new
symbol forms with its neighbours.  What is left when the agenda is empty are
the tokens; a character outside the vocabulary becomes its bytes.

No piece holds a space after another character, so pairs never form across
the start of a word and every word has an agenda of its own.  Each different
word of an Arrow batch is encoded once, and the agendas of short words advance
together, a pair each at a time, in NumPy.  Every row is also compared with the
``sentencepiece`` library, which normalises and decodes.
"""

from __future__ import annotations

import heapq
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

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Longest word, in characters, whose agenda advances together with others.
SHORT = 48
#: Rank of a pair that is no piece.
_NONE = np.int64(1 << 30)
_LOW = np.int64((1 << 32) - 1)


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``start`` and hold ``size`` places, one run after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Pieces:
    """A vocabulary and the agendas that encode by it; ``model`` is the content of a model file.

    Symbols are piece ids; a character that is no piece is its code point beyond them.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        self.bytes = np.array([i for i in range(self.size) if library.is_byte(i)], np.int64)
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(self.size)]
        ids = {library.id_to_piece(i): i for i in range(self.size) if not special[i]}
        if len(self.bytes) != 256 or any(map(library.is_unused, range(self.size))) or any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the vocabulary needs a piece for each byte, no unused pieces, and spaces only at the front of pieces")
        self.of_char = np.arange(sys.maxunicode + 1) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        symbol = lambda text: ids.get(text, self.size + ord(text) if len(text) == 1 else None)
        pairs = sorted((symbol(piece[:at]) << 32 | symbol(piece[at:]), i) for piece, i in ids.items() for at in range(1, len(piece))
                       if symbol(piece[:at]) is not None and symbol(piece[at:]) is not None)
        self.pairs, self.joined = (np.array(x, np.int64) for x in zip(*pairs))
        # Equal scores share a rank, so that the leftmost of them comes first.
        self.rank = np.unique([-library.get_score(i) for i in range(self.size)], return_inverse=True)[1].astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the piece of each pair of symbols; ``_NONE`` if they form no piece."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        piece = self.joined[at]
        return np.where(self.pairs[at] == pair, self.rank[piece], _NONE), piece

    def merge_short(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words and the word of each; ``word`` ascends."""
        out: list[tuple[np.ndarray, np.ndarray]] = []
        symbols = symbols.copy()
        rank, piece = self.join(symbols, np.append(symbols[1:], 0))
        rank[np.diff(word, append=-1) != 0] = _NONE
        while len(symbols):
            head = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), head)
            busy = first >> 32 < _NONE
            at = first[busy] & _LOW
            keep = np.repeat(busy, np.diff(head, append=len(symbols)))
            out.append((symbols[~keep], word[~keep]))
            symbols[at] = piece[at]
            rank[at] = rank[at + 1]  # a word's last symbol stays the last
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            # Pairs that the new symbols form with the one after and the one before.
            left = np.concatenate([at[at + 1 < len(word)], at[at > 0] - 1])
            left = left[word[left] == word[left + 1]]
            rank[left], piece[left] = self.join(symbols[left], symbols[left + 1])
        if not out:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*out))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens of one word of any length."""
        held = symbols.tolist()
        before, after = list(range(-1, len(held) - 1)), list(range(1, len(held) + 1))
        rank, piece = self.join(symbols[:-1], symbols[1:])
        found = np.flatnonzero(rank < _NONE)
        agenda = list(zip(rank[found].tolist(), found.tolist(), (found + 1).tolist(), symbols[found].tolist(), symbols[found + 1].tolist(),
                          piece[found].tolist()))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, a, b, joined = heapq.heappop(agenda)
            if held[left] != a or held[right] != b or after[left] != right:
                continue  # one of the two has been joined to another symbol since
            held[left], held[right], after[left] = joined, -1, after[right]
            if after[left] < len(held):
                before[after[left]] = left
            for left, right in ((before[left], left), (left, after[left])):
                if left >= 0 and right < len(held):
                    rank, piece = self.join(np.int64(held[left]), np.int64(held[right]))
                    if rank < _NONE:
                        heapq.heappush(agenda, (int(rank), left, right, held[left], held[right], int(piece)))
        return np.array([s for s in held if s >= 0], np.int64)

    def merge(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words of ``size`` symbols each, and the number of each word's tokens."""
        word = np.repeat(np.arange(len(size)), size)
        short = size[word] <= SHORT
        parts = [self.merge_short(symbols[short], word[short])]
        start = np.cumsum(size) - size
        for i in np.flatnonzero(size > SHORT).tolist():
            tokens = self.merge_long(symbols[start[i]:start[i] + size[i]])
            parts.append((tokens, np.full(len(tokens), i)))
        tokens, word = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        tokens, word = tokens[order], word[order]
        # Characters outside the vocabulary become their bytes.
        strange, which = np.unique(np.maximum(tokens - self.size, -1), return_inverse=True)
        spelt = [[0] if point < 0 else list(chr(point).encode()) for point in strange.tolist()]
        table = np.array([row + [0] * (4 - len(row)) for row in spelt], np.int64).reshape(-1, 4)
        many = np.array([len(row) for row in spelt], np.int64)[which]
        spread = self.bytes[table[np.repeat(which, many), _runs(np.zeros(len(many), np.int64), many)]]
        tokens = np.where(np.repeat(tokens < self.size, many), np.repeat(tokens, many), spread)
        return tokens, np.bincount(np.repeat(word, many), minlength=len(size))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, each with the end id, and the end of each text's ids."""
        normal = [self.library.normalize(t) for t in texts]
        points = np.frombuffer("".join(normal).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(t) for t in normal])
        space = points == ord(SPACE)
        opens = space & ~np.concatenate([[False], space[:-1]])
        begins = np.concatenate([[0], ends])[:-1]
        opens[begins[begins < len(points)]] = len(points) > 0
        opens = np.flatnonzero(opens)
        size = np.diff(opens, append=len(points))
        symbols = self.of_char[points]
        # Each different word is encoded once.
        spread = tb.mix(symbols.astype(np.uint64) + (np.arange(len(symbols)) - np.repeat(opens, size)).astype(np.uint64) * np.uint64(sys.maxunicode * 4))
        mark = np.add.reduceat(spread, opens) if len(opens) else spread
        _, sample, which = np.unique(mark, return_index=True, return_inverse=True)
        tokens, many = self.merge(symbols[_runs(opens[sample], size[sample])], size[sample])
        # The end id is a word of its own behind each text.
        tokens, many = np.append(tokens, self.library.eos_id()), np.append(many, 1)
        which = np.insert(which, np.searchsorted(opens, ends), len(sample))
        stops = np.cumsum(many[which])[np.searchsorted(opens, ends) + np.arange(len(ends))]
        return tokens[_runs((np.cumsum(many) - many)[which], many[which])], stops


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, ``decoded`` and ``agrees``, replacing columns of these names.

    ``ids`` are the token ids of the whole text and the end id, ``decoded`` is
    the text they stand for, and ``agrees`` tells whether the library gives the
    same ids.  A null text counts as empty: its only token is the end id.
    """
    docs = docs.drop("ids", "decoded", "agrees")
    fields = list(docs.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            for piece, _, _ in tb.text_slices(batch, limit=2 << 20):
                texts = [t or "" for t in piece.column("text").to_pylist()]
                ids, stops = pieces.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(ids, pa.int32()))
                flat = ids.tolist()
                own = [flat[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]
                agrees = [a == b for a, b in zip(own, pieces.library.encode(texts, add_eos=True, num_threads=1), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in fields), lists, pa.array(pieces.library.decode(own, num_threads=1), pa.string()), pa.array(agrees)],
                    names=[*(f.name for f in fields), "ids", "decoded", "agrees"])

    return docs.mapInArrow(run, StructType([*fields, *StructType.fromDDL("ids array<int>, decoded string, agrees boolean").fields]))


def piece_token_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and hash of every document's tokens, and a hash of the text decoded from them.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), model)
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
