"""Quality rules: a decision list learned from labelled documents' statistics.

Sequential covering in the manner of RIPPER: a rule grows by the threshold
that gains most on two thirds of the labelled documents, is pruned on the
last third, and covers its documents; the next rule is grown on the others.
The list becomes one ordered Spark expression.

The labelled documents used for learning are a bounded sample; the statistics
are computed, and the rules applied, over every document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hushflow.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents that rules are learned from, at most.
SAMPLE_ROWS = 20_000
#: Words of the learned word list, at most; each must be found in so many bad documents ...
LIST_WORDS, LIST_MIN = 200, 8
#: ... and so many times more often in bad documents than in good ones.
LIST_ODDS = 20
#: A rule must reject bad documents with this precision on the documents kept for pruning.
MIN_PRECISION = 0.9

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_marks", "n_digits", "n_listed_words")
#: Statistics that rules may test, as (numerator, denominator).
SHARES = {"chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"), "dup_lines": ("n_dup_lines", "n_lines"),
          "repeated_words": ("n_repeat_words", "n_words"), "distinct_words": ("n_distinct_words", "n_words"), "capitals": ("n_capitals", "word_chars"),
          "marks_per_word": ("n_marks", "n_words"), "digits": ("n_digits", "word_chars"), "listed_words": ("n_listed_words", None), "words": ("n_words", None)}

Rule = list[tuple[str, str, float]]


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS, _DIGITS = _flags("#*$%&|<>"), _flags("!?"), _flags("0123456789")
_CAPITALS = tb.LOWER != np.arange(256)


def _distinct(owner: np.ndarray, keys: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each owner, and for each row whether its key occurs twice or more there."""
    order = np.lexsort((keys, owner))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    group = np.cumsum(new) - 1
    twice = np.empty(len(keys), bool)
    twice[order] = np.bincount(group, minlength=1)[group] > 1 if len(keys) else new
    return np.bincount(owner[order][new], minlength=rows), twice


def text_counts(data: np.ndarray, offsets: np.ndarray, listed: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    rows = len(offsets) - 1

    def per_text(hit: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hit)])
        return total[offsets[1:]] - total[offsets[:-1]]

    inside = tb.space_words(data)
    starts, ends, first = tb.word_spans(inside, offsets)
    words, text = tb.word_hashes(data, starts, ends), np.repeat(np.arange(rows), np.diff(first))
    # Words in 5-word windows that the text holds more than once.
    windows = tb.run_hashes(words, 5)
    whole = np.flatnonzero(text[:len(windows)] == text[4:]) if len(windows) else np.empty(0, np.int64)
    _, twice = _distinct(text[whole], windows[whole], rows)
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, whole[twice], 1)
    np.add.at(step, whole[twice] + 5, -1)
    repeated = np.cumsum(step)[:-1] > 0
    # Lines with a word.
    line, stop, line_first = tb.word_spans(data != 10, offsets)
    sums = np.concatenate([[0], np.cumsum(inside)])
    full = sums[stop] > sums[line]
    line_text = np.repeat(np.arange(rows), np.diff(line_first))[full]
    lines = np.bincount(line_text, minlength=rows)
    different, _ = _distinct(line_text, tb.word_hashes(data, line[full], stop[full]), rows)
    low = tb.LOWER[data]
    at, end, plain_first = tb.word_spans(tb.plain_words(low), offsets)
    found = np.isin(tb.word_hashes(low, at, end), listed)
    return {"n_words": np.diff(first), "word_chars": per_text(inside & ((data & 0xC0) != 0x80)), "n_symbols": per_text(_SYMBOLS[data]),
            "n_dup_lines": lines - different, "n_repeat_words": np.bincount(text[repeated], minlength=rows), "n_lines": lines,
            "n_distinct_words": _distinct(text, words, rows)[0], "n_capitals": per_text(_CAPITALS[data]), "n_marks": per_text(_MARKS[data]),
            "n_digits": per_text(_DIGITS[data]),
            "n_listed_words": np.bincount(np.repeat(np.arange(rows), np.diff(plain_first))[found], minlength=rows)}


def with_counts(docs: DataFrame, listed: np.ndarray) -> DataFrame:
    """``docs`` with the columns of ``COUNTS``, replacing any of these names."""
    docs = docs.drop(*COUNTS)
    fields = list(docs.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch, limit=1 << 18):
                counts = text_counts(data, offsets, listed)
                yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in fields), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                                                 names=[*(f.name for f in fields), *COUNTS])

    return docs.mapInArrow(run, StructType([*fields, *StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS)).fields]))


def word_list(labelled: DataFrame) -> np.ndarray:
    """Hashes of the words that mark bad documents, from (text, bad)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in tb.text_slices(batch):
                low = tb.LOWER[data]
                starts, ends, first = tb.word_spans(tb.plain_words(low), offsets)
                words, text = tb.word_hashes(low, starts, ends), np.repeat(np.arange(piece.num_rows), np.diff(first))
                order = np.lexsort((words, text))
                words, text = words[order], text[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
                bad = piece.column("bad").to_numpy(zero_copy_only=False)[text[new]]
                yield pa.RecordBatch.from_arrays([pa.array(tb.signed(words[new])), pa.array(bad.astype(np.int64))], names=["word", "bad"])

    counts = labelled.select("text", "bad").mapInArrow(run, "word long, bad long").groupBy("word").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    total = labelled.agg(F.sum(F.col("bad").cast("long")), F.count("*")).first()
    good_docs = max(1, (total[1] or 0) - (total[0] or 0))
    odds = (F.col("bad") / max(1, total[0] or 0)) / ((F.col("n") - F.col("bad") + 1) / good_docs)
    found = counts.where((F.col("bad") >= LIST_MIN) & (odds >= LIST_ODDS)).orderBy(F.desc("bad"), "word").limit(LIST_WORDS).collect()
    return np.array([r.word for r in found], np.int64).view(np.uint64)


def _holds(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for name, way, limit in rule:
        out &= table[name] >= limit if way == ">=" else table[name] <= limit
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the threshold of most information gain until only bad rows are covered."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while (inside & ~bad).any() and len(rule) < 4:
        p, n = (inside & bad).sum(), inside.sum()
        best, choice = 0.0, None
        for name, values in table.items():
            for limit in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))):
                for way in (">=", "<="):
                    hit = inside & (values >= limit if way == ">=" else values <= limit)
                    q = (hit & bad).sum()
                    if q and (gain := q * (np.log2(q / hit.sum()) - np.log2(p / n))) > best * (1 + 1e-9):
                        best, choice = gain, (name, way, float(limit))
        if choice is None or best < 1:
            break
        rule.append(choice)
        inside &= _holds([choice], table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, prune: np.ndarray) -> list[Rule]:
    """An ordered list of conjunctions that reject bad rows; rows that none covers are good.

    Rules grow on the rows outside ``prune``, and are cut back and judged on those inside.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while (left & bad & ~prune).sum() >= 5:
        rows = left & ~prune
        rule = _grow({k: v[rows] for k, v in table.items()}, bad[rows])
        held, held_bad = {k: v[left & prune] for k, v in table.items()}, bad[left & prune]

        def worth(size: int) -> tuple[float, int]:
            hit = _holds(rule[:size], held)
            p, n = int((hit & held_bad).sum()), int((hit & ~held_bad).sum())
            return (p - n) / max(1, p + n), p

        sizes = range(1, len(rule) + 1)
        if not rule:
            break
        rule = rule[:max(sizes, key=lambda s: (*worth(s), -s))]
        value, caught = worth(len(rule))
        if caught < 2 or value < 2 * MIN_PRECISION - 1:
            break
        rules.append(rule)
        left &= ~_holds(rule, table)
    return rules


def share(name: str) -> Column:
    top, bottom = SHARES[name]
    return F.col(top).cast("double") if bottom is None else F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))


def failed_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a document, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for name, way, limit in rule:
            test &= share(name) >= limit if way == ">=" else share(name) <= limit
        out = F.when(test, number).otherwise(out)
    return out


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with their counts, ``base_failed``, ``rule`` and ``kept``.

    ``labels`` holds (doc_id, bad); rows with a null in either are ignored, and
    a document with labels that disagree is bad.  A third of the labelled
    documents only prunes the rules, with a word list that has not seen it; the
    list that documents are judged by comes from all of them.
    Without labels no rule is learned and only the base test rejects.  A null
    text has no words, so the base test rejects it.  Columns named like the
    results are replaced.
    """
    docs = docs.drop("base_failed", "rule", "kept")
    chosen = (labels.where("doc_id IS NOT NULL AND bad IS NOT NULL").groupBy("doc_id").agg(F.max("bad").alias("bad"))
              .withColumn("prune", F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 2)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # At most ``sample_rows`` rows of two numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    listed = word_list(labelled.where("NOT prune"))
    counted = with_counts(labelled, listed).where(~base_failed()).select("doc_id", "bad", "prune", *(share(s).alias(s) for s in SHARES))
    sample = counted.toPandas().sort_values("doc_id")
    rules = learn_rules({s: sample[s].to_numpy(float) for s in SHARES}, sample["bad"].to_numpy(bool), sample["prune"].to_numpy(bool)) if len(sample) else []
    # With the rules settled, the list takes in what all labelled documents tell.
    listed = word_list(labelled)
    judged = with_counts(docs, listed).withColumns({"base_failed": base_failed(), "rule": failed_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low quality and toxic documents are bad training text alike."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs, _labels(spark, data_dir)).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return apply_quality_rules(docs, _labels(spark, data_dir)).where("kept").select(*docs.columns)
