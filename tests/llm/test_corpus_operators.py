"""Corpus operators against plain-Python statements of their rules, on small made-up rows."""

from __future__ import annotations

import base64
import gc
import hashlib
import pickle
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hushflow.llm import (components, decontaminate, language_id, mix_sources, near_dedup, passage_dedup, quality_rules,
                          repeats, suffix_dedup, text_bytes, token_counts, url_filter, warc)
from hushflow.streaming.common import new_run_folder

DOCS = "doc_id long, text string, source string, kept string, rule string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    """Copies, near copies, shared passages, periodic, null, empty and one-word texts."""
    draw = random.Random(5)
    words = [draw.choice(["kö", "ba", "ri", "to", "né"]) + draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(400)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    base, shared = say(90), say(60)
    near = base.split()
    near[40] = "altered"
    texts = [base, base, " ".join(near), say(30) + "\n" + shared + " " + say(20), shared, say(15) + " " + shared[7:], "aB " * 120, "x" * 350,
             None, "", "  \n", "word", "word", base + " " + shared, say(200), shared + " " + shared]
    return [(i * 3, t, f"s{i % 3}" if i % 5 else None, "mine", "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3).cache()


def covered(tokens, length, repeated):
    hit = [False] * len(tokens)
    for at in range(len(tokens) - length + 1):
        if repeated(tuple(tokens[at:at + length]), at):
            hit[at:at + length] = [True] * length
    return hit


@pytest.mark.parametrize("crowd", [20_000, 0])
def test_repeated_strings(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats.edge_spans, "__defaults__", (crowd,))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    seen: set = set()
    for doc, text, *_ in corpus():
        body = (text or "").encode()

        def earlier(run, _):
            return run in seen or seen.add(run)

        hit = covered(body, 100, earlier)
        assert got[doc] == (len(body), sum(hit), bytes(b for b, h in zip(body, hit) if not h)), doc


def test_repeated_passages(docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passage_dedup.remove_passages(docs, width=1 << 12).collect()}
    first: dict = {}
    for doc, text, *_ in corpus():
        words = SPACE.findall(text or "")
        hit = covered(words, 50, lambda run, _, doc=doc: first.setdefault(run, doc) < doc)
        assert got[doc] == (len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h)), doc


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    sets = {}
    for doc, text, *_ in corpus():
        words = SPACE.findall((text or "").lower())
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b] = root[a] = min(root[a], root[b])
    assert got == {doc: (len(s), root[doc], root[doc] == doc) for doc, s in sets.items()}


def test_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 900, size).astype(np.uint64)) for size in (0, 1, 40, 300, 300, 800)]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    sketch = near_dedup.odd_sketch(np.concatenate(sets), owner, len(sets))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets):
            bits = int(np.bitwise_count(sketch[a] ^ sketch[b]).sum())
            assert bits <= len(np.setxor1d(left, right))
            assert bits or a == b


def test_a_group_of_copies_with_many_edits_loses_no_link(spark):
    """Copies of one text with 0 to 9 words changed: those with few changes link, the others stand alone."""
    draw = random.Random(8)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(120):
        text = base.copy()
        for at in draw.sample(range(80), i % 10):
            text[at] = f"n{draw.randrange(200)}"
        texts.append(text)
    sets = [set(zip(t, t[1:])) for t in texts]
    root = list(range(len(sets)))
    while True:
        then = [min(root[b] for b in range(len(sets)) if 100 * len(s & sets[b]) >= 80 * len(s | sets[b])) for s in sets]
        if then == root:
            break
        root = then
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(root)


def test_scattered_edits_do_not_make_a_corpus_document_a_near_duplicate(spark):
    """Ten of 300 words differ: 88% of the two-word shingles are common, and 71% of those of five words."""
    base = [f"w{i}" for i in range(300)]
    edited = [f"n{i}" if i % 30 == 15 else w for i, w in enumerate(base)]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join([*base, "end"])), (4, "a b c"), (5, "A b  c"), (6, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in near_dedup.keep_one_of_each_group(spark, docs, "").collect()) == [1, 2, 4, 6]
    assert {r.doc_id for r in near_dedup.near_duplicates(docs).where("kept").collect()} == {1, 4, 6}


def test_components_of_equal_size_settle_alike_in_any_order(spark):
    """Two components of a bucket hold as many documents: the main one doesn't depend on the order of rows."""
    sketch = [0] * near_dedup.SKETCH_WORDS
    rows = [(9, node, 10, root) for node, root in ((1, 1), (2, 2), (3, 3), (4, 3), (5, 1))]
    sketches = spark.createDataFrame([(node, 10, sketch, [9]) for _, node, _, _ in rows], "node long, size long, sketch array<long>, bands array<long>")
    found = [sorted(map(tuple, near_dedup._cross_pairs(spark.createDataFrame(some, "bucket long, node long, size long, root long"), sketches, 80).collect()))
             for some in (rows, rows[::-1], rows[2:] + rows[:2])]
    assert found[0] == found[1] == found[2]
    assert {frozenset(p) for p in found[0]} == {frozenset(p) for p in ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (2, 5), (3, 5), (4, 5))}


def test_corpus_stages_judge_each_row_by_its_own_text(spark):
    """Rows that share a doc_id or have none, and texts that hold a replacement character of their own."""
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, item = say("é", 60), say("item", 20)
    rows = [(1, say("a", 40)), (2, say("a", 40)), (2, say("b", 40)), (None, say("a", 40)), (None, item), (3, item), (3, say("c", 40)),
            (4, passage), (5, "own \ufffd mark " + passage[1:] + " end"), (6, "x ĩ" + passage[1:] + " y")]  # ĩ and é end in the same byte
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0).cast("long"))
    kept = Counter((r.doc_id, r.text) for r in near_dedup.keep_one_of_each_group(spark, docs, "").collect())
    assert Counter(rows) - kept == Counter([(2, say("a", 40)), *rows[8:]])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    folder = new_run_folder(spark, "items")
    items.write.parquet(f"{folder}/benchmark.parquet")
    clean = Counter((r.doc_id, r.text) for r in decontaminate.drop_contaminated(spark, docs, folder).collect())
    assert Counter(rows) - clean == Counter([(None, item), (3, item)])
    cut = {r.doc_id: r.text for r in suffix_dedup.cut_repeated_strings(spark, docs.where("doc_id > 3"), "").collect()}
    assert cut == {4: passage, 5: "own \ufffd mark  end", 6: "x y"}


def test_components_over_several_tasks(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.components(edges, share=9).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_benchmark_hits(spark, docs, block):
    texts = [t for _, t, *_ in corpus()]
    items = [(1, texts[4]), (2, texts[0][30:200]), (3, "word"), (4, None), (5, "..."), (10, texts[4][:90])]
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontaminate.benchmark_hits(
        docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block).collect()}
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item, text in items:
        words = plain.findall((text or "").lower())
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    for doc, text, *_ in corpus():
        words, found = plain.findall((text or "").lower()), set()
        hit = [False] * len(words)
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at:at + size])):
                    found |= names
                    hit[at:at + size] = [True] * size
        assert got[doc] == (len(words), sum(hit), sorted(found)), doc


def test_benchmark_windows_are_loaded_a_block_at_a_time(spark, docs, monkeypatch):
    """No block holds all items, and none is held once the next one is loaded."""
    loaded, alive = [], []
    load = decontaminate.load_windows

    def watched(*args):
        gc.collect()
        alive.append(sum(ref() is not None for ref in loaded))
        windows = load(*args)
        loaded.append(weakref.ref(windows))
        return windows

    monkeypatch.setattr(decontaminate, "load_windows", watched)
    items = spark.createDataFrame([(i, f"a{i} b c d") for i in range(40)], "item_id long, text string")
    decontaminate.benchmark_hits(docs, items, block_bytes=100)
    assert len(loaded) > 3 and max(alive) <= 1


def test_text_counts(docs):
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, docs.select("doc_id", F.lit(None).cast("boolean").alias("bad"))).collect()}
    for doc, text, *_ in corpus():
        words = SPACE.findall(text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        hit = covered(words, 5, lambda run, _, windows=windows: windows[run] > 1)
        got = rows[doc]
        lines = [line for line in (text or "").split("\n") if SPACE.search(line)]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), sum(hit)), doc
        assert (got.n_symbols, got.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines))), doc
        assert got.base_failed == (len(words) < 10 or 100 * sum(hit) > 20 * len(words)), doc
        assert got.kept == (not got.base_failed), doc


def test_symbols_and_repeated_lines_are_counted(spark):
    # Made-up lines: blank ones don't count, and a line with a trailing space is another line.
    text = "a #1\n\na #1\n \na #1 \n<b> & 50% |\na #1\r\n$*"
    counted = quality_rules.with_counts(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), np.zeros(0, np.uint64))
    assert {r.doc_id: (r.n_symbols, r.n_dup_lines) for r in counted.collect()} == {1: (11, 1), 2: (0, 0)}


def test_documents_that_prune_rules_teach_no_words(spark, monkeypatch):
    """While rules are learned the word list sees two thirds of the labelled documents; one with labels that disagree is bad."""
    seen = []
    monkeypatch.setattr(quality_rules, "word_list", lambda labelled: seen.append(labelled.select("doc_id", "bad").collect()) or np.zeros(0, np.uint64))
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = docs.select("doc_id", F.lit(False).alias("bad")).union(docs.select("doc_id", F.lit(True).alias("bad")))
    quality_rules.apply_quality_rules(docs, labels)
    assert 150 < len(seen[0]) < 250 and all(r.bad for r in seen[0])
    assert len(seen[-1]) == 300


def test_rules_find_a_planted_conjunction():
    draw = np.random.default_rng(3)
    table = {"a": draw.random(3000), "b": draw.random(3000)}
    bad = (table["a"] > 0.7) & (table["b"] < 0.4)
    rules = quality_rules.learn_rules(table, bad, np.arange(3000) % 3 == 2)
    found = np.any([quality_rules._holds(rule, table) for rule in rules], axis=0)
    assert (found == bad).mean() > 0.97


def shared_by_weight(sizes):
    """Target words of each source: what one can't take goes to the others by weight."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = {}, dict(weight)
    while left:
        rest, whole = sum(sizes.values()) - sum(target.values()), sum(left.values())
        full = [s for s in left if rest * weight[s] / whole > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] if full else rest * weight[s] / whole for s in full or left}
        left = {s: w for s, w in left.items() if s not in target}
    return target


@pytest.mark.parametrize("sent", [100_000, 0])
def test_mix_reaches_targets(spark, monkeypatch, sent):
    monkeypatch.setattr(mix_sources, "MOST_SENT", sent)
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 4}" if i % 9 else None) for i in range(3000)] + [(9000, None, "s0"), (9001, "few words", "é"), (9002, "", "z")]
    mixed = mix_sources.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    out = mixed.collect()
    assert len(out) == len(rows) and all(r.taken <= 3 * r.size for r in out)
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in out:
        taken[r.source] += r.taken
    target = shared_by_weight(sizes)
    assert target["é"] == 6 and target["z"] == 0
    for r in out:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= max(0.01 * target[s], 2) for s in target)
    assert sorted(out) == sorted(mixed.collect())


def test_mix_of_ten_thousand_sources(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 9)) AS text", "concat('s', id % 10000) AS source")
    facts = {r.source: (r.source_size, r.target) for r in mix_sources.mix_sources(rows).collect()}
    sizes = {f"s{i}": 2 + i % 9 + (i + 10_000) % 9 for i in range(10_000)}
    want = shared_by_weight(sizes)
    assert all(facts[s][0] == sizes[s] and abs(facts[s][1] - want[s]) < 1e-6 for s in sizes)


def test_mixed_corpus_takes_each_row_by_its_own_text(spark):
    """Rows without doc_id, and different texts that share one."""
    rows = [(None if i % 3 else 7, f"t{i} " + "w " * (i * 7 % 50), f"s{i % 4}" if i % 9 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {r.key: r.taken // r.size for r in mix_sources.mix_sources(docs).collect()}
    keyed = docs.select("text", F.xxhash64("doc_id", "source", "text").alias("key")).collect()
    got = {r.text: r.copies for r in mix_sources.mixed_corpus(spark, docs, "").collect()}
    assert got == {r.text: sizes[r.key] for r in keyed if sizes[r.key]}
    assert 0 < len(got) < len(rows)


def test_archives_round_trip(spark, monkeypatch):
    pages = [(1, "http://a/%20\n", "é" * 100_000), (2, None, "same"), (3, "u", "same"), (4, "v", None), (5, "w", "")]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    for page, _, html in pages:
        body = (html or "").encode()
        own = sorted((r for r in rows if r.page_id == page), key=lambda r: r.chunk)
        last = own[-1]
        assert (last.bytes_so_far, last.sha1_so_far, last.last) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), True)
        if last.record_type == "response":
            assert b"".join(bytes(r.data) for r in own) == body
    assert {r.page_id: r.refers_to for r in rows if r.last} == {1: None, 2: 3, 3: None, 4: 5, 5: None}


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(2)
    parts = {"aa": ["the", "ing", "wh", "on"], "bb": ["der", "sch", "ung", "ü"]}
    make = lambda lang, n: " ".join(draw.choice(parts[lang]) + draw.choice(parts[lang]) for _ in range(n))
    rows = [(i, make(lang, 1 + i % 9), lang) for i in range(300) for lang in parts]
    trees = language_id.train(spark.createDataFrame(rows[:400] + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame(rows[400:] + [(-1, None, "aa"), (-1, "12 !", "aa"), (-1, "", "aa")], "doc_id long, text string, lang string")
    out = language_id.predict(tests, trees).collect()
    assert sum(r.lang == r.lang_pred for r in out if r.doc_id >= 0) >= 195
    assert [(r.lang_pred, r.score) for r in out if r.doc_id < 0] == [("und", 0.0)] * 3
    assert b"hushflow" not in pickle.dumps(language_id.as_arrays(trees))  # workers may not have the package


def test_code_lengths_are_those_of_the_counts(spark):
    """Escapes by method C with exclusion, over bytes of several scripts."""
    texts = [("abab ab ü\0", "aa"), ("Ab abba", "aa"), ("баба на ab", "bb"), ("", "bb")]
    trees = language_id.train(spark.createDataFrame(texts, "text string, lang string"))
    seen: dict = {}
    for text, lang in texts:
        symbols = [None, None, *text.encode()]
        for at in range(2, len(symbols)):
            for order in range(3):
                seen.setdefault((lang, *symbols[at - order:at]), Counter())[symbols[at]] += 1

    def chance(lang, context, byte):
        if context is None:
            return 1 / 256
        counts, shorter = seen.get((lang, *context), Counter()), context[1:] if context else None
        if byte in counts:
            return counts[byte] / (counts.total() + len(counts))
        if not counts:
            return chance(lang, shorter, byte)
        rest = 1 - sum(chance(lang, shorter, b) for b in counts)
        return len(counts) / (counts.total() + len(counts)) * chance(lang, shorter, byte) / rest

    tests = ["ab ба", "zü\0\0", "", "наA"]
    data = np.frombuffer("".join(tests).encode(), np.uint8)
    got = language_id.code_lengths(trees, data, np.cumsum([0, *(len(t.encode()) for t in tests)]))
    want = []
    for text in tests:
        symbols = [None, None, *text.encode()]
        want += [[-np.log2(chance(lang, tuple(symbols[at - 2:at]), symbols[at])) for lang in trees.languages] for at in range(2, len(symbols))]
    assert np.allclose(got, want, atol=1e-4)


def test_rare_languages_of_one_script_are_told_apart(spark):
    """Two made-up languages in Cyrillic letters, each a hundredth of a corpus in Latin ones."""
    draw = random.Random(4)
    letters = {"la": "abcdefghijklmnopqrstuvwxyz0123456789.,;:!?()[]{}<>+-*/=%&#@$_|~^'\"", "xa": "абвгде", "xb": "жзийкл"}
    make = lambda lang: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(12))
    rows = [(make(lang), lang) for lang, n in (("la", 980), ("xa", 10), ("xb", 10)) for _ in range(n)]
    trees = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = spark.createDataFrame([(make(lang), lang) for lang in ("xa", "xb") for _ in range(20)], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language_id.predict(tests, trees).collect())


def test_url_rules_and_templates(spark):
    urls = ["http://B.Example.NET/en/1?x", "https://example.net/de/1", "x://a.org/fr/9#f", "http://bnet/", "no address", None, "http://a.org?q"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(1000 + i, f"http://h.org/{'ads' if i % 2 else 'news'}/{i}") for i in range(400)]
    labels = [(1000 + i, i % 2 == 0) for i in range(300)]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                                       spark.createDataFrame(labels, "page_id long, good boolean")).collect()}
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(7)] == [
        ("b.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/1", "net/"), ("a.org", "/fr/9", "org/fr/"), ("bnet", "/", None),
        ("", "", None), ("", "", None), ("a.org", "", None)]
    assert (out[0].verdict, out[1].verdict) == ("allow", "block")
    assert (out[1399].template, out[1399].verdict, out[1398].verdict) == ("/ads/*", "block", "allow")


@pytest.mark.parametrize("above", ["2024/05/17/a", "a/b/c/d/e/f"])
def test_url_branches_part_at_any_depth(spark, above):
    rows = [(i, f"http://h.org/{above}/{'ads' if i % 2 else 'news'}/{i}/x") for i in range(400)] + [(400, f"http://h.org/{above}/1/2/3")]
    labels = [(i, i % 2 == 0) for i in range(300)]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                                       spark.createDataFrame(labels, "page_id long, good boolean")).collect()}
    assert (out[399].verdict, out[398].verdict) == ("block", "allow")
    assert out[399].template.endswith("/ads/**") and out[400].template == "/*/*/*/*/**"


def test_section_tokens_add_up(docs):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"\n\n": 257, b" a": 258}
    for r in token_counts.count_tokens(docs, ranks).collect():
        text = (r.text or "").encode()
        assert r.n_tokens == sum(s.n_tokens for s in r.sections)
        assert [text[s.start:s.stop] for s in r.sections] == text.splitlines(keepends=True)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    frames = [suffix_dedup.remove_repeats(none), passage_dedup.remove_passages(none), near_dedup.near_duplicates(none),
              decontaminate.benchmark_hits(none, items), mix_sources.mix_sources(none),
              quality_rules.apply_quality_rules(none, spark.createDataFrame([], "doc_id long, bad boolean")),
              language_id.predict(none, language_id.train(none.withColumn("lang", F.lit("x"))))]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_long_word_hashes_differ():
    data = np.frombuffer(b"a" * 5000 + b" " + b"a" * 4999 + b"b", np.uint8)
    starts, ends, _ = text_bytes.word_spans(text_bytes.space_words(data), np.array([0, len(data)]))
    assert len(set(text_bytes.word_hashes(data, starts, ends).tolist())) == 2
