"""Conflation semantics on small built inputs, and against plain Python on random ones."""

import json
import random
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

import brute_force as B
from conftest import BASE, at, feed_frame
from hushflow.operators import conflate as C
from hushflow.sources.feed import feed_events

UTC = timezone.utc
EVENT_SCHEMA = "id STRING, ts TIMESTAMP, seq BIGINT, payload STRING, received_at TIMESTAMP"

# Made-up machine events: times in seconds after the base instant.
SAMPLE = [("kiln-4", 3), ("press-2", 8), ("press-2", 19), ("kiln-4", 21), ("dock-1", 40), ("kiln-4", 52)]


def sample(spark):
    rows = [(k, at(t), i, "{}", at(t)) for i, (k, t) in enumerate(SAMPLE)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_by_key_sample(spark):
    got = {r.id: (r.first_event_timestamp, r.last_event_timestamp, r.total_events)
           for r in C.conflate_by_key(sample(spark), BASE + timedelta(days=1)).collect()}
    def naive(s): return at(s).replace(tzinfo=None)
    assert got == {"kiln-4": (naive(3), naive(52), 3), "press-2": (naive(8), naive(19), 2),
                   "dock-1": (naive(40), naive(40), 1)}


@pytest.mark.parametrize("gap,records", [(31, 3), (30, 4), (11, 5), (10, 6)])
def test_gap_boundary(spark, gap, records):
    assert C.conflate_bursts(sample(spark), gap).count() == records


def test_cap_splits_bursts(spark):
    out = C.conflate_capped(sample(spark), 31, max_events=2)
    assert out.count() == 4
    sizes = sorted(r.total_events for r in out.where("id = 'kiln-4'").collect())
    assert sizes == [1, 2]


def test_open_bursts_at_moment(spark):
    out = C.open_bursts(sample(spark), at(28), gap_seconds=10)
    assert sorted(r.id for r in out.collect()) == ["kiln-4", "press-2"]


def test_tie_takes_higher_seq_and_duplicates_count(spark):
    rows = [("k", at(5), 1, '{"n": 1}', at(5)), ("k", at(5), 2, '{"n": 2}', at(5)),
            ("k", at(5), 3, '{"n": 2}', at(5))]
    rec = C.conflate_by_key(spark.createDataFrame(rows, EVENT_SCHEMA), at(100)).first()
    assert rec.total_events == 3 and json.loads(rec.final_payload) == {"n": 2}


def test_skew_boundary_and_previous_not_maximum(spark):
    rows = [("k", at(0), 1, "{}", at(0)), ("k", at(300), 2, "{}", at(1)),
            ("k", at(600.000001), 3, "{}", at(2)),
            ("j", at(10), 4, "{}", at(0)), ("j", at(5), 5, "{}", at(1)), ("j", at(7), 6, "{}", at(2))]
    flags = {r.seq: (r.clock_skew, r.out_of_order) for r in
             C.sequence_arrivals(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert flags == {1: (False, False), 2: (False, False), 3: (True, False),
                     4: (False, False), 5: (False, True), 6: (False, False)}


def test_event_time_versus_arrival_meaning(spark):
    rows = [("k", at(5), 1, "{}", at(0)), ("k", at(405), 2, "{}", at(0.01))]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert C.conflate_bursts(df, 0.1).count() == 2
    replay = C.replay_engine(df, 0.1).collect()
    assert len(replay) == 1 and replay[0].skewed_events == 1


def random_feed(seed, n=600):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + [f"k{i}" for i in range(12)]
    rows = []
    for i in range(n):
        key = rnd.choice(keys)
        received = BASE + timedelta(seconds=rnd.uniform(0, 3600))
        ts = received - timedelta(seconds=rnd.choice([0, 0, 1, 20, 400, 9000]) * rnd.random())
        rows.append(dict(offset=1000 + i, received_at=received, id=key, ts=ts,
                         payload={"i": i % 7}))
    for i in range(20):
        dup = dict(rows[rnd.randrange(len(rows))])
        dup["offset"] = 5000 + i
        rows.append(dup)
    return rows


def as_frame(spark, rows):
    return spark.createDataFrame(
        [(r["id"], r["ts"], r["offset"], json.dumps(r["payload"]), r["received_at"]) for r in rows],
        EVENT_SCHEMA,
    )


def utc(x):
    return x.replace(tzinfo=UTC) if x is not None else None


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_match_plain_python(spark, seed):
    rows = random_feed(seed)
    df = as_frame(spark, rows)
    gap = timedelta(seconds=30)
    expected = {}
    for key, runs in B.bursts(rows, "ts", lambda e: (e["ts"], e["offset"]), gap).items():
        for run in runs:
            expected[(key, run[0]["ts"])] = (run[-1]["ts"], len(run), run[-1]["payload"])
    got = {(r.id, utc(r.first_event_timestamp)):
           (utc(r.last_event_timestamp), r.total_events, json.loads(r.final_payload))
           for r in C.conflate_bursts(df, 30).collect()}
    assert got == expected


@pytest.mark.parametrize("cap", [3, 10_000])
def test_replay_matches_plain_python(spark, cap):
    rows = random_feed(3)
    df = as_frame(spark, rows)
    expected = {(r["id"], r["first_received_at"]): (
        r["first_event_timestamp"], r["last_event_timestamp"], r["total_events"],
        r["final_payload"], r["conflation_timestamp"], r["skewed_events"], r["out_of_order_events"])
        for r in B.replay([dict(r) for r in rows], cap=cap)}
    got = {(r.id, utc(r.first_received_at)): (
        utc(r.first_event_timestamp), utc(r.last_event_timestamp), r.total_events,
        json.loads(r.final_payload), utc(r.conflation_timestamp), r.skewed_events,
        r.out_of_order_events) for r in C.replay_engine(df, 30, cap).collect()}
    assert got == expected


def test_capped_event_time_matches_plain_python(spark):
    rows = random_feed(4)
    df = as_frame(spark, rows)
    gap = timedelta(seconds=30)
    expected = {}
    for key, runs in B.bursts(rows, "ts", lambda e: (e["ts"], e["offset"]), gap).items():
        for run in runs:
            parts = B.chunks_of(run, 4)
            for i, part in enumerate(parts):
                close = parts[i + 1][0]["ts"] if len(part) == 4 and i + 1 < len(parts) \
                    else part[-1]["ts"] + gap
                expected[(key, part[0]["offset"])] = (len(part), part[-1]["payload"], close)
    got = {(r.id, r.first_seq): (r.total_events, json.loads(r.final_payload),
                                 utc(r.conflation_timestamp))
           for r in C.conflate_capped(df, 30, 4, first_seq="seq").collect()}
    assert got == expected


def test_ranks_match_plain_python(spark):
    rows = random_feed(5)
    expected = {}
    for key, evs in B._by_key(rows, lambda e: (e["ts"], e["offset"])).items():
        for i, e in enumerate(evs):
            expected[e["offset"]] = i + 1
    got = {r.seq: r.event_rank for r in C.order_events(as_frame(spark, rows)).collect()}
    assert got == expected


def test_results_ignore_partitioning(spark):
    df = as_frame(spark, random_feed(6))
    a = sorted(C.replay_engine(df.repartition(1)).collect())
    b = sorted(C.replay_engine(df.repartition(13, "received_at")).collect())
    assert a == b


def test_counts_are_conserved(spark):
    df = as_frame(spark, random_feed(7))
    total = df.count()
    for out in (C.conflate_bursts(df), C.conflate_arrivals(df), C.replay_engine(df, 30, 5),
                C.conflate_capped(df, 30, 5)):
        assert out.agg(F.sum("total_events")).first()[0] == total


def test_summary_splits_emitted_and_open(spark):
    df = as_frame(spark, random_feed(8))
    as_of = BASE + timedelta(minutes=30)
    summary = C.conflation_summary(df, as_of).first()
    received = df.where(F.col("received_at") <= F.lit(as_of)).count()
    assert summary.events_processed == received
    flushed = C.flush_bursts(df, as_of).agg(F.sum("total_events")).first()[0] or 0
    assert flushed <= received and summary.active_ids == C.open_bursts(df, as_of).count()


def test_feed_to_events_end_to_end(spark):
    raws = [(1, at(0), '{"id": "a", "timestamp": "2025-01-01T14:23:05Z", "payload": {"x": 1}}'),
            (2, at(1), '{"id": " a", "timestamp": 1735741390, "payload": {"x": 2}}'),
            (3, at(2), '{"id": "a", "timestamp": "bad", "payload": {}}')]
    events = feed_events(feed_frame(spark, raws))
    rec = C.conflate_by_key(events, at(100), seq="feed_offset").first()
    assert rec.total_events == 2 and json.loads(rec.final_payload) == {"x": 2}


def test_hot_key_is_spread_over_many_tasks(spark):
    # One key holds most of the events: it must not land in a single task.
    rows = [("hot", BASE + timedelta(seconds=7 * i), i, "{}", BASE + timedelta(seconds=7 * i))
            for i in range(3000)]
    rows += [(f"k{i}", BASE + timedelta(seconds=i), 10_000 + i, "{}", BASE) for i in range(50)]
    # Keep small shuffle partitions apart so the partitioning itself is checked.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        seqd = C.sequence_arrivals(spark.createDataFrame(rows, EVENT_SCHEMA), max_events=None)
        hot = seqd.where("id = 'hot'").select("pos", F.spark_partition_id().alias("p"))
        assert hot.select("p").distinct().count() > 1
        assert hot.agg(F.max("pos")).first()[0] == 2999
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
