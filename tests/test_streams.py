"""Streaming jobs over a feed split into several landed Parquet files.

Splitting the input makes the streams run several micro-batches, so state
carried between batches is exercised; a restart reuses the checkpoint.
"""

import pandas as pd
import json
import os
import random
import tempfile
from datetime import timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

import brute_force as B
from conftest import BASE, at
from hushflow.streaming import event_time, landed
from hushflow.streaming.common import run_to_end


UTC = timezone.utc


def made_up_feed(n=500, seed=11):
    """Feed messages in arrival order, with a hot key, repeats, disorder and junk."""
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + [f"k{i}" for i in range(10)]
    rows, clock = [], BASE
    for i in range(n):
        clock += timedelta(seconds=rnd.choice([0.2, 1, 5, 40, 200]))
        key = rnd.choice(keys)
        lag = rnd.choice([0, 0, 0, 3, 700, 9 * 86400]) * rnd.random()
        ts = (clock - timedelta(seconds=lag)).isoformat()
        raw = json.dumps({"id": key, "timestamp": ts, "payload": {"i": i}})
        if i % 37 == 0:
            raw = raw[:20]
        rows.append({"feed_offset": 100 + i, "shard": i % 4, "received_at": clock, "raw": raw})
    return rows


def write_split(rows, folder, parts, first=0):
    """Land the rows as so many part files, in order."""
    schema = pa.schema([("feed_offset", pa.int64()), ("shard", pa.int32()),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("raw", pa.string())])
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        table = pa.Table.from_pylist(chunk, schema=schema)
        os.makedirs(os.path.join(folder, "event_feed.parquet"), exist_ok=True)
        path = os.path.join(folder, "event_feed.parquet", f"part-{first + p:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + first + p, 1_700_000_000 + first + p))


def clean(rows):
    return B.clean_events([dict(r, received_at=r["received_at"]) for r in rows])


def utc(x):
    return x.replace(tzinfo=UTC) if x is not None else None


def test_event_time_stream_drops_late_and_matches_batch(spark):
    rows = made_up_feed(seed=12)
    src = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="event-time-")
    write_split(rows, src, 4)
    run_to_end(event_time.start_event_time_stream(spark, src, root, max_files_per_trigger=1))
    event_time.flush(spark, root, 30.0)
    events = clean(rows)
    late = B.late(events)
    on_time = [e for e in events if e["offset"] not in late]
    expected = {}
    for key, runs in B.bursts(on_time, "ts", lambda e: (e["ts"], e["offset"]),
                              timedelta(seconds=30)).items():
        for run in runs:
            expected[(key, run[0]["ts"])] = (len(run), run[-1]["payload"])
    got = {(r.id, utc(r.first_event_timestamp)): (r.total_events, json.loads(r.final_payload))
           for r in event_time.emitted_records(spark, root).collect()}
    assert got == expected
    counters = event_time.stream_counters(spark, root).first()
    assert counters.events_processed == len(events)
    assert counters.events_dropped == len(late)
    assert counters.records_emitted == len(expected)
    dropped = {r.feed_offset for r in event_time.dropped_events(spark, root).collect()}
    assert dropped == set(late)


def test_landed_files_stream_equals_file_run(spark):
    src = tempfile.mkdtemp(prefix="files-")
    root = tempfile.mkdtemp(prefix="landed-")
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()),
                        ("landed_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])
    rows = made_up_feed(n=300, seed=15)
    files = []
    for i in range(6):
        chunk = [r["raw"] for r in rows[i * 50:(i + 1) * 50]]
        body = "[" + ", ".join(x for x in chunk if x.startswith("{") and x.endswith("}")) + "]"
        files.append({"file_id": 500 + i, "path": f"landing/events/f{i}.json",
                      "landed_at": BASE + timedelta(hours=i), "body": body})
    for i in range(3):
        part = pa.Table.from_pylist(files[i * 2:(i + 1) * 2], schema=schema)
        os.makedirs(os.path.join(src, "event_files.parquet"), exist_ok=True)
        path = os.path.join(src, "event_files.parquet", f"part-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    run_to_end(landed.start_landed_files_stream(spark, src, root, max_files_per_trigger=1))
    got = {r.id: (r.total_events, utc(r.first_event_timestamp), utc(r.last_event_timestamp),
                  json.loads(r.final_payload))
           for r in landed.current_records(spark, root).collect()}
    events = []
    for f in files:
        for i, (element, repeats) in enumerate(B.file_elements(f["body"])):
            code, key, ts, payload = B.validate_element(element, repeats)
            if code is None:
                events.append(dict(id=key, ts=ts, payload=payload, seq=(f["file_id"], i)))
    expected = {k: (len(v), v[0]["ts"], v[-1]["ts"], v[-1]["payload"])
                for k, v in B._by_key(events, lambda e: (e["ts"], e["seq"])).items()}
    assert got == expected


class _HeldState:
    """The part of Spark's group state that the debouncer uses, with a clock set by the test."""

    hasTimedOut = False

    def __init__(self):
        self.value, self.now = None, 0

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def getCurrentProcessingTimeMs(self):
        return self.now

    def setTimeoutDuration(self, _):
        pass
