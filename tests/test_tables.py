"""The feed and file jobs over the shared test tables, checked against plain Python.

Runs on the small ``odd`` tables (nulls, repeated rows and keys) and on the
smallest scale factor, both under ``$TEST_DATA_DIR``.
"""

import os
from datetime import timedelta, timezone

import pyarrow.parquet as pq
import pytest

import brute_force as B
from hushflow.plans import feed_jobs as J
from hushflow.plans import file_jobs as FJ

UTC = timezone.utc
GAP = timedelta(seconds=30)


def utc(x):
    return None if x is None else x.replace(tzinfo=UTC) if x.tzinfo is None else x.astimezone(UTC)


def canon(text):
    return B.canonical_json_text(text)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(folder, "event_feed.parquet")).to_pylist()
    for r in rows:
        r["received_at"] = r["received_at"].astimezone(UTC)
    return folder, rows, B.clean_events(rows)


def test_validation_keys_and_timestamps(spark, data):
    folder, rows, _ = data
    got = {r.feed_offset: r.error_code for r in J.validate_feed(spark, folder).collect()}
    assert len(got) == len(rows)
    assert all(got[r["feed_offset"]] == B.validate(r["raw"])[0] for r in rows)
    keys = {r.feed_offset: r.id for r in J.normalize_keys(spark, folder).collect()}
    stamps = {r.feed_offset: utc(r.ts) for r in J.normalize_timestamps(spark, folder).collect()}
    for r in rows:
        ok, obj = B.parse_json(r["raw"])
        is_obj = ok and isinstance(obj, dict)
        if is_obj and "id" in obj:
            assert keys[r["feed_offset"]] == B.normalise_key(obj["id"])
        else:
            assert r["feed_offset"] not in keys
        if is_obj and "timestamp" in obj:
            assert stamps[r["feed_offset"]] == B.parse_timestamp(obj["timestamp"])
        else:
            assert r["feed_offset"] not in stamps


def test_conflation_jobs(spark, data):
    folder, _, ev = data
    by_key = {k: (v[0]["ts"], v[-1]["ts"], len(v), B.canonical_json(v[-1]["payload"]))
              for k, v in B._by_key(ev, lambda e: (e["ts"], e["offset"])).items()}
    got = {r.id: (utc(r.first_event_timestamp), utc(r.last_event_timestamp), r.total_events,
                  canon(r.final_payload)) for r in J.conflate_by_key(spark, folder).collect()}
    assert got == by_key
    bursts = {}
    for k, runs in B.bursts(ev, "ts", lambda e: (e["ts"], e["offset"]), GAP).items():
        for run in runs:
            bursts[(k, run[0]["ts"])] = (len(run), B.canonical_json(run[-1]["payload"]))
    got = {(r.id, utc(r.first_event_timestamp)): (r.total_events, canon(r.final_payload))
           for r in J.conflate_bursts(spark, folder).collect()}
    assert got == bursts
    replay = {(r["id"], r["first_received_at"]): (r["total_events"], r["skewed_events"],
                                                  r["out_of_order_events"])
              for r in B.replay(ev)}
    got = {(r.id, utc(r.first_received_at)): (r.total_events, r.skewed_events,
                                              r.out_of_order_events)
           for r in J.replay_live_engine(spark, folder).collect()}
    assert got == replay


def test_ranks_lateness_and_gap_counts(spark, data):
    folder, _, ev = data
    ranks = {}
    for _, evs in B._by_key(ev, lambda e: (e["ts"], e["offset"])).items():
        for i, e in enumerate(evs):
            ranks[e["offset"]] = i + 1
    assert {r.feed_offset: r.event_rank for r in J.order_events(spark, folder).collect()} == ranks
    late = B.late(ev)
    assert {r.feed_offset for r in J.late_rows_dropped(spark, folder).collect()} == set(late)
    counts = {r.gap_seconds: r.bursts for r in J.burst_count_by_gap(spark, folder).collect()}
    for g, n in counts.items():
        runs = B.bursts(ev, "ts", lambda e: (e["ts"], e["offset"]), timedelta(seconds=g))
        assert n == sum(len(v) for v in runs.values())


def test_file_jobs(spark, data):
    folder, _, _ = data
    files = pq.read_table(os.path.join(folder, "event_files.parquet")).to_pylist()
    expected = {}
    for f in files:
        for i, (element, repeats) in enumerate(B.file_elements(f["body"]) or []):
            expected[(f["file_id"], i)] = B.validate_element(element, repeats)[0]
    got = {(r.file_id, r.position): r.error_code
           for r in FJ.validate_file_elements(spark, folder).collect()}
    assert got == expected
    summary = FJ.ingest_summary_by_file(spark, folder).collect()
    assert len(summary) == len(files)
    assert sum(r.accepted + r.rejected for r in summary) == len(expected)
