"""Values of the reporting, audit and backfill jobs, checked against plain Python on the shared tables."""

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

import brute_force as B
from hushflow.plans import feed_jobs as J
from hushflow.plans import file_jobs as FJ
from test_tables import GAP, data, utc

__all__ = ["data"]
HOUR = timedelta(hours=1)


def file_rows(folder):
    """Every element of the readable files as (file_id, position, error_code, event), and the unreadable files."""
    found, unreadable = [], 0
    for f in pq.read_table(os.path.join(folder, "event_files.parquet")).to_pylist():
        elements = B.file_elements(f["body"])
        unreadable += elements is None
        for i, (element, repeats) in enumerate(elements or []):
            code, key, ts, payload = B.validate_element(element, repeats)
            found.append((code, dict(offset=(f["file_id"], i), id=key, ts=ts, payload=payload)))
    return found, unreadable


def as_value(text):
    """A JSON text by its value, for which 1 and 1.0 are one number."""
    return B.canonical_json(json.loads(text, parse_int=float))


def burst_rows(events):
    return Counter((k, run[0]["ts"], run[-1]["ts"], len(run), as_value(json.dumps(run[-1]["payload"])))
                   for k, runs in B.bursts(events, "ts", lambda e: (e["ts"], e["offset"]), GAP).items() for run in runs)


def spark_bursts(df):
    return Counter((r.id, utc(r.first_event_timestamp), utc(r.last_event_timestamp), r.total_events, as_value(r.final_payload))
                   for r in df.collect())


def test_intake_reports(spark, data):
    folder, rows, ev = data
    codes = {r["feed_offset"]: B.validate(r["raw"])[0] for r in rows}
    bad = {r["feed_offset"]: (r["raw"], codes[r["feed_offset"]]) for r in rows if codes[r["feed_offset"]]}
    assert {r.feed_offset: (r.event_data, r.error_code) for r in J.quarantine_feed(spark, folder).collect()} == bad
    ids = {e["id"] for e in ev}
    assert tuple(J.ingest_summary(spark, folder).first()) == (len(rows), len(ev), len(rows) - len(ev), len(ids))
    days = Counter(r["received_at"].date() for r in rows)
    day_ids = defaultdict(set)
    for e in ev:
        day_ids[e["received_at"].date()].add(e["id"])
    got = {r.day: r for r in J.daily_ingest_metrics_approx(spark, folder).collect()}
    assert {d: r.messages for d, r in got.items()} == days
    assert all(abs(r.distinct_ids_estimate - len(day_ids[d])) <= 0.05 * len(day_ids[d]) for d, r in got.items())
    elements, unreadable = file_rows(folder)
    expected = Counter(("feed", c) for c in codes.values() if c) + Counter(("files", c) for c, _ in elements if c)
    expected += Counter({("files", "unreadable_file"): unreadable})
    assert {(r.source, r.error_code): r.rejected for r in FJ.rejection_breakdown(spark, folder).collect()} == expected


def test_reports_per_key(spark, data):
    folder, rows, ev = data
    spellings, count = defaultdict(set), Counter(e["id"] for e in ev)
    for r in rows:
        code, key, _, _ = B.validate(r["raw"])
        if code is None:
            spellings[key].add(json.dumps(json.loads(r["raw"])["id"]))
    assert {r.id: (r.events, r.spellings) for r in J.key_variants(spark, folder).collect()} == {
        k: (count[k], len(v)) for k, v in spellings.items()}
    runs = B.bursts(ev, "ts", lambda e: (e["ts"], e["offset"]), GAP)
    assert {r.id: (r.events, r.bursts, r.largest_burst, r.longest_burst_us) for r in J.bursts_per_key(spark, folder).collect()} == {
        k: (count[k], len(v), max(map(len, v)), max((x[-1]["ts"] - x[0]["ts"]) // timedelta(microseconds=1) for x in v))
        for k, v in runs.items()}
    flags = {k: [0, 0, 0] for k in count}
    for k, arrivals in B.bursts(ev, "received_at", lambda e: (e["received_at"], e["offset"]), GAP).items():
        for run in arrivals:
            for a, b in zip(run, run[1:]):
                skew, back = abs(b["ts"] - a["ts"]) > timedelta(seconds=300), b["ts"] < a["ts"]
                flags[k] = [x + y for x, y in zip(flags[k], (skew, back, skew and back))]
    assert {r.id: [r.skewed_events, r.out_of_order_events, r.both_events] for r in J.anomalies_per_key(spark, folder).collect()} == flags


def test_deliveries_and_service_load(spark, data):
    folder, rows, ev = data
    clean, copies = {e["offset"] for e in ev}, defaultdict(list)
    for r in rows:
        if r["feed_offset"] in clean:
            copies[r["raw"]].append((r["received_at"], r["feed_offset"]))
    got = {r.feed_offset: (utc(r.received_at), r.deliveries, utc(r.last_received_at)) for r in J.distinct_feed_events(spark, folder).collect()}
    assert got == {min(v)[1]: (min(v)[0], len(v), max(v)[0]) for v in copies.values()}

    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0)

    records = [(r["first_received_at"], r["conflation_timestamp"]) for r in B.replay(ev)]
    changes = Counter(a for a, _ in records)
    changes.subtract(Counter(b for _, b in records))
    level, peak, last = 0, Counter(), None
    for t in sorted(changes):
        while last is not None and last < hour(t):
            last += HOUR
            if last < t:
                peak[last] = max(peak[last], level)
        level, last = level + changes[t], hour(t)
        peak[last] = max(peak[last], level)
    came, went = Counter(hour(e["received_at"]) for e in ev), Counter(hour(b) for _, b in records)
    hold = {h: max((b - a) // timedelta(microseconds=1) for a, b in records if hour(b) == h) for h in went}
    got = {utc(r.hour): (r.events_processed, r.records_emitted, r.peak_open_ids, r.longest_hold_us)
           for r in J.service_load_by_hour(spark, folder).collect()}
    assert got == {h: (came[h], went[h], peak[h], hold.get(h)) for h in came | went}


def test_bursts_of_files_and_history(spark, data):
    folder, _, ev = data
    events = [e for code, e in file_rows(folder)[0] if code is None]
    assert spark_bursts(FJ.file_bursts(spark, folder)) == burst_rows(events)
    both = [e | {"offset": (0, e["offset"], 0)} for e in ev] + [e | {"offset": (1, *e["offset"])} for e in events]
    history = FJ.history_backfill_bursts(spark, folder)
    assert spark_bursts(history) == burst_rows(both)
    assert history.where("burst_date <> to_date(first_event_timestamp)").isEmpty()
