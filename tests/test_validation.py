"""Validation and key normalisation on small hand-built messages.

The messages are made up for the tests; some are deliberately malformed.
"""

from pyspark.sql import functions as F

import brute_force as B
from conftest import at, feed_frame
from hushflow.operators.validate import label_messages
from hushflow.sources.feed import feed_events, labelled_feed

MESSAGES = [
    '{"payload": {"level": 3}, "id": "pump-a", "timestamp": "2025-03-09T08:00:41Z"}',
    '{"id": "   ", "timestamp": "2025-03-09T08:00:41Z", "payload": {}}',
    '{"payload": {}, "timestamp": "2025-03-09"}',
    '{"id": "u", "timestamp": "next Tuesday", "payload": {}}',
    '{"id": "u", "timestamp": "2025-03-09", "payload": 12.5}',
    '{"id": "u"}',
    '{"id": "u", "timestamp": "2025-01-01T14:23:05Z"}',
    '{"id": "u", "timestamp": "2025-01-01T14:23:05Z", "payload": null}',
    '{"id": "u", "timestamp": "2025-01-01T14:23:05Z", "payload": "{}"}',
    '{"id": 7, "timestamp": 1704116585, "payload": {}}',
    '{"id": "7", "timestamp": 1704116585.5, "payload": {}}',
    '{"id": "\\t7 ", "timestamp": "2025-01-01", "payload": {}}',
    '{"id": 0, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": "0", "timestamp": "2025-01-01", "payload": {}}',
    '{"id": 0.0, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": false, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": true, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": [], "timestamp": "2025-01-01", "payload": {}}',
    '{"id": {}, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": null, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": "\\u00a0x\\u3000", "timestamp": "2025-01-01", "payload": {}}',
    '{"id": "Ab", "timestamp": "2025-01-01", "payload": {}}',
    '{"id": 1.0, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": -42.0, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": 7.50, "timestamp": "2025-01-01", "payload": {}}',
    '{"id": "u", "timestamp": true, "payload": {}}',
    '{"id": "u", "timestamp": "1704116585", "payload": {}}',
    '{"id": "u", "timestamp": 1704116585000, "payload": {}}',
    '{"id": "u", "timestamp": null, "payload": {}}',
    '{"id": "u", "timestamp": [1], "payload": {}}',
    '{"id": "u", "id": "v", "timestamp": "2025-01-01", "payload": {}}',
    '{"id": "u", "timestamp": "2025-01-01", "payload": {"a": 1, "a": 2}}',
    '{"id": "u", "timestamp": "2025-01-01", "payload": {"value": NaN}}',
    '{"id": "u", "timestamp": "2025-01-01", "payload": {}} trailing',
    '{"ID": "u", "timestamp": "2025-01-01", "payload": {}}',
    '{"id": "u", "time": "2025-01-01", "payload": {}}',
    '{"id": "u", "timestamp": "2025-01-01", "payload": {}, "source": "web"}',
    '{"id": "cut off',
    "7",
    '"a string"',
    "[1, 2]",
    "null",
    None,
    "",
]


def test_rules_match_plain_python(spark):
    feed = feed_frame(spark, [(i, at(i), m) for i, m in enumerate(MESSAGES)])
    got = {r.feed_offset: (r.error_code, r.id, r.ts) for r in labelled_feed(feed).collect()}
    for i, raw in enumerate(MESSAGES):
        code, key, ts, _ = B.validate(raw)
        g_code, g_key, g_ts = got[i]
        assert g_code == code, (raw, g_code, code)
        assert g_key == key, (raw, g_key, key)
        assert (g_ts.replace(tzinfo=ts.tzinfo) if g_ts else None) == ts, raw


def test_key_forms_fold(spark):
    raws = ['{"id": 7, "timestamp": "2025-01-01", "payload": {}}',
            '{"id": "7", "timestamp": "2025-01-01", "payload": {}}',
            '{"id": "\\t7 ", "timestamp": "2025-01-01", "payload": {}}',
            '{"id": "0", "timestamp": "2025-01-01", "payload": {}}']
    events = feed_events(feed_frame(spark, [(i, at(i), r) for i, r in enumerate(raws)]))
    counts = {r.id: r.n for r in events.groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert counts == {"7": 3, "0": 1}


def test_messages_start_with_prefix_and_accepted_plus_rejected_is_all(spark):
    feed = feed_frame(spark, [(i, at(i), m) for i, m in enumerate(MESSAGES)])
    lab = label_messages(feed, "raw")
    rows = lab.select("error_code", "error").collect()
    assert all(r.error.startswith("Failed to process event data: ") for r in rows if r.error_code)
    assert all(r.error is None for r in rows if r.error_code is None)
    assert len(rows) == len(MESSAGES)


def test_non_finite_payload_is_kept_as_literal(spark):
    raw = '{"id": "u", "timestamp": "2025-01-01", "payload": {"value": NaN, "b": -Infinity}}'
    events = feed_events(feed_frame(spark, [(1, at(0), raw)]))
    payload = events.first().payload
    assert "NaN" in payload and "-Infinity" in payload and '"NaN"' not in payload


WHOLE_TEXTS = [  # made-up faults around otherwise valid messages
    ('{"id": "a", "timestamp": "2025-03-09T08:00:41Z", "payload": {}}{"id": "b"}', "invalid_json"),
    ('{"id": "a", "timestamp": "2025-03-09T08:00:41Z", "payload": {}}}', "invalid_json"),
    ('{"id": "a"}\n{"id": "b"}', "invalid_json"),
    ("7 8", "invalid_json"),
    ("7", "not_an_object"),
    ('{"id": "a", "timestamp": "2025-03-09T08:00:41Z\\n", "payload": {}}', "invalid_timestamp"),
    ('{"id": "a", "timestamp": "2025-03-09T08:00:41+05:30\\n", "payload": {}}', "invalid_timestamp"),
    ('{"id": "a", "timestamp": "2025-03-09\\n", "payload": {}}', "invalid_timestamp"),
    ('{"id": "a", "timestamp": "2025-03-09", "payload": {"x": NaN, "t": "say: NaN, \\" twice"}}', None),
]


def test_only_whole_texts_and_timestamps_pass(spark):
    frame = feed_frame(spark, [(i, at(i), text) for i, (text, _) in enumerate(WHOLE_TEXTS)])
    got = {r.feed_offset: r for r in labelled_feed(frame).collect()}
    assert [got[i].error_code for i in range(len(WHOLE_TEXTS))] == [code for _, code in WHOLE_TEXTS]
    assert got[8].payload == '{"t":"say: NaN, \\" twice","x":NaN}'
