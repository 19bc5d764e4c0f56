"""Plain-Python statements of what the jobs compute, for comparing small inputs.

Each function takes rows as Python objects and walks them one by one, the
way a single-machine debouncer would, so it shares no logic with the Spark
plans under test.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

ISO = re.compile(
    r"\d{4}(-?)\d{2}\1\d{2}"
    r"(?:[T ]\d{2}(:?)\d{2}(?:\2\d{2}(?:[.,]\d{1,6})?)?(?:Z|[+-]\d{2}:?\d{2})?)?"
)


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    seen = {}
    for k, v in pairs:
        if k in seen:
            raise DuplicateKey(k)
        seen[k] = v
    return seen


def parse_json(text):
    """(ok, value): Python's json rules, NaN allowed, repeated keys refused."""
    if text is None:
        return True, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_duplicates)
    except (ValueError, RecursionError):
        return False, None


def normalise_key(value):
    if value is None or value is False:
        return None
    if isinstance(value, bool):
        return "True"
    if isinstance(value, (int, float)):
        if value == 0:
            return None
        return str(value)
    if isinstance(value, (list, dict)):
        if not value:
            return None
        text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    else:
        text = str(value)
    text = text.strip()
    return text or None


def parse_timestamp(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        if not (-62135596800 <= value < 253402300800):
            return None
        try:
            return datetime.fromtimestamp(value, tz=UTC)
        except (ValueError, OverflowError, OSError):
            return None
    if isinstance(value, str):
        if not ISO.fullmatch(value):
            return None
        text = value.replace(",", ".")
        try:
            dt = datetime.fromisoformat(text)
        except ValueError:
            return None
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=UTC)
        return dt.astimezone(UTC)
    return None


def validate(text):
    """(error_code, key, ts, payload_value) of one message."""
    ok, obj = parse_json(text)
    if not ok:
        return "invalid_json", None, None, None
    if not isinstance(obj, dict):
        return "not_an_object", None, None, None
    for name, code in (("id", "missing_id"), ("timestamp", "missing_timestamp"),
                       ("payload", "missing_payload")):
        if name not in obj:
            return code, None, None, None
    key = normalise_key(obj["id"])
    if key is None:
        return "empty_id", None, None, None
    ts = parse_timestamp(obj["timestamp"])
    if ts is None:
        return "invalid_timestamp", None, None, None
    if not isinstance(obj["payload"], dict):
        return "payload_not_object", None, None, None
    return None, key, ts, obj["payload"]


def clean_events(feed_rows):
    """Clean events as dicts: offset, received_at, id, ts, payload."""
    out = []
    for r in feed_rows:
        code, key, ts, payload = validate(r["raw"])
        if code is None:
            out.append(dict(offset=r["feed_offset"], received_at=r["received_at"],
                            id=key, ts=ts, payload=payload))
    return out


def _by_key(events, order):
    groups = {}
    for e in events:
        groups.setdefault(e["id"], []).append(e)
    for evs in groups.values():
        evs.sort(key=order)
    return groups


def bursts(events, clock, order, gap):
    """{id: [list of bursts, each a list of events in order]}."""
    result = {}
    for key, evs in _by_key(events, order).items():
        runs = []
        for e in evs:
            if runs and e[clock] - runs[-1][-1][clock] <= gap:
                runs[-1].append(e)
            else:
                runs.append([e])
        result[key] = runs
    return result


def chunks_of(run, cap):
    return [run[i:i + cap] for i in range(0, len(run), cap)]


def replay(events, gap=timedelta(seconds=30), cap=10_000,
           tolerance=timedelta(seconds=300)):
    """Chunk records of the live engine in arrival order, with anomaly counts."""
    records = []
    order = lambda e: (e["received_at"], e["offset"])
    for key, runs in bursts(events, "received_at", order, gap).items():
        for run in runs:
            parts = chunks_of(run, cap)
            for i, part in enumerate(parts):
                skew = ooo = 0
                for prev, e in zip(part, part[1:]):
                    if abs(e["ts"] - prev["ts"]) > tolerance:
                        skew += 1
                    if e["ts"] < prev["ts"]:
                        ooo += 1
                full_and_followed = len(part) == cap and i + 1 < len(parts)
                close = parts[i + 1][0]["received_at"] if full_and_followed \
                    else part[-1]["received_at"] + gap
                records.append(dict(
                    id=key, first_received_at=part[0]["received_at"],
                    last_received_at=part[-1]["received_at"],
                    first_event_timestamp=part[0]["ts"],
                    last_event_timestamp=part[-1]["ts"], total_events=len(part),
                    final_payload=part[-1]["payload"], conflation_timestamp=close,
                    skewed_events=skew, out_of_order_events=ooo,
                    closed_by_cap=full_and_followed))
    return records


def late(events, lateness=timedelta(days=7)):
    """{offset: (max_ts_before, behind)} for events more than ``lateness`` behind."""
    best = None
    out = {}
    for e in sorted(events, key=lambda e: (e["received_at"], e["offset"])):
        if best is not None and best - e["ts"] > lateness:
            out[e["offset"]] = (best, best - e["ts"])
        if best is None or e["ts"] > best:
            best = e["ts"]
    return out


def canonical_json(value):
    """Text for comparing JSON values regardless of key order and spacing."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"))


def canonical_json_text(text):
    ok, value = True, None
    try:
        value = json.loads(text)
    except ValueError:
        ok = False
    return canonical_json(value) if ok else text


def is_nan_payload(value):
    return any(isinstance(v, float) and math.isnan(v) for v in value.values()) \
        if isinstance(value, dict) else False


class _Repeats(dict):
    """A JSON object that repeated a key (the last value kept)."""


def _keep_last(pairs):
    obj = dict(pairs)
    return _Repeats(obj) if len(obj) < len(pairs) else obj


def _has_repeats(value):
    if isinstance(value, _Repeats):
        return True
    if isinstance(value, dict):
        return any(_has_repeats(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_repeats(v) for v in value)
    return False


def file_elements(body):
    """None for an unreadable file, else the list of (element, repeats_a_key)."""
    if body is None:
        return None
    try:
        parsed = json.loads(body, object_pairs_hook=_keep_last)
    except ValueError:
        return None
    if not isinstance(parsed, list):
        return None
    return [(e, _has_repeats(e)) for e in parsed]


def validate_element(element, repeats):
    """(error_code, key, ts, payload) of one parsed file element."""
    if repeats:
        return "invalid_json", None, None, None
    return validate(json.dumps(element, allow_nan=True))
