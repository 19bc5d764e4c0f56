"""Sinks: put-item log round trip, keyed-store puts, callbacks and table replacement."""

import json
import os
import tempfile

from conftest import at
from hushflow.sinks.item_table import put_into_table, table_items

RECORDS = "id STRING, first_event_timestamp TIMESTAMP, last_event_timestamp TIMESTAMP, " \
          "total_events BIGINT, final_payload STRING, conflation_timestamp TIMESTAMP"


def records(spark):
    return spark.createDataFrame([
        ("a", at(0), at(5), 2, '{"x": 1}', at(35)),
        ("a", at(100), at(101.5), 3, '{"x": 2}', at(131.5)),
        ("b", at(7), at(7), 1, "{}", at(37)),
    ], RECORDS)


def read_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            lines += [json.loads(x) for x in f]
    return lines


def test_item_table_keeps_latest_item_whatever_is_repeated(spark, tmp_path):
    table = f"{tmp_path}/items"
    put_into_table(records(spark), table)
    put_into_table(records(spark).where("total_events = 2"), table)  # an older record, put again
    got = {r.id: (r.item.total_events.N, r.item.payload.S) for r in table_items(spark, table).collect()}
    assert got == {"a": ("3", '{"x": 2}'), "b": ("1", "{}")}
