"""Validation, normalisation and quarantine of raw event messages.

Every message is checked against seven ordered rules, preceded by a JSON
syntax check; the first rule it breaks labels it:

==================  ===========================================================
invalid_json        not one JSON value, or an object repeats a key
not_an_object       SQL NULL or any JSON value other than an object
missing_id          no ``id`` key (exact case)
missing_timestamp   no ``timestamp`` key
missing_payload     no ``payload`` key
empty_id            the key is empty (see :mod:`hushflow.functions.keys`)
invalid_timestamp   see :mod:`hushflow.functions.timestamps`
payload_not_object  the payload is not a JSON object (``{}`` is fine)
==================  ===========================================================

Clean messages become events ``(id, ts, payload)``; the payload stays JSON
text.  Extra top-level keys are ignored.  The whole check is one projection of
built-in expressions: it never shuffles and runs inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushflow.functions.json_values import (
    field,
    json_kind,
    restore_non_finite,
    with_parsed_json,
)
from hushflow.functions.keys import key_stages
from hushflow.functions.timestamps import json_timestamp_stages
from hushflow.operators.rows import keep_if

# Error codes in rule order.
ERROR_CODES = (
    "invalid_json",
    "not_an_object",
    "missing_id",
    "missing_timestamp",
    "missing_payload",
    "empty_id",
    "invalid_timestamp",
    "payload_not_object",
)

# Every rejection message starts with this text, as the producers' tooling expects.
ERROR_PREFIX = "Failed to process event data: "


def message_fields(df: DataFrame, value_col: str, text_col: str | None,
                   raw_key_text: Column | None = None) -> DataFrame:
    """Add the parsed envelope of each JSON value and its validation label.

    Adds ``json_ok`` (the text is valid JSON), ``is_object``, ``has_id``,
    ``has_timestamp``, ``has_payload``, ``key`` (the normalised id, NULL when
    empty), ``event_ts`` (NULL when invalid), ``payload_json``,
    ``payload_is_object``, ``error_code`` and ``error``.  The work is staged
    so every parsed piece is computed once per row.
    """
    value = F.col(value_col)
    text = F.col(text_col) if text_col else None
    json_ok = value.isNotNull() if text is None else (text.isNull() | value.isNotNull())
    staged = df.select(
        "*",
        json_ok.alias("json_ok"),
        field(value, "id").alias("_id_value"),
        field(value, "timestamp").alias("_ts_value"),
        field(value, "payload").alias("_payload_value"),
    )
    *ts_steps, ts_result = json_timestamp_stages("_ts_value", "event_ts")
    # Key and timestamp stages run side by side: one projection per step.
    for key_step, ts_step in zip_longest(key_stages("_id_value", "key", raw_key_text), ts_steps, fillvalue={}):
        staged = staged.withColumns(key_step | ts_step)
    # A generator starts a new method in Spark's generated code.  The JVM only
    # compiles methods of up to 8,000 bytes and interprets longer ones, slowly.
    staged = keep_if(staged, F.lit(True)).select(
        "*",
        F.col("_id_value").isNotNull().alias("has_id"),
        F.col("_ts_value").isNotNull().alias("has_timestamp"),
        F.col("_payload_value").isNotNull().alias("has_payload"),
        F.to_json("_payload_value").alias("_payload_text"),
    )
    staged = staged.select(
        "*",
        # Only objects have keys, so most messages need no look at the whole value.
        F.when(F.col("has_id"), "object").otherwise(json_kind(F.to_json(value))).alias("_kind"),
        json_kind(F.col("_payload_text")).alias("_payload_kind"),
        restore_non_finite(F.col("_payload_text")).alias("payload_json"),
    )
    staged = staged.select("*", F.coalesce(F.col("_kind") == "object", F.lit(False)).alias("is_object"),
                           F.coalesce(F.col("_payload_kind") == "object", F.lit(False)).alias("payload_is_object"))
    staged = staged.withColumns(ts_result)
    c = F.col
    staged = staged.withColumn(
        "error_code",
        F.when(~c("json_ok"), "invalid_json")
        .when(~c("is_object"), "not_an_object")
        .when(~c("has_id"), "missing_id")
        .when(~c("has_timestamp"), "missing_timestamp")
        .when(~c("has_payload"), "missing_payload")
        .when(c("key").isNull(), "empty_id")
        .when(c("event_ts").isNull(), "invalid_timestamp")
        .when(~c("payload_is_object"), "payload_not_object"),
    )
    code = c("error_code")
    message = (
        F.when(code == "invalid_json", F.lit("the text is not one JSON value with unique keys"))
        .when(code == "not_an_object", F.concat(F.lit("expected a JSON object but found a JSON "), F.coalesce(c("_kind"), F.lit("null"))))
        .when(code.startswith("missing_"), F.concat(F.lit("the key "), F.substring_index(code, "_", -1), F.lit(" is absent")))
        .when(code == "empty_id", F.lit("the id has no characters besides white space"))
        .when(code == "invalid_timestamp", F.concat(F.to_json(c("_ts_value")), F.lit(" is neither an ISO 8601 date nor epoch seconds")))
        .when(code == "payload_not_object", F.concat(F.lit("the payload is a JSON "), c("_payload_kind"), F.lit(" instead of an object")))
    )
    return staged.withColumn(
        "error", F.when(code.isNotNull(), F.concat(F.lit(ERROR_PREFIX), message))
    ).drop("_kind", "_id_value", "_ts_value", "_payload_value", "_payload_text", "_payload_kind",
           *[c for c in staged.columns if c.startswith(("_key_", "_event_ts_"))])


def _events_view(fields: DataFrame) -> DataFrame:
    clean = F.col("error_code").isNull()
    return fields.withColumns({
        "id": F.when(clean, F.col("key")),
        "ts": F.when(clean, F.col("event_ts")),
        "payload": F.when(clean, F.col("payload_json")),
    })


def label_messages(df: DataFrame, text_col: str = "raw", keep_value: bool = False) -> DataFrame:
    """Add validation and normalisation columns to raw JSON messages.

    Adds the columns of :func:`message_fields` and ``id``, ``ts`` and
    ``payload``, which are set only for clean messages (``error_code`` NULL).
    All input columns are kept; ``keep_value`` also keeps the parsed VARIANT
    as ``value``.
    """
    text = F.col(text_col)
    parsed = with_parsed_json(df, text_col, "value")
    fields = _events_view(
        message_fields(parsed, "value", text_col, F.get_json_object(text, "$.id"))
    )
    return fields if keep_value else fields.drop("value")


def label_values(df: DataFrame, value_col: str, text_col: str | None = None,
                 raw_key_text: Column | None = None) -> DataFrame:
    """Like :func:`label_messages` for values already parsed into a VARIANT column.

    ``value_col`` is NULL for text that is not valid JSON; ``text_col``, when
    given, tells invalid JSON (text present) from SQL NULL (text absent).
    ``raw_key_text`` is the id's JSON text as written.
    """
    return _events_view(message_fields(df, value_col, text_col, raw_key_text))


def clean_events(labelled: DataFrame, keep: tuple[str, ...] = (), payload: bool = True) -> DataFrame:
    """The clean rows of a labelled frame as events: ``id, ts, payload`` plus ``keep``.

    Without ``payload`` its column is NULL, and payload texts are never made.
    """
    text = F.col("payload") if payload else F.lit(None).cast("string").alias("payload")
    return keep_if(labelled, F.col("error_code").isNull(), [*keep, "id", "ts", text])


def quarantine(
    labelled: DataFrame,
    text_col: str,
    keep: tuple[str, ...] = (),
    rejected_at: Column | None = None,
) -> DataFrame:
    """Rejected rows with their original text, error code, message and rejection time."""
    when = rejected_at if rejected_at is not None else F.current_timestamp()
    return keep_if(
        labelled, F.col("error_code").isNotNull(),
        [*keep, F.col(text_col).alias("event_data"), "error_code", "error"],
    ).withColumn("rejected_at", when)
