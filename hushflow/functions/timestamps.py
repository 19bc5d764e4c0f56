"""Event timestamps: mixed-form JSON values to UTC instants, and instants to ISO text.

Accepted forms (anything else is invalid and gives NULL):

* ISO 8601 calendar dates and date-times as JSON strings: extended
  (``2026-03-02T14:23:05``) or basic (``20260302T142305``) form, ``T`` or a
  space between date and time, minute or second precision, a fraction of
  one to six digits, and an optional ``Z`` or ``+HH:MM`` / ``+HHMM`` offset.
  Text without an offset is UTC; a date alone is midnight UTC.
* JSON numbers of epoch seconds in ``[-62135596800, 253402300800)`` (years
  1 to 9999), rounded half-to-even to the microsecond.

Week dates, ordinal dates, time-only text, quoted numbers, booleans and
impossible dates such as 30 February are invalid.  Everything is built from
built-in expressions, so the parse stays inside whole-stage codegen and never
depends on the session time zone.  Parsing is done in stages that add columns,
so every intermediate value (the regex match above all) is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushflow.functions.json_values import json_kind

# Anchored ISO 8601 grammar.  Groups: 1 year, 2 date separator, 3 month,
# 4 day, 5 hour, 6 time separator, 7 minute, 8 second, 9 fraction, 10 offset.
ISO_8601 = (
    r"^((?!0000)\d{4})(-?)(\d{2})\2(\d{2})"
    r"(?:[T ]([01]\d|2[0-3])(:?)([0-5]\d)(?:\6([0-5]\d)(?:[.,](\d{1,6}))?)?"
    r"(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?)?\z"
)

# Epoch seconds accepted as numbers: 0001-01-01T00:00:00Z inclusive to
# 10000-01-01T00:00:00Z exclusive.
EPOCH_SECONDS_MIN = -62135596800
EPOCH_SECONDS_END = 253402300800

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _canonical(text: Column) -> Column:
    """Valid ISO text as a UTC clock time in extended form, ``|`` and its offset; other text unchanged."""
    return F.regexp_replace(text, ISO_8601, "$1-$3-$4T$5:$7:$8.$9Z|$10")


def _instant(canonical: Column, text: Column) -> Column:
    """The instant that ``_canonical`` made of a text; NULL when the text is not ISO 8601."""
    clock = F.substring_index(canonical, "|", 1)
    # Fields that the text left out are empty.
    clock = F.replace(F.replace(clock, F.lit("T::"), F.lit("T00:00:")), F.lit(":."), F.lit(":00."))
    wall = F.unix_micros(clock.try_cast("timestamp"))
    zone = F.substring_index(canonical, "|", -1)
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, -2, 2).cast("int")
    offset = F.when(F.length(zone) < 2, 0).when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.when(canonical != text, F.timestamp_micros(wall - offset.cast("long") * (60 * _MICROS_PER_SECOND)))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (DOUBLE) to a TIMESTAMP, rounded half-to-even to the microsecond.

    The whole and fractional parts are split before rounding, so large epochs
    keep their microseconds exactly as a float-based client computes them.
    Pass a column reference: the argument appears several times.
    """
    in_range = (seconds >= EPOCH_SECONDS_MIN) & (seconds < EPOCH_SECONDS_END)
    whole = seconds.cast("long")
    fraction_us = F.bround((seconds - whole) * _MICROS_PER_SECOND, 0).cast("long")
    return F.when(
        in_range,
        F.timestamp_micros(whole * _MICROS_PER_SECOND + fraction_us),
    )


def with_iso_timestamp(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the ISO 8601 text in ``text_col`` as an instant, NULL when invalid."""
    canonical = f"_{out_col}_canonical"
    return (
        df.withColumn(canonical, _canonical(F.col(text_col)))
        .withColumn(out_col, _instant(F.col(canonical), F.col(text_col)))
        .drop(canonical)
    )


def json_timestamp_stages(value_col: str, out_col: str) -> list[dict[str, Column]]:
    """The staged columns that compute ``out_col`` from the JSON timestamp in ``value_col``.

    Each dict is one projection; helper columns are named ``_<out_col>_*``.
    """
    value = F.col(value_col)
    kind, text, number, canonical = (f"_{out_col}_{h}" for h in ("kind", "text", "number", "canonical"))
    return [
        {kind: json_kind(F.to_json(value))},
        {text: F.when(F.col(kind) == "string", F.try_variant_get(value, "$", "string")),
         number: F.when(F.col(kind) == "number", F.try_variant_get(value, "$", "double"))},
        {canonical: _canonical(F.col(text))},
        {out_col: F.coalesce(_instant(F.col(canonical), F.col(text)),
                             epoch_seconds_to_timestamp(F.col(number)))},
    ]


def with_json_timestamp(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the JSON timestamp in VARIANT ``value_col`` as an instant.

    Strings are read as ISO 8601 and numbers as epoch seconds; any other JSON
    type, and any invalid value, gives NULL.
    """
    for stage in json_timestamp_stages(value_col, out_col):
        df = df.withColumns(stage)
    return df.drop(*[f"_{out_col}_{h}" for h in ("kind", "text", "number", "canonical")])


def iso_utc_text(ts: Column) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``.

    The fraction is written only when the microseconds are non-zero.  Computed
    from epoch microseconds, so the result never depends on the session zone.
    """
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(_MICROS_PER_DAY)).cast("long")
    of_day = us - day * _MICROS_PER_DAY
    text = F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(of_day / F.lit(3600 * _MICROS_PER_SECOND)).cast("int"),
            F.floor(of_day / F.lit(60 * _MICROS_PER_SECOND)).cast("int") % 60,
            F.floor(of_day / F.lit(_MICROS_PER_SECOND)).cast("int") % 60,
        ),
        F.when((of_day % _MICROS_PER_SECOND) != 0,
               F.format_string(".%06d", (of_day % _MICROS_PER_SECOND).cast("int")))
        .otherwise(F.lit("")),
        F.lit("+00:00"),
    )
    return F.when(ts.isNotNull(), text)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
