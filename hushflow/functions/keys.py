"""Event keys: one trimmed string per object an event is about.

Producers send the key as any JSON value.  The grouping key is the value as
text, trimmed of Unicode whitespace at both ends:

* strings as they are (``"7"`` and ``" 7 "`` both give ``7``);
* numbers as their decimal text (``7`` gives ``7``);
* ``true`` as ``True``;
* non-empty arrays and objects as compact JSON text.

An empty key is NULL: JSON ``null``, ``false``, numeric zero, an empty or
all-whitespace string, ``[]`` and ``{}``.  Case and inner characters are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushflow.functions.json_values import NON_FINITE_SENTINEL, json_kind, restore_non_finite

# Characters trimmed from both ends of a key: every code point that Unicode
# treats as white space, including no-break (U+00A0) and ideographic (U+3000)
# spaces and the four ASCII information separators U+001C..U+001F.
KEY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# How the three non-finite number literals print as text.
_NON_FINITE_TEXT = {"NaN": "nan", "Infinity": "inf", "-Infinity": "-inf"}


def strip_key_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.trim(text, F.lit(KEY_WHITESPACE))


_HELPERS = ("kind", "text", "written", "number")


def key_stages(value_col: str, out_col: str,
               raw_key_text: Column | None = None) -> list[dict[str, Column]]:
    """The staged columns that compute ``out_col`` from the JSON id in ``value_col``.

    Each dict is one projection; later dicts may use columns of earlier ones.
    Helper columns are named ``_<out_col>_*``.
    """
    value = F.col(value_col)
    kind, text, written, number = (f"_{out_col}_{h}" for h in _HELPERS)
    k, text_value = F.col(kind), F.col(text)
    string_key = F.when(~text_value.startswith(NON_FINITE_SENTINEL), F.nullif(strip_key_whitespace(text_value), F.lit("")))
    for literal, printed in _NON_FINITE_TEXT.items():
        string_key = string_key.when(text_value == NON_FINITE_SENTINEL + literal, F.lit(printed))
    compact = F.to_json(value)
    # Numbers print as their decimal text.  VARIANT drops a float's trailing
    # ".0", so where the id's JSON text shows a float, an integral value
    # keeps it ("1.0"), as float-based producers print such keys.
    n, as_written = F.col(number), F.col(written)
    number_text = F.when(as_written.rlike("^-?[0-9]+$"), as_written).when(  # all digits of long integers
        as_written.rlike("[.eE]") & (n == F.floor(n)) & (F.abs(n) < 1e16),
        F.concat(n.cast("long").cast("string"), F.lit(".0")),
    ).otherwise(text_value)
    key = (
        F.when(k == "string", string_key)
        .when(k == "number", F.when(n != 0, number_text))
        .when(k == "boolean", F.when(text_value == "true", F.lit("True")))
        .when(k.isin("array", "object"),
              F.when(~compact.isin("[]", "{}"), restore_non_finite(F.coalesce(as_written, compact))))
    )
    return [
        {kind: json_kind(compact), text: F.try_variant_get(value, "$", "string")},
        {written: F.when(k != "string", raw_key_text if raw_key_text is not None else F.lit(None).cast("string")),
         number: F.when(k == "number", F.try_variant_get(value, "$", "double"))},
        {out_col: key},
    ]


def with_key(df: DataFrame, value_col: str, out_col: str,
             raw_key_text: Column | None = None) -> DataFrame:
    """Add ``out_col``: the normalised key of the JSON id in VARIANT ``value_col``.

    NULL when the id is empty (or absent).  ``raw_key_text`` optionally gives
    the id's JSON text as written, used to keep the producer's key order for
    array and object keys.  Staged so each intermediate is computed once.
    """
    for stage in key_stages(value_col, out_col, raw_key_text):
        df = df.withColumns(stage)
    return df.drop(*[f"_{out_col}_{h}" for h in _HELPERS])


def key_spelling(value: Column) -> Column:
    """The raw id as a canonical JSON value, to tell key spellings apart.

    ``7`` and ``"7"`` differ; an escaped and a literal no-break space are one.
    """
    return restore_non_finite(F.to_json(value))
