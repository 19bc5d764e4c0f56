"""Column expressions for untrusted JSON text.

Messages are parsed once into Spark's ``VARIANT`` type, which is JVM-side,
codegen'd and cheap to probe with ``variant_get``.  Two differences from the
JSON grammar events are written in need care:

* ``NaN``, ``Infinity`` and ``-Infinity`` are valid number literals for the
  producers, but ``parse_json`` refuses them.  Text that fails to parse is
  retried with those literals swapped for a sentinel string, and the sentinel
  is turned back into the literal whenever a value is written out as text.
* ``parse_json`` ignores text after the first value.  The text is therefore
  parsed as the first element of an array that a marker ends: it is one value
  exactly when the marker comes out as the second of two elements.

Objects that repeat a key are rejected by ``parse_json``, which is the rule
the validator wants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix marking a non-finite number literal while it travels as a JSON string.
NON_FINITE_SENTINEL = "\u0000nonfinite:"

# A whole string, or a non-finite literal in value position: after '[', ':' or
# ',' and before ',', ']' or '}'.  Strings are matched so that they are skipped.
_STRING_OR_NON_FINITE = r'("(?:[^"\\]++|\\.)*+")|([\[:,]\s*)(-?Infinity|NaN)(?=\s*[,\]}])'

# Ends the array that a text is parsed in; it holds a character no JSON text holds unescaped.
_END_MARKER = "\\u0000end-of-text"


def with_sentinels(text: Column) -> Column:
    """Swap non-finite number literals for sentinel strings that any JSON parser accepts."""
    # \x01 can't stand in JSON text, so it can mark what each match held; a text that has it stays as it is, and invalid.
    marked = F.regexp_replace(text, _STRING_OR_NON_FINITE, "$1$2\x01$3\x01")
    swapped = F.regexp_replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), "\x01([^\x01]*)\x01", '"\\\\u0000nonfinite:$1"')
    return F.when(text.contains("\x01"), text).otherwise(swapped)


def _parsed_in_array(text: Column) -> Column:
    """The text and a marker, parsed as one array; NULL when that is not JSON."""
    def parse(body: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARKER}"]')))

    retry = F.when(text.contains("NaN") | text.contains("Infinity"), parse(with_sentinels(text)))
    return F.coalesce(parse(text), retry)


def _only_value(array: Column) -> Column:
    whole = ((F.try_variant_get(array, "$[1]", "string") == "\x00end-of-text")
             & F.try_variant_get(array, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(array, "$[0]", "variant"))


def parse_json_text(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one JSON value.

    SQL NULL text gives NULL as well; callers tell the two apart with
    ``text.isNull()``.  The JSON literal ``null`` parses to a variant null.
    Prefer :func:`with_parsed_json` in DataFrame code, which parses only once.
    """
    return _only_value(_parsed_in_array(text))


def with_parsed_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the JSON text in ``text_col`` parsed into a VARIANT.

    NULL when the text is not one JSON value (or is SQL NULL).
    """
    array = f"_{out_col}_array"
    return (df.withColumn(array, _parsed_in_array(F.col(text_col)))
            .withColumn(out_col, _only_value(F.col(array))).drop(array))


# JSON kind by the first character of a value's compact text.
_KIND_OF_START = {'"': "string", "{": "object"} | dict.fromkeys("1234567890-", "number") | {
    "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def json_kind(json_text: Column) -> Column:
    """JSON type of compact JSON text: object, array, string, number, boolean or null.

    The text is what ``to_json`` writes for a VARIANT, before non-finite
    literals are restored.  NULL when the text is NULL (for example, a missing key).
    """
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_START.items() for x in pair])
    return F.element_at(kinds, F.substring(json_text, 1, 1))


def restore_non_finite(json_text: Column) -> Column:
    """Turn sentinel strings written by ``to_json`` back into NaN / Infinity literals."""
    return F.regexp_replace(json_text, '"\\\\u0000nonfinite:(-?Infinity|NaN)"', "$1")


def value_to_json(value: Column) -> Column:
    """JSON text of a VARIANT value, with non-finite literals restored."""
    return restore_non_finite(F.to_json(value))


def field(value: Column, name: str) -> Column:
    """The VARIANT stored under a top-level key; SQL NULL when the key is absent."""
    return F.try_variant_get(value, f"$.{name}", "variant")
