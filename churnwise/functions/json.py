"""JSON text checks and field access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT = r'"[^"\\\x00-\x1F]*+"'
_VALUE = rf"(?:{_TEXT}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+|true|false|null)"
_PAIR = rf"[ ]*+{_TEXT}[ ]*+:[ ]*+{_VALUE}[ ]*+"
#: An object of plain values. Short ones are recognised several times faster than they are parsed.
FLAT_OBJECT, SHORT = rf"\A\{{{_PAIR}(?:,{_PAIR})*+\}}\z", 500


def _is_one_value(col: Column) -> Column:
    return F.when((F.length(col) <= SHORT) & col.rlike(FLAT_OBJECT), F.lit(True)).otherwise(_parses_as_one_value(col))


def _parses_as_one_value(col: Column) -> Column:
    """Parsing alone accepts text behind the first value, so the text must fill one element of a list.

    The element after it is the text's own hash, which no text can hold, and only one value leaves it in second place.
    Repeated keys are valid JSON; single quotes and NaN are not.
    """
    end = F.xxhash64(col).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit(',"'), end, F.lit('"]')), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.get(parsed, F.lit(1)) == end, F.lit(False))  # named once, so parsed once


def is_valid_json(col: Column) -> Column:
    """True when the text parses as JSON, NULL when the text is NULL."""
    return F.when(col.isNotNull(), _is_one_value(col))


def null_or_valid_json(col: Column) -> Column:
    return col.isNull() | _is_one_value(col)


def string_field(col: Column, key: str) -> Column:
    """Text of a top-level key; NULL for a missing key, JSON null or bad JSON."""
    return F.get_json_object(col, f"$.{key}")
