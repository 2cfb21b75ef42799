"""Reading fields out of JSON payloads without leaving the JVM.

Fields are read as text: a JSON string gives its value without quotes and any
other JSON value (number, object, array, boolean) gives its JSON text, numbers as
they were written, so a
``userId`` sent as ``100123`` or ``"100123"`` reads the same.  Absent fields
and JSON nulls both read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_json_object(payload: Column) -> Column:
    """True when the payload is one JSON object and nothing else (surrounding blanks allowed).

    A parser that starts at an object stops at its end and accepts any text
    behind it. So the payload is read as the first item of an array whose second
    and last item is a known end mark.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = F.concat(F.lit("["), payload, F.lit(',{"_":"end"}]'))
    items = F.from_json(marked, "array<struct<_: string>>", strict)
    whole = (F.size(items) == 2) & F.get(items, 0).isNotNull() & (F.get(items, 1)["_"] == "end")
    return F.coalesce(whole, F.lit(False))


def object_keys(payload: Column) -> Column:
    """Keys of the outermost object, null when the payload is not an object."""
    return F.json_object_keys(payload)


# The JSON parser respells numbers: 1.50 becomes 1.5, 1e3 becomes 1000.0, and long
# decimals lose digits.  Payloads with such a number are parsed with every number
# as a marked string, and the marks are taken out of the fields afterwards.
_MARK = "\ufdd0"
# The 0 of a number such as -0 follows no digit, unlike that of a date.
_RESPELT = r"[0-9][.eE][0-9+-]|(?<![0-9])-0"
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])"
)


def _mark_numbers(payload: Column) -> Column:
    marked = F.regexp_replace(payload, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')
    return F.when(payload.rlike(_RESPELT) & ~payload.contains(_MARK), marked).otherwise(payload)


def _unmark_numbers(text: Column, payload: Column) -> Column:
    plain = F.regexp_replace(text, f'"?{_MARK}"?', "")
    return F.when(text.contains(_MARK) & ~payload.contains(_MARK), plain).otherwise(text)


def field_text(payload: Column, name: str) -> Column:
    """One field of the outermost object as text."""
    fields = F.from_json(_mark_numbers(payload), f"struct<`{name}`: string>")
    return _unmark_numbers(fields[name], payload)


def with_text_fields(
    df: DataFrame, payload: str, names: list[str], aliases: list[str] | None = None
) -> DataFrame:
    """Add one text column per JSON field, parsing each payload once.

    ``json_tuple`` is a generator, so the optimizer cannot split it into one
    parse per field access or copy it into later expressions.
    """
    aliases = aliases or names
    fields = df.select("*", F.json_tuple(_mark_numbers(F.col(payload)), *names).alias(*aliases))
    return fields.select(*df.columns, *[_unmark_numbers(F.col(a), F.col(payload)).alias(a) for a in aliases])


def number_text(text: Column) -> Column:
    """A decimal number, else null: words such as NaN and suffixes such as 5d are not numbers."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def integer_text(text: Column) -> Column:
    """A signed 64-bit integer written in decimal digits, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


# Members whose value is JSON null, in compact JSON text at any depth: first those
# after a comma, then one that opens its object.  Both patterns also match every
# whole string and put it back, so that a match never starts inside a string.
# Possessive repeats keep the match from recursing over long strings.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NULL_AFTER_COMMA = rf"({_STRING})|,{_STRING}:null(?=[,}}])"
_NULL_OPENING = rf"({_STRING})|(\{{){_STRING}:null(?:,|(?=\}}))"


def drop_null_members(compact_json: Column) -> Column:
    dropped = F.regexp_replace(F.regexp_replace(compact_json, _NULL_AFTER_COMMA, "$1"), _NULL_OPENING, "$1$2")
    return F.when(compact_json.contains(":null"), dropped).otherwise(compact_json)
