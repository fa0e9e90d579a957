"""Strict JSON parsing of message payloads."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    substr,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+")'
_END_TOKEN = secrets.token_urlsafe(8)


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _parse_object(text: Column, schema: str, sentinel_field: str) -> Column:
    """Parse `text` as exactly one JSON object, or return null. `schema` must allow a string `sentinel_field`.

    `from_json` stops reading after the first value, so it accepts trailing garbage. To detect that, the text is
    wrapped in an array whose second element must be a random sentinel that no producer can guess.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel_field}":"{_END_TOKEN}"}}]'))
    parsed = from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    return get(parsed, when(get(parsed, 1)[sentinel_field] == _END_TOKEN, 0))


def json_fields(payload: Column, fields: Sequence[str]) -> Column:
    """Extract top-level `fields` as a struct of strings, or null if the payload is not a UTF-8 JSON object.

    Names are case-sensitive, duplicate keys take the last value, and non-string values are returned as JSON text.
    """
    fields_ddl = ", ".join(f"`{name}` string" for name in fields)
    return _parse_object(_decode_utf8(payload), f"struct<{fields_ddl}>", fields[0])


def may_contain(payload: Column, values: Sequence[str]) -> Column:
    """Check whether a JSON string in the payload could equal one of `values`. This is much cheaper than parsing.

    Escape sequences could encode any value, so payloads with a backslash always pass to avoid false negatives.
    """
    return reduce(
        or_, (payload.cast("string").contains(value) for value in (*values, "\\"))
    )


def json_entries(payload: Column) -> Column:
    """Return an ordered array of top-level entries for `entry_name` and `entry_type`, or null for a non-object."""
    # The string "7" and the number 7 are indistinguishable once parsed as strings, so prefix string literals first.
    tagged = regexp_replace(_decode_utf8(payload), _STRING_LITERAL, '"s$1')
    return map_entries(_parse_object(tagged, "map<string, string>", "end"))


def entry_name(entry: Column) -> Column:
    return substr(entry["key"], lit(2))


def entry_type(entry: Column) -> Column:
    """Return the JSON type of an entry's value: null, string, object, array, boolean or number."""
    first_char = left(entry["value"], lit(1))
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
