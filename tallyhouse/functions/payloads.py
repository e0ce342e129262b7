"""Strict parsing of UTF-8 JSON payloads of any size and nesting depth. Never raises on any payload."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_valid_utf8,
    lit,
    ltrim,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    when,
)

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

# Fast path: match the common case, a flat object of unescaped strings and integers, without a JSON parser.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER_PATTERN = f"{_PLAIN_STRING_PATTERN}: ?(?:{_PLAIN_STRING_PATTERN}|0|-?[1-9][0-9]*+|true|false|null)"
_PLAIN_OBJECT_PATTERN = (
    rf"\A\{{(?:{_PLAIN_MEMBER_PATTERN}(?:, ?{_PLAIN_MEMBER_PATTERN})*+)?\}}\z"
)

# Patterns for one character of a valid JSON string, and for the next valid string with its preceding text.
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NEXT_STRING_PATTERN = rf'\G([^"]*+)"({_STRING_CHAR_PATTERN}*+)"'
_STRING_MARKER = "s"


def _parses_when_wrapped(prefix: str, text: Column, suffix: str) -> Column:
    wrapped_json = concat(
        lit('{"value":' + prefix), text, lit(suffix + ',"complete":true}')
    )
    return from_json(wrapped_json, "complete boolean", _STRICT_JSON_OPTIONS)[
        "complete"
    ].eqNullSafe(True)


def is_json(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value, and ``try_parse_json`` also
    rejects duplicate keys. The text is therefore parsed twice, as an object field and as an array
    element: only trailing whitespace is valid in both contexts. Valid strings are replaced with
    empty strings first because the parser rejects very long keys.
    """
    stripped_json = regexp_replace(text, _NEXT_STRING_PATTERN, '$1""')
    return text.rlike(_PLAIN_OBJECT_PATTERN) | (
        _parses_when_wrapped("", stripped_json, "")
        & _parses_when_wrapped("[", stripped_json, "]")
    )


def payload_status(payload: Column) -> Column:
    """Classify a payload as ``ok``, ``bad_encoding`` (invalid UTF-8) or ``bad_json``."""
    text = payload.cast("string")
    return (
        when(~is_valid_utf8(text), "bad_encoding")
        .when(is_json(text), "ok")
        .otherwise("bad_json")
    )


def extract_string_field(payload: Column, field_name: str) -> Column:
    """Extract a top-level field from a valid payload, or null if it is not a string.

    For duplicate keys, the last value is used. The parser returns every value as text, so strings are
    prefixed with a marker to distinguish them from other types. Parsing to a variant would preserve
    types too, but it is recursive and a deeply nested payload would crash the application.
    """
    text = payload.cast("string")
    after_key = ltrim(substring_index(text, f'"{field_name}":', -1))
    fast_path_value = when(
        after_key.startswith('"'), split_part(after_key, lit('"'), lit(2))
    )
    sanitized_json = _detach_nested_values(_blank_long_keys(text, 2 * len(field_name)))
    marked_json = regexp_replace(
        sanitized_json, _NEXT_STRING_PATTERN, f'$1"{_STRING_MARKER}$2"'
    )
    field_value = from_json(
        marked_json, f"`{_STRING_MARKER}{field_name}` string", _STRICT_JSON_OPTIONS
    )[_STRING_MARKER + field_name]
    parsed_value = when(
        field_value.startswith(_STRING_MARKER), substr(field_value, lit(2))
    )
    return when(text.rlike(_PLAIN_OBJECT_PATTERN), fast_path_value).otherwise(
        parsed_value
    )


def _blank_long_keys(text: Column, max_length: int) -> Column:
    """Replace keys longer than ``max_length`` in valid JSON with empty strings."""
    skip_pattern = rf'[^"]++|"{_STRING_CHAR_PATTERN}{{0,{max_length}}}+"|"{_STRING_CHAR_PATTERN}*+"(?!\s*+:)'
    return regexp_replace(
        text, rf'\G((?:{skip_pattern})*+)"{_STRING_CHAR_PATTERN}*+"', '$1""'
    )


def _detach_nested_values(text: Column) -> Column:
    """Set each array or object field in valid JSON to null and move its value under an empty key.

    The parser can skip values of any depth, but enforces a nesting limit when copying them.
    """
    skip_pattern = rf'[^":]++|"{_STRING_CHAR_PATTERN}*+"|:(?!\s*+[\[{{])'
    return regexp_replace(text, rf"\G((?:{skip_pattern})*+):", '$1:null,"":')
