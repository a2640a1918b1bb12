"""Parse JSON objects with mixed-type values so that an unexpected value does not affect other fields.

Parsed values are stored as text: strings are prefixed with a marker, and other types remain serialized JSON.
Spark's variant type would avoid the marker, but it decodes strings with the JVM's default charset, which corrupts
non-ASCII text on executors without a UTF-8 locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    char_length,
    coalesce,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    substr,
    substring,
    to_json,
    transform,
    transform_keys,
    when,
)

from wardwave.functions.columns import evaluate_once, deduplicate_entries
from wardwave.functions.text import parse_decimal, parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKER = "'"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map, or return null if invalid. Duplicate keys keep the last value."""

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    # from_json ignores trailing content, so check that the text parses as exactly one array element.
    is_single_value = (wrapped_array_length("]") == 1) & (
        wrapped_array_length(",0]") == 2
    )
    marked_json = regexp_replace(text, f'"{_STRING_BODY_PATTERN}"', f'"{_MARKER}$1"')
    entries = deduplicate_entries(
        map_entries(from_json(marked_json, "map<string, string>", _STRICT_JSON_OPTIONS))
    )
    return when(
        is_single_value,
        transform_keys(map_from_entries(entries), lambda key, _: json_string(key)),
    )


def json_kind(value: Column) -> Column:
    """Return the value's JSON type: ``null``, ``string``, ``list``, ``object``, ``boolean`` or ``number``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_MARKER), "string")
        .when(value.startswith("["), "list")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return a string value without its marker, or null for other types."""
    return when(value.startswith(_MARKER), substr(value, lit(2)))


def json_text(value: Column) -> Column:
    """Return strings as plain text and other values as serialized JSON."""
    return coalesce(
        json_string(value),
        regexp_replace(value, f'"{_MARKER}{_STRING_BODY_PATTERN}"', '"$1"'),
    )


def json_strings(value: Column) -> Column:
    """Parse a JSON array containing only strings and nulls. Return null for any other value."""

    def extract_strings(items: Column) -> Column:
        all_strings_or_null = forall(
            items, lambda item: item.isNull() | item.startswith(_MARKER)
        )
        return when(all_strings_or_null, transform(items, json_string))

    return when(
        value.startswith("["),
        evaluate_once(from_json(value, "array<string>"), extract_strings),
    )


def json_number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a double, or return null if it is invalid or non-finite."""
    return evaluate_once(json_text(value), lambda text: parse_decimal(text, "double"))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Parse a quoted or unquoted integer as ``data_type``, or return null if it is invalid or out of range."""
    return evaluate_once(json_text(value), lambda text: parse_integer(text, data_type))


def format_value(value: Column) -> Column:
    """Serialize a number, string, array or null as JSON."""
    return evaluate_once(
        to_json(array(value)),
        lambda array_json: substring(array_json, 2, char_length(array_json) - 2),
    )


def format_object(entries: Column) -> Column:
    """Build a key-sorted JSON object from ``key`` and serialized ``value`` entries, keeping the last value per key."""
    members = transform(
        deduplicate_entries(entries),
        lambda e: concat(format_value(e["key"]), lit(": "), e["value"]),
    )
    return concat(lit("{"), array_join(members, ", "), lit("}"))
