"""Strict parsing of JSON message payloads.

By default, ``from_json`` accepts single quotes, ignores content after the first value and can
resume after malformed input. These functions require a payload to be exactly one well-formed
UTF-8 JSON object and return null otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Any JSON value can be parsed as a string without a type error, but 7 and "7" become indistinguishable.
# Prefixing every JSON string, including keys, with a marker preserves the distinction.
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "_"


def parse_json_object(payload: str, fields: Mapping[str, str]) -> Column:
    """Parse the given fields of a binary payload into a struct. Fields with a type mismatch are null.

    Valid payloads are parsed once. Only those with parse errors are reparsed, with values as
    strings, to distinguish type mismatches from malformed JSON.
    """
    text = F.col(payload).cast("string")

    def reparse_as_strings(partial_result: Column) -> Column:
        def validate_fields(raw_values: Column) -> Column:
            values = (
                _if_last_type_matches(
                    partial_result[name], raw_values[_STRING_MARKER + name], data_type
                ).alias(name)
                for name, data_type in fields.items()
            )
            return F.when(raw_values.isNotNull(), F.struct(*values))

        return _bind_once(
            _parse_with_string_markers(
                text,
                f"struct<{to_ddl({_STRING_MARKER + name: 'string' for name in fields})}>",
            ),
            validate_fields,
        )

    return F.when(
        F.is_valid_utf8(text),
        _parse_strict_json(
            text, f"struct<{to_ddl(fields)}>", on_fault=reparse_as_strings
        ),
    )


def infer_field_types(payload: str) -> Column:
    """Return a binary payload's top-level keys and JSON types as ``array<struct<key, kind>>``, including duplicates."""
    text = F.col(payload).cast("string")

    def infer_entry_type(entry: Column) -> Column:
        return F.struct(
            F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1)).alias("key"),
            _infer_json_type(entry["value"]).alias("kind"),
        )

    entries = F.map_entries(_parse_with_string_markers(text, "map<string, string>"))
    return F.when(F.is_valid_utf8(text), F.transform(entries, infer_entry_type))


def dedupe_object_entries(entries: Column) -> Column:
    """Deduplicate object entries by ``key``, keeping the last occurrence; ``from_json`` retains duplicates."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) + index == F.size(keys)

    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys),
        F.filter(entries, is_last_occurrence),
    ).otherwise(entries)


def without_repeated_keys(pairs: Column) -> Column:
    """Keep the last value for each key in a parsed map. Maps without duplicates (the common case) are unchanged."""
    has_duplicates = F.size(F.array_distinct(F.map_keys(pairs))) < F.size(pairs)
    return F.when(
        has_duplicates, F.map_from_entries(dedupe_object_entries(F.map_entries(pairs)))
    ).otherwise(pairs)


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a single-row generator so that downstream filters do not each recompute it."""
    return F.explode(F.array(value))


def _parse_strict_json(
    text: Column, object_type: str, on_fault: Callable[[Column], Column | None]
) -> Column:
    """Parse exactly one JSON value by wrapping the text in an array followed by the text's checksum.

    The parser returns a one-element array and a matching checksum only if the text is a single value.
    ``on_fault`` receives the partial result if any part fails to parse.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        value = F.get(parsed["values"], 0)
        is_single_value = (F.size(parsed["values"]) == 1) & (parsed["seal"] == checksum)
        return F.when(
            is_single_value,
            F.when(parsed["fault"].isNull(), value).otherwise(on_fault(value)),
        )

    return _bind_once(
        F.from_json(
            envelope,
            f"values array<{object_type}>, seal bigint, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_envelope,
    )


def _parse_with_string_markers(text: Column, object_type: str) -> Column:
    """Mark string literals and parse values as strings. Types cannot mismatch, so any error means malformed JSON."""
    marked_text = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    return _bind_once(
        marked_text,
        lambda marked_text: _parse_strict_json(
            marked_text, object_type, on_fault=lambda _: None
        ),
    )


def _if_last_type_matches(
    value: Column, last_raw_value: Column, data_type: str
) -> Column:
    """Return ``value`` only if the key's last occurrence has the expected type, ignoring earlier valid duplicates."""
    if data_type == "string":
        return value
    if data_type.startswith("array"):
        return F.when(
            last_raw_value.startswith("[")
            & F.from_json(last_raw_value, data_type).isNotNull(),
            value,
        )
    return F.when(last_raw_value == value.cast("string"), value)


def _infer_json_type(marked_text: Column) -> Column:
    first_char = F.substring(marked_text, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
