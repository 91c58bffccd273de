"""Strict JSON parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark can read any JSON value as a string, so these schemas match any object and any array.
ANY_OBJECT = "struct<any: string>"
ANY_LIST = "array<string>"


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one complete JSON value that matches ``schema``.

    On its own, ``from_json`` returns partial results for truncated input, ignores trailing content, and coerces
    an object to a single-element array. Wrapping the input in an envelope makes each case detectable. The envelope
    is parsed as a two-entry map whose second key is the hash of the input, so the input can neither inject an
    undetected entry nor forge that sentinel key.
    """
    sentinel_key = F.md5(text)
    envelope = F.from_json(
        F.concat(
            F.lit('{"entries":{"":['), text, F.lit('],"'), sentinel_key, F.lit('":[]}}')
        ),
        f"entries map<string, array<{schema}>>, unreadable string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unreadable"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = F.get(F.map_values(parsed["entries"]), 0)
        has_expected_keys = F.map_keys(parsed["entries"]) == F.array(
            F.lit(""), sentinel_key
        )
        return F.when(
            has_expected_keys & parsed["unreadable"].isNull() & (F.size(values) == 1),
            values[0],
        )

    return bind(envelope, unwrap_envelope)


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse exactly one complete JSON object into a struct, or return null. A type mismatch nulls only that field."""
    partial_result = F.when(
        parse_strict_json(text, ANY_OBJECT).isNotNull(),
        F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    return F.coalesce(parse_strict_json(text, schema), partial_result)


def items_schema(fields: Sequence[str]) -> str:
    return f"array<struct<{', '.join(f'{name}: string' for name in fields)}>>"


def parse_json_array(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse exactly one complete JSON array into structs of string ``fields``, or return null."""
    mixed_array = parse_mixed_array(
        text, "$", parse_strict_json(text, ANY_LIST), fields
    )
    return F.coalesce(parse_strict_json(text, items_schema(fields)), mixed_array)


def parse_mixed_array(
    text: Column | str, path: str, items: Column, fields: Sequence[str]
) -> Column:
    """Extract ``fields`` from each of the ``items`` in the array at ``path``. Non-object items get null fields."""

    def extract_field(index: Column, name: str) -> Column:
        return F.call_function(
            "get_json_object", text, F.format_string(f"{path}[%d].{name}", index)
        ).alias(name)

    return F.transform(
        items,
        lambda _, index: F.struct(*(extract_field(index, name) for name in fields)),
    )
