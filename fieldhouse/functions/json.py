"""JSON functions that, unlike Spark's defaults, distinguish missing, null, empty and truncated data.

A `Shape` is a JSON schema: a dict is an object, a one-element list is an array, and a string is a
Spark DDL type. A `variant` field is SQL null if the key is missing and variant null for JSON null.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from fieldhouse.functions.sql import array_of, bind, literal, quoted
from fieldhouse.functions.text import full_match

Shape = str | list["Shape"] | Mapping[str, "Shape"]

_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '_damage',"
    " 'maxStringLen', '2147483647')"
)
_EMPTY_VALUE_PATTERN = r'null|false|""|\{\s*\}|\[\s*\]|-?0(?:\.0+)?(?:[eE][+-]?\d+)?'


def shape_ddl(schema: Shape) -> str:
    """Convert a schema to a Spark DDL type string."""
    if isinstance(schema, str):
        return schema
    if isinstance(schema, list):
        return f"array<{shape_ddl(schema[0])}>"
    fields = ",".join(
        f"{quoted(key)}:{shape_ddl(value)}" for key, value in schema.items()
    )
    return f"struct<{fields}>"


def merge_shapes(left: Shape, right: Shape) -> Shape:
    """Merge two schemas recursively, raising `ValueError` if a shared key has conflicting types."""
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        shared_fields = {
            key: merge_shapes(left[key], right[key]) for key in left if key in right
        }
        return {**left, **right, **shared_fields}
    if isinstance(left, list) and isinstance(right, list):
        return [merge_shapes(left[0], right[0])]
    if left != right:
        raise ValueError(f"One key cannot be read both as {left} and as {right}")
    return left


def parse_trusted(text: str, schema: Shape) -> str:
    """Parse JSON that is known to be well-formed. Unquoted NaN and infinities parse as numbers."""
    return f"from_json({text}, {literal(shape_ddl(schema))}, {_PARSER_OPTIONS})"


def parse_strict(text: str, schema: Shape) -> str:
    """Parse exactly one JSON value with the given schema, returning null for any other input.

    `from_json` alone returns partial results for truncated input and ignores anything after the
    first value. Wrapping the input in an envelope object makes both cases detectable. The envelope
    ends with a hash of the input, so the input cannot spoof it. A field of the wrong type is read
    as null, so whether an object counts as well-formed does not depend on the selected fields.
    """
    envelope_schema = {"items": [schema], "seal": "bigint", "_damage": "string"}
    wrapped = f"""concat('{{"items":[', {text}, '],"seal":', xxhash64({text}), '}}')"""
    is_complete = f"envelope.seal = xxhash64({text}) AND size(envelope.items) = 1"
    is_valid = f"{is_complete} AND envelope._damage IS NULL"
    if schema and isinstance(schema, Mapping):
        is_valid = f"{is_complete} AND (envelope._damage IS NULL OR {parse_strict(text, {})} IS NOT NULL)"
    return bind(
        "envelope",
        parse_trusted(wrapped, envelope_schema),
        f"IF({is_valid}, envelope.items[0], NULL)",
    )


def extract_raw_values(text: str, parsed: str, paths: Sequence[Sequence[str]]) -> str:
    """Return an array with the raw JSON of the value at each path, regardless of its type.

    `parsed` must hold these values as strings. Those are already raw JSON, except for JSON strings,
    which lose their quotes during parsing. The input is reparsed only for those values.
    """

    def has_string_value(*keys: str) -> str:
        pattern = rf'"(?:{"|".join(map(re.escape, keys))})"\s*:\s*"'
        return f"{text} RLIKE {literal(pattern)}"

    parsed_values, requoted_values = [], []
    for path in paths:
        accessor = "".join(f".{quoted(key)}" for key in path)
        schema = reduce(lambda inner, key: {key: inner}, reversed(path), "variant")
        parsed_values.append(parsed + accessor)
        raw_value = f"""IF(startswith(encoded, '"'), encoded, {parsed}{accessor})"""
        reparsed = bind(
            "encoded", f"to_json({parse_trusted(text, schema)}{accessor})", raw_value
        )
        requoted_values.append(
            f"IF({has_string_value(path[-1])}, {reparsed}, {parsed_values[-1]})"
        )
    has_any_string = has_string_value(*(path[-1] for path in paths))
    return (
        f"IF({has_any_string}, {array_of(requoted_values)}, {array_of(parsed_values)})"
    )


def has_content(json_text: str) -> str:
    """Check that a JSON value is not null, false, zero or an empty object, array or string."""
    return f"(NOT {full_match(json_text, _EMPTY_VALUE_PATTERN)})"


def default_if_absent(variant: str, data_type: str, default: str) -> str:
    """Cast a `variant` field, or return `default` if the key is missing. JSON null stays null."""
    return f"IF({variant} IS NULL, {default}, try_cast({variant} AS {data_type}))"


def parse_object_lists(json_texts: Sequence[str]) -> str:
    """Parse each input (an object, an array of objects or null) into an array of string maps.

    All inputs share one `from_json` call, since parser startup costs more than a short input does.
    """
    json_arrays = ", ".join(
        f"CASE left({text}, 1) WHEN '[' THEN {text} WHEN '{{' THEN concat('[', {text}, ']')"
        " ELSE '[]' END"
        for text in json_texts
    )
    return parse_trusted(
        f"concat('[', concat_ws(',', {json_arrays}), ']')", [["map<string,string>"]]
    )


def object_keys(text: str) -> str:
    """Return the top-level keys of a JSON object, even one with unquoted NaN or infinities."""
    return f"coalesce(json_object_keys({text}), map_keys({parse_trusted(text, 'map<string,string>')}))"


def encode(value: str, *, keep_nulls: bool = True) -> str:
    """Serialize an array, map or struct to JSON. SQL null stays SQL null."""
    return f"to_json({value}, map('ignoreNullFields', '{str(not keep_nulls).lower()}'))"


def number_at(variant: str, path: str) -> str:
    """Extract the JSON number at a path such as `$.a.b`, or null if it is not a number."""
    return _typed_value_at(variant, path, "BIGINT|DECIMAL|DOUBLE|FLOAT", "double")


def text_at(variant: str, path: str) -> str:
    """Extract the JSON string at a path such as `$[0].a`, or null if it is not a string."""
    return _typed_value_at(variant, path, "STRING", "string")


def _typed_value_at(variant: str, path: str, variant_types: str, data_type: str) -> str:
    value = f"try_variant_get({variant}, {literal(path)})"
    has_expected_type = f"schema_of_variant({value}) RLIKE '^({variant_types})'"
    return f"IF({has_expected_type}, try_cast({value} AS {data_type}), NULL)"
