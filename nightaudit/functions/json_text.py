"""Strict JSON parsing and validation.

Spark's JSON readers are permissive: they ignore content after the first value, accept single quotes, and coerce any
value into a string field. An audited feed requires strict parsing.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    format_string,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The only reserved field name. An object that uses it may be treated as invalid.
END_SENTINEL = "#nightaudit end of text#"

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
NAME_OR_STRING = rf'("{STRING_CONTENT}"\s*+:)|("){STRING_CONTENT}(")'
UP_TO_NEXT_NUMBER = rf'\G((?:"{STRING_CONTENT}"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
WHITESPACE = r"[ \t\r\n]*+"
SIMPLE_SCALAR = r'(?:"[^"\\\x00-\x1F]*+"|-?+(?:0|[1-9][0-9]{0,18}+)(?:\.[0-9]{1,20}+)?+|null|true|false)'
# Keyed by the first three letters of each variant type that a JSON value can have.
PLACEHOLDER_BY_TYPE = {
    "STR": "",
    "BOO": "true",
    "ARR": "[]",
    "OBJ": "{}",
    "BIG": "0",
    "DEC": "0.0",
    "DOU": "0.0",
}


def parse_fields_with_sentinel(json_col: str, field_types: Mapping[str, str]) -> Column:
    """Parse the named top-level fields as the given Spark types. Read the result with ``extract_parsed_fields``.

    The input is wrapped in an array, followed by a sentinel containing its hash. The sentinel is parsed as the second
    element only if the input is one complete object. Spoofing it would require the input to contain its own hash.
    """
    return _parse_pair(json_col, _sentinel_schema(field_types)).cast(
        _sentinel_schema(_rename_fields_by_position(field_types))
    )


def extract_parsed_fields(parsed_col: str, json_col: str) -> Column:
    """Return the parsed fields as a struct of ``field_0``, ``field_1``, etc. Duplicate keys use the last value.

    Returns null unless the input is exactly one valid JSON object and every field parses as its requested type.
    """
    is_valid = f"{parsed_col}.unreadable IS NULL AND get({parsed_col}.pair, 1).`{END_SENTINEL}` = xxhash64({json_col})"
    return expr(f"CASE WHEN {is_valid} THEN get({parsed_col}.pair, 0) END")


def parse_variants_with_sentinel(json_col: str) -> Column:
    """Like ``parse_fields_with_sentinel``, but parse all top-level fields for ``extract_parsed_variants``."""
    return _parse_pair(
        json_col, "struct<pair: array<map<string, variant>>, unreadable: string>"
    )


def extract_parsed_variants(parsed_col: str, json_col: str) -> Column:
    """Return the parsed fields as a map of variants, preserving duplicate keys.

    Returns null unless the input is exactly one valid JSON object and every value is representable as a variant.
    """
    sentinel = f"try_cast(get({parsed_col}.pair, 1)['{END_SENTINEL}'] AS bigint)"
    return expr(
        f"CASE WHEN {parsed_col}.unreadable IS NULL AND {sentinel} = xxhash64({json_col}) THEN get({parsed_col}.pair, 0) END"
    )


def is_json_object(json_col: str) -> Column:
    """Check whether a string column contains exactly one valid JSON object, ignoring surrounding whitespace."""
    expected = f"struct(array(struct(NULL AS seal), struct(xxhash64({json_col}) AS seal)), NULL)"
    return parse_fields_with_sentinel(json_col, {}).eqNullSafe(
        expr(f"cast({expected} AS {_sentinel_schema({})})")
    )


def extract_field_texts(
    valid_object: Column | str, field_names: Sequence[str]
) -> Column:
    """Extract the named fields as ``field_0``, ``field_1``, etc.: strings unquoted, other values as compact JSON."""
    field_types = dict.fromkeys(field_names, "string")
    return from_json(valid_object, _struct_type(field_types), STRICT_JSON_OPTIONS).cast(
        _struct_type(_rename_fields_by_position(field_types))
    )


def extract_raw_field_texts(valid_object: str, field_names: Sequence[str]) -> Column:
    """Like ``extract_field_texts``, but return an array and preserve numeric literals exactly at any depth.

    The parser would convert numbers to doubles, so they are temporarily quoted and wrapped in markers. The markers
    contain the input's hash to avoid collisions with its content.
    """
    marker = F.hex(xxhash64(valid_object))
    quoted_json = regexp_replace(
        valid_object, lit(UP_TO_NEXT_NUMBER), format_string('$1"<%s:$2:%1$s>"', marker)
    )
    fields = extract_field_texts(quoted_json, field_names)
    marker_pattern = format_string('"?<%s:|:%1$s>"?', marker)
    field_values = transform(
        array(fields),
        lambda row: array(*(row[f"field_{i}"] for i in range(len(field_names)))),
    )[0]
    return transform(
        field_values, lambda value: regexp_replace(value, marker_pattern, lit(""))
    )


def without_leading_fields(json_col: str, field_names: Sequence[str]) -> Column:
    """Strip leading fields from a JSON object while they are in ``field_names`` and have simple scalar values.

    Only valid fields are removed, and a comma is removed only if another key follows. The result is therefore a valid
    object if and only if the input is.
    """
    name_pattern = "|".join(
        name for name in field_names if re.fullmatch(r"\w+", name, re.ASCII)
    )
    if not name_pattern:
        return col(json_col)
    field_pattern = rf'"(?:{name_pattern})"{WHITESPACE}:{WHITESPACE}{SIMPLE_SCALAR}{WHITESPACE}(?:,{WHITESPACE}(?=")|(?=\}}))'
    return regexp_replace(
        json_col, rf"\A{WHITESPACE}\{{{WHITESPACE}(?:{field_pattern})*+", "{"
    )


def outline(valid_json: str) -> Column:
    """Replace JSON string values with empty strings so type inference can distinguish ``"1"`` from ``1``."""
    return regexp_replace(valid_json, NAME_OR_STRING, "$1$2$3")


def variant_placeholder(variant: Column) -> Column:
    """Return a placeholder for the variant's type in ``outline`` format, or null for JSON null."""
    placeholders = create_map(
        *(lit(text) for entry in PLACEHOLDER_BY_TYPE.items() for text in entry)
    )
    return placeholders[substring(schema_of_variant(variant), 1, 3)]


def infer_json_type(value_col: str) -> Column:
    """Infer the type of a value extracted from ``outline`` output. Returns null for JSON null."""
    return expr(f"""
        CASE WHEN {value_col} = '' THEN 'string'
             WHEN {value_col} IN ('true', 'false') THEN 'boolean'
             WHEN {value_col} LIKE '[%' THEN 'array'
             WHEN {value_col} LIKE '{{%' THEN 'struct'
             WHEN {value_col} NOT LIKE '%.%' AND try_cast({value_col} AS bigint) IS NOT NULL THEN 'bigint'
             WHEN {value_col} IS NOT NULL THEN 'double' END
    """)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _parse_pair(json_col: str, schema: str) -> Column:
    wrapped_json = expr(
        f"""concat('{{"pair":[', {json_col}, ',{{"{END_SENTINEL}":', xxhash64({json_col}), '}}]}}')"""
    )
    return from_json(
        wrapped_json,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"},
    )


def _rename_fields_by_position(field_types: Mapping[str, str]) -> dict[str, str]:
    """Assign positional field names, since JSON keys are case-sensitive but Spark name resolution is not."""
    return {f"field_{i}": data_type for i, data_type in enumerate(field_types.values())}


def _sentinel_schema(field_types: Mapping[str, str]) -> str:
    return f"struct<pair: array<{_struct_type({**field_types, END_SENTINEL: 'bigint'})}>, unreadable: string>"


def _struct_type(field_types: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"`{name.replace('`', '``')}`: {data_type}"
            for name, data_type in field_types.items()
        )
        + ">"
    )
