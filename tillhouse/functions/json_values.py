"""Strict typing of JSON values stored in VARIANT columns.

Feeds may send an object where a scalar is expected, or a string that looks like a number. A typed
`from_json` hides those differences, so bodies are parsed to VARIANT and each value is read by its
JSON type. The helpers take and return SQL expression strings: a feed has about a hundred fields,
and one expression string is far cheaper to pass to Spark than thousands of Column calls.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Accepted formats for timestamps, dates and JSON numbers.
TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?\z"
)
DATE_PATTERN = r"^(?!0000)(\d{8}|\d{4}-\d\d-\d\d)\z"
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# A Unicode noncharacter that distinguishes numbers quoted by `preserve_number_literals` from real
# strings. If a real string starts with the marker, the marker is escaped by doubling it.
NUMBER_MARKER = "\ufdd0"
_OPENING_QUOTE = r'"(?<!\\")'
_SOURCE_MARKER_PATTERN = rf"(?:{NUMBER_MARKER}|\\u(?i:fdd0))"

# Matches numbers that may lose precision when parsed as a double.
INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?+(?=\d++[.eE])(?:[\d.]{17}|[\d.]++[eE])"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_json_array(text: str) -> str:
    """Parse `text` as array<variant>, or return NULL unless it is exactly one valid JSON array.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an outer array that ends with the text's own hash as a sentinel.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    elements = f"""CASE WHEN try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64({text})
        THEN try_variant_get(wrapped, '$[0]', 'array<variant>') END"""
    return let("wrapped", wrapped, elements)


def is_bracketed(text: str) -> str:
    """Check whether `text` is enclosed in square brackets, without validating its contents."""
    trimmed = rf"btrim({text}, ' \t\r\n')"
    return f"(startswith({trimmed}, '[') AND endswith({trimmed}, ']'))"


def preserve_number_literals(text: str, keys: Iterable[str]) -> str:
    """Quote and mark the numbers under `keys`, since VARIANT would normalize 1.50 to 1.5.

    `get_string` and `cast_scalar` expect values parsed from JSON preprocessed this way.
    """
    may_contain_marker = " OR ".join(
        f"contains({text}, r'{token}')" for token in (NUMBER_MARKER, r"\uf", r"\uF")
    )
    quote_before_marker = f"{_OPENING_QUOTE}(?={_SOURCE_MARKER_PATTERN})"
    doubled_markers = (
        f"""regexp_replace({text}, r'{quote_before_marker}', '"{NUMBER_MARKER}')"""
    )
    key_pattern = "|".join(re.escape(key) for key in sorted(keys))
    pattern = rf'"(?=\s*+:\s*+[-\d])(?<="(?:{key_pattern})")(\s*:\s*)({NUMBER_PATTERN})'
    escaped = f"if({may_contain_marker}, {doubled_markers}, {text})"
    return f"""regexp_replace({escaped}, r'{pattern}', '"$1"{NUMBER_MARKER}$2"')"""


def restore_number_literals(text: str) -> str:
    """Reverse `preserve_number_literals` to recover the original JSON text."""
    unquoted = f"""regexp_replace({text}, r'{_OPENING_QUOTE}{NUMBER_MARKER}({NUMBER_PATTERN})"', '$1')"""
    return f"""regexp_replace({unquoted}, r'{_OPENING_QUOTE}{NUMBER_MARKER}(?={_SOURCE_MARKER_PATTERN})', '"')"""


def _strip_marker(text: str) -> str:
    return f"substring({text}, if(startswith({text}, '{NUMBER_MARKER}'), 2, 1))"


def get_field(value: str, key: str, data_type: str = "variant") -> str:
    """Extract the field `key` from an object, or return NULL for any other value."""
    return f"try_variant_get({value}, '$.{key}', '{data_type}')"


def is_present(value: str) -> str:
    """Check whether `value` is neither missing nor a JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_object(value: str) -> str:
    """Check whether `value` is a JSON object, without inspecting its fields."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_array(value: str) -> str:
    """Check whether `value` is a JSON array, without inspecting the contents of its elements."""
    return f"(try_cast({value} AS array<struct<>>) IS NOT NULL)"


def is_scalar(value: str) -> str:
    """Check whether `value` is a string, number or boolean."""
    return f"({is_present(value)} AND NOT {is_object(value)} AND NOT {is_array(value)})"


def json_type(value: str) -> str:
    """Return the JSON type: 'object', 'array', 'null', 'boolean', 'string' or 'number'."""
    return f"""CASE WHEN {is_object(value)} THEN 'object' WHEN {is_array(value)} THEN 'array'
        ELSE decode(schema_of_variant({value}),
            'VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', 'number') END"""


def get_raw_string(value: str) -> str:
    """Extract a JSON string parsed without number markers, or return NULL for any other value."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN cast({value} AS string) END"


def get_string(value: str) -> str:
    """Extract a JSON string, or return NULL for any other value, including a marked number."""
    is_number = f"startswith(sent, '{NUMBER_MARKER}') AND NOT startswith(sent, '{NUMBER_MARKER * 2}')"
    return let(
        "sent", get_raw_string(value), f"if({is_number}, NULL, {_strip_marker('sent')})"
    )


def _timestamp_fallback_branches(text: str, formats: Iterable[str]) -> str:
    """Build one CASE branch per datetime pattern to parse `text` as a timestamp."""
    return " ".join(
        f'WHEN try_to_timestamp({text}, r"{pattern}") IS NOT NULL '
        f'THEN to_timestamp_ntz(substring(string(to_timestamp_ntz({text}, r"{pattern}")), 1, 19))'
        for pattern in formats
    )


def cast_scalar(
    value: str, data_type: DataType, timestamp_formats: Iterable[str] = ()
) -> str:
    """Cast `value` to `data_type`, or return NULL if it is not a compatible scalar.

    Any scalar casts to a string verbatim. Timestamps keep their wall-clock time and drop the offset
    and fractional seconds. Decimals are rounded to their scale, with ties away from zero.
    """
    text = f"cast({value} AS string)"
    converted = f"try_cast({value} AS {data_type.simpleString()})"
    # Objects, arrays and nulls already fail a numeric cast, so they need no explicit check.
    is_numeric = f"schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN')"
    fallback_branches = ""
    match data_type:
        case StringType():
            is_castable = f"NOT ({is_object(value)} OR {is_array(value)})"
            converted = _strip_marker(text)
        case TimestampNTZType():
            is_castable = f"{text} RLIKE r'{TIMESTAMP_PATTERN}'"
            converted = f"try_cast(substring({text}, 1, 19) AS timestamp_ntz)"
            fallback_branches = _timestamp_fallback_branches(text, timestamp_formats)
        case DateType():
            is_castable = f"{text} RLIKE r'{DATE_PATTERN}'"
            iso_date = f"regexp_replace({text}, '^(....)(..)(..)$', '$1-$2-$3')"
            converted = f"try_cast({iso_date} AS date)"
        case BooleanType():
            is_castable = f"schema_of_variant({value}) = 'BOOLEAN'"
        case IntegralType():
            is_castable = (
                f"{is_numeric} AND try_cast({value} AS decimal(38, 19)) % 1 = 0"
            )
        case FractionalType():
            is_castable = is_numeric
        case _:
            raise TypeError(
                f"a JSON scalar cannot be loaded as {data_type.simpleString()}"
            )
    return f"CASE WHEN {is_castable} THEN {converted} {fallback_branches} END"
