"""Fallback parsing for valid JSON arrays that exceed the limits of Spark's parser.

Spark rejects input that is over 128 MB, is nested more than 1,000 levels deep, or has a very long
string, key or number. This module splits such a body into its elements so Spark can parse them
individually. Only elements that still exceed a limit are encoded as VARIANT here.

Recursion depth is bounded: a value nested deeper than `COLLAPSE_DEPTH` is *collapsed* into an
object whose only field, `COLLAPSED_MARKER`, holds its raw JSON. This module uses only the standard
library and is shipped to executors with the task.
"""

from __future__ import annotations

import json
import re
import struct
from decimal import Decimal
from itertools import accumulate

COLLAPSE_DEPTH = 200
COLLAPSED_MARKER = "\ufdd0"

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_LONG_NUMBER = re.compile(r"(?<!\d)\d{300}")

# Spark's parser limits and maximum decimal precision.
_LONGEST_KEY = 50_000
_DEEPEST = 1000
_LARGEST_VARIANT = 128 * 2**20
_DECIMAL_DIGITS = 38


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_number(text: str) -> Decimal | float:
    """Parse a number like Spark: as a decimal if it has no exponent and fits, else as a double."""
    digits = text.lstrip("-0").replace(".", "") or "0"
    return (
        Decimal(text)
        if digits.isdigit() and len(digits) <= _DECIMAL_DIGITS
        else float(text)
    )


def _find_value_end(text: str, start: int) -> int:
    """Return the end offset of the JSON value at `start`. Raises ValueError if it is invalid."""
    validator = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_reject_constant
    )
    try:
        return validator.raw_decode(text, start)[1]
    except RecursionError:
        return _collapse_deep_nesting(text, start)[1]


def _collapse_deep_nesting(text: str, start: int) -> tuple[str, int]:
    """Return the array or object at `start` with deep nesting collapsed, and its end offset."""
    stack, depth, cursor = [(start, [])], 0, start
    for token in _STRING_OR_BRACKET.finditer(text, start):
        if token[0] in "[{":
            if depth and depth % COLLAPSE_DEPTH == 0:
                stack[-1][1].append(text[cursor : token.start()])
                stack.append((cursor := token.start(), []))
            depth += 1
        elif token[0] in "]}" and (depth := depth - 1) % COLLAPSE_DEPTH == 0:
            layer_start, parts = stack.pop()
            layer_json = "".join([*parts, text[cursor : token.end()]])
            cursor = token.end()
            _find_value_end(layer_json, 0)
            if not stack:
                return layer_json, cursor
            stack[-1][1].append(
                json.dumps(
                    {COLLAPSED_MARKER: text[layer_start:cursor]}
                    if len(stack) == 1
                    else {}
                )
            )
    raise ValueError("the JSON text is cut short")


def split_json_array(body: str) -> list[str] | None:
    """Return the raw JSON of each element, or None unless `body` is exactly one valid array."""

    def skip_whitespace(position: int) -> int:
        return _WHITESPACE.match(body, position).end()

    if not body.startswith("[", position := skip_whitespace(0)):
        return None
    elements, position = [], skip_whitespace(position + 1)
    while not body.startswith("]", position):
        if elements and not body.startswith(",", position):
            return None
        start = skip_whitespace(position + bool(elements))
        try:
            end = _find_value_end(body, start)
        except ValueError:
            return None
        elements.append(body[start:end])
        position = skip_whitespace(end)
    return elements if skip_whitespace(position + 1) == len(body) else None


def parse_variant_fallback(text: str) -> dict[str, bytes] | None:
    """Encode valid JSON as VARIANT value and metadata buffers, or return None to defer to Spark."""
    bracket_count = text.count("[") + text.count("{")
    if (
        len(text) < _LONGEST_KEY // 2
        and bracket_count < _DEEPEST
        and not _LONG_NUMBER.search(text)
    ):
        return None
    collapsed = _collapse_deep_nesting(text, 0)[0] if text[0] in "[{" else text
    field_ids = {}
    value = _encode_variant(
        json.loads(collapsed, parse_int=_parse_number, parse_float=_parse_number),
        field_ids,
    )
    metadata = _encode_container(
        0xC1, [], [name.encode(errors="replace") for name in field_ids]
    )
    within_size_limit = max(len(value), len(metadata)) <= _LARGEST_VARIANT
    return {"value": value, "metadata": metadata} if within_size_limit else None


def _encode_variant(value: object, field_ids: dict[str, int]) -> bytes:
    """Encode a value in Parquet's VARIANT format, always using the widest header for its type."""
    match value:
        case None | True | False:
            return {None: b"\x00", True: b"\x04", False: b"\x08"}[value]
        case float():
            return struct.pack("<Bd", 0x1C, value)
        case Decimal():
            unscaled = int(f"{value:f}".replace(".", "")).to_bytes(
                16, "little", signed=True
            )
            return bytes([0x28, -value.as_tuple().exponent]) + unscaled
        case str():
            content = value.encode(errors="replace")
            return struct.pack("<BI", 0x40, len(content)) + content
        case list():
            return _encode_container(
                0x1F, [], [_encode_variant(element, field_ids) for element in value]
            )
    keys = sorted(value)
    ids = [field_ids.setdefault(key, len(field_ids)) for key in keys]
    return _encode_container(
        0x7E, ids, [_encode_variant(value[key], field_ids) for key in keys]
    )


def _encode_container(header: int, ids: list[int], elements: list[bytes]) -> bytes:
    header_fields = [len(elements), *ids, *accumulate(map(len, elements), initial=0)]
    return b"".join(
        [struct.pack(f"<B{len(header_fields)}I", header, *header_fields), *elements]
    )
