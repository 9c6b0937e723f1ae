"""Test that valid JSON of any size or depth loads losslessly. All bodies are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests.support import (
    LOCATION,
    make_dataframe,
    make_order_document,
    make_pages,
    make_response,
    values,
    write_input_tables,
)
from tests.test_scan import BODIES
from tillhouse.audits import queries as audits
from tillhouse.feeds import ORDER_FEED, ORDERS, SELECTIONS, TIME_ENTRY_FEED
from tillhouse.functions.json_arrays import split_json_array
from tillhouse.reports.queries import selection_modifier_tree
from tillhouse.sources.queries import paged_rest_scan
from tillhouse.sources.responses import raw_reader, typed_reader
from tillhouse.streaming import queries as streams

DEPTH = 1000
LONG_TEXT = "é" + "x" * 20_000_001
LONG_NUMBER = "7" * 5001
LONG_KEY = "k" * 50_001


def make_order_with_selection(guid: str, extra_fields: str) -> str:
    """Return order JSON with `extra_fields` (raw JSON text) added to its only selection."""
    return json.dumps(make_order_document(guid, 10)).replace(
        '-line"', f'-line", {extra_fields}'
    )


MODIFIERS = (
    '"modifiers": [{"guid": "m", "price": 0.01, ' * DEPTH
    + '"modifiers": []'
    + "}]" * DEPTH
)
EXTREME_DOCUMENTS = {
    "deep": make_order_with_selection("deep", MODIFIERS),
    "text": make_order_with_selection(
        "text", f'"displayName": "{LONG_TEXT}", "voidBusinessDate": 20251103'
    ),
    "number": make_order_with_selection(
        "number", f'"displayName": {LONG_NUMBER}, "tax": 0.{LONG_NUMBER}'
    ),
    "key": make_order_with_selection(
        "key", f'"{LONG_KEY}": {LONG_NUMBER}, "price": -1.005, "voided": true'
    ),
    "unfit": make_order_with_selection("unfit", f'"price": {LONG_NUMBER}'),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write one batch per extreme document, with a normal document on the same page."""
    rows = [
        page
        for batch_id, (name, payload) in enumerate(EXTREME_DOCUMENTS.items())
        for page in make_pages(
            batch_id,
            f"[{payload}, {json.dumps(make_order_document(f'beside {name}', 1))}]",
            [],
        )
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("extreme"), order_pages=rows, locations=[LOCATION]
    )


@pytest.mark.parametrize(("body", "count"), BODIES.items())
def test_fallback_parser_accepts_only_well_formed_arrays(body, count):
    elements = split_json_array(body or "")
    assert (None if elements is None else len(elements)) == count


@pytest.mark.parametrize(
    ("core", "valid"), [('"]"', True), ("1,", False), ("{]", False), ('"', False)]
)
def test_deeply_nested_json_is_validated_without_recursion(core, valid):
    element = '[{"a":' * 50_000 + f"[{core}]" + "}]" * 50_000
    assert split_json_array(f"[1, {element} ]") == (["1", element] if valid else None)


def test_scans_and_audits_include_extreme_documents(spark, folder):
    scanned_df = paged_rest_scan(spark, folder).filter("position = 1")
    assert dict(values(scanned_df, "guid", "payload")) == EXTREME_DOCUMENTS
    counts = values(audits.page_counts_audit(spark, folder), "record_count")
    assert counts == [(0,)] * len(EXTREME_DOCUMENTS) + [(2,)] * len(EXTREME_DOCUMENTS)
    drift = values(
        audits.feed_field_drift(spark, folder), "field_name", "json_type", "occurrences"
    )
    assert {
        (LONG_KEY, "number", 1),
        ("checks", "array", 2 * len(EXTREME_DOCUMENTS)),
    } < set(drift)


def test_streams_read_pages_with_extreme_documents(spark, folder):
    assert values(streams.stream_feed_health(spark, folder), "unreadable_count") == [
        (0,)
    ]
    assert values(streams.stream_daily_sales(spark, folder), "order_count") == [(9,)]


def test_modifier_tree_includes_every_nesting_level(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, order_pages=make_pages(1, f"[{EXTREME_DOCUMENTS['deep']}]", [])
    )
    tree_df = selection_modifier_tree(spark, input_dir)
    assert values(tree_df, "depth", "modifier_id", "subtree_price") == [
        (level + 1, "m", Decimal(DEPTH - level) / 100) for level in range(DEPTH)
    ]


def test_payloads_preserve_numeric_precision(spark):
    numbers = [
        "1.00004999999999999999",
        "12345678901234567.89",
        "1e400",
        "-2E-400",
        "0.1",
        "1" * 60,
    ]
    documents = [
        template % number
        for number in numbers
        for template in ("%s", '{"a": [0,\n%s]}')
    ]
    responses_df = make_dataframe(
        spark,
        "time_entry_responses",
        [make_response(n, f"[{doc}]") for n, doc in enumerate(documents)],
    )
    payloads = values(
        raw_reader(TIME_ENTRY_FEED).documents(responses_df), "batch_id", "payload"
    )
    assert [json.loads(payload, parse_float=Decimal) for _, payload in payloads] == [
        json.loads(doc, parse_float=Decimal) for doc in documents
    ]


@pytest.mark.parametrize("ensure_ascii", [True, False])
def test_strings_containing_the_number_marker_are_preserved(spark, ensure_ascii):
    guids = ["﷐b", "﷐", "﷐﷐", "﷐" + "12", 'a"﷐' + '1"', "\\ufdd0", "b"]
    documents = [
        {"guid": guid, "﷐": guid, **bad_fields}
        for bad_fields in ({}, {"voided": 1})
        for guid in guids
    ]
    responses_df = make_dataframe(
        spark,
        "order_pages",
        make_pages(1, json.dumps(documents, ensure_ascii=ensure_ascii)),
    )
    typed_rows = (
        typed_reader(ORDER_FEED)
        .documents(responses_df)
        .drop("document")
        .orderBy("position")
        .collect()
    )
    assert (
        [row.pos_orders[0].order_id for row in typed_rows]
        == [row.guid for row in typed_rows]
        == guids * 2
    )
    assert [json.loads(row.payload) for row in typed_rows if row.reason] == documents[
        len(guids) :
    ]
    raw_rows = values(
        raw_reader(ORDER_FEED).documents(responses_df), "position", "guid"
    )
    assert [guid for _, guid in raw_rows] == guids * 2
