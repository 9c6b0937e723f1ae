"""Tests for JSON flattening, type conversion and validation. All documents are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    LOCATION,
    make_dataframe,
    make_order_document,
    make_pages,
    collect_dicts,
    make_response,
    values,
)
from tillhouse.feeds import EMPLOYEE_FEED, ORDER_FEED
from tillhouse.reports.modifiers import build_modifier_tree
from tillhouse.sources.responses import build_feed_rows, typed_reader

REJECTED = object()
EXPECTED_TIMESTAMP = datetime(2025, 11, 3, 18, 30, 15)

# (raw JSON field of a selection, target column, expected value)
CASES = [
    (
        '"createdDate": "2025-11-03T18:30:15.987+0400"',
        "created_date",
        EXPECTED_TIMESTAMP,
    ),
    (
        '"createdDate": "2025-11-03T18:30:15.999999999-07:00"',
        "created_date",
        EXPECTED_TIMESTAMP,
    ),
    ('"createdDate": "2025-11-03T18:30:15Z"', "created_date", EXPECTED_TIMESTAMP),
    (
        '"createdDate": "2025-03-09T02:30:00"',
        "created_date",
        datetime(2025, 3, 9, 2, 30),
    ),
    ('"createdDate": null', "created_date", None),
    ('"createdDate": {"at": 1}', "created_date", None),
    ('"CREATEDDATE": "never"', "created_date", None),
    ('"createdDate": ""', "created_date", REJECTED),
    ('"createdDate": "2025-11-03"', "created_date", REJECTED),
    ('"createdDate": "2025-11-03 18:30:15"', "created_date", REJECTED),
    ('"createdDate": "2025-11-03T18:30:15\\n"', "created_date", REJECTED),
    ('"createdDate": "2025-02-30T18:30:15"', "created_date", REJECTED),
    ('"createdDate": "2025-11-03T24:00:00"', "created_date", REJECTED),
    ('"createdDate": 1762194615', "created_date", REJECTED),
    ('"voidBusinessDate": 20251103', "void_business_date", date(2025, 11, 3)),
    ('"voidBusinessDate": "20251103"', "void_business_date", date(2025, 11, 3)),
    ('"voidBusinessDate": "2025-11-03"', "void_business_date", date(2025, 11, 3)),
    ('"voidBusinessDate": 20251301', "void_business_date", REJECTED),
    ('"voidBusinessDate": "2025-1-3"', "void_business_date", REJECTED),
    ('"voided": true', "voided", True),
    ('"voided": []', "voided", None),
    ('"voided": "true"', "voided", REJECTED),
    ('"voided": 0', "voided", REJECTED),
    ('"price": 1.005', "price", Decimal("1.01")),
    ('"price": -1.005', "price", Decimal("-1.01")),
    ('"price": 1.00499999999999999999', "price", Decimal("1.00")),
    ('"price": 12e1', "price", Decimal("120")),
    ('"price": {"amount": 1}', "price", None),
    ('"price": "1.00"', "price", REJECTED),
    ('"price": true', "price", REJECTED),
    ('"price": 9999999999.995', "price", REJECTED),
    ('"price": 1e400', "price", REJECTED),
    ('"quantity": 0.33335', "quantity", Decimal("0.3334")),
    ('"seatNumber": 2.0', "seat_number", 2),
    ('"seatNumber": 2.5', "seat_number", REJECTED),
    ('"seatNumber": 2147483648', "seat_number", REJECTED),
    ('"displayName": ""', "display_name", ""),
    ('"displayName": " {\\"a\\": 1}\\n"', "display_name", ' {"a": 1}\n'),
    ('"displayName": "[]"', "display_name", "[]"),
    ('"displayName": "\\u00e9\\ud83d\\ude42"', "display_name", "é🙂"),
    ('"displayName": "say \\"guid\\": 1.50"', "display_name", 'say "guid": 1.50'),
    ('"displayName" : 1.50', "display_name", "1.50"),
    ('"displayName": -1E+3', "display_name", "-1E+3"),
    ('"displayName": 42', "display_name", "42"),
    ('"displayName": false', "display_name", "false"),
    ('"displayName": "first", "displayName": "last"', "display_name", "last"),
    ('"displayName": {}', "display_name", None),
    ('"displayName": []', "display_name", None),
    ('"item": {"guid": "i"}', "item_id", "i"),
    ('"item": {"guid": 7}', "item_id", "7"),
    ('"item": {"guid": {}}', "item_id", None),
    ('"item": {}', "item_id", None),
    ('"item": null', "item_id", None),
    ('"item": "i"', "item_id", REJECTED),
    ('"item": []', "item_id", REJECTED),
    ('"salesCategory": {"guid": "k"}', "sales_category", None),
    ('"salesCategory": 1.50', "sales_category", REJECTED),
    ('"order_id": "own"', "order_id", "own"),
    ('"order_id": null', "order_id", "o"),
    ('"check_id": {}', "check_id", "c"),
    ('"checkId": "other spelling"', "check_id", "c"),
    ('"modifiers": "anything"', "check_id", "c"),
]


def parse_records(spark, body, feed=ORDER_FEED):
    documents = typed_reader(feed).documents(
        make_dataframe(spark, "order_pages", make_pages(1, body))
    )
    return collect_dicts(documents.drop("document").orderBy("position"))


@pytest.fixture(scope="module")
def outcomes(spark):
    template = '{"guid": "o", "checks": [{"guid": "c", "order_id": "x", "selections": [{%s}]}]}'
    body = "[" + ",".join(template % field for field, _, _ in CASES) + "]"
    return {
        field: record
        for (field, _, _), record in zip(CASES, parse_records(spark, body), strict=True)
    }


@pytest.mark.parametrize(
    ("field", "column", "expected"), CASES, ids=[case[0] for case in CASES]
)
def test_field_is_parsed_or_rejected(outcomes, field, column, expected):
    record = outcomes[field]
    if expected is REJECTED:
        assert record["reason"].startswith("$.checks[0].selections[0].")
    else:
        assert record["reason"] is None
        assert record["order_check_selections"][0][column] == expected


def test_feed_supports_additional_timestamp_formats(spark):
    formats = ("MM/dd/yyyy 'at' HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSXXX")
    timestamps = [
        "2025-11-03T18:30:15Z",
        "11/03/2025 at 18:30:15",
        "2025-11-03 18:30:15.987+04:00",
    ]
    documents = [
        {"openedDate": text} for text in (*timestamps, "11/3/25 at 18:30:15 or so")
    ]
    *accepted, rejected = parse_records(
        spark, documents, replace(ORDER_FEED, timestamp_formats=formats)
    )
    assert [row["pos_orders"][0]["opened_date"] for row in accepted] == [
        EXPECTED_TIMESTAMP
    ] * 3
    assert rejected["reason"] == "$.openedDate does not fit timestamp_ntz"


def test_invalid_structure_is_rejected_with_payload_preserved(spark):
    reasons = {
        "null": "$ is not an object",
        "[{}]": "$ is not an object",
        '{"checks": {}}': "$.checks is not an array",
        '{"guid": 1.5, "checks": "none"}': "$.checks is not an array",
        '{"checks": [{}, null]}': "$.checks[1] is not an object",
        '{"checks": [{"selections": 0}]}': "$.checks[0].selections is not an array",
        '{"checks": [{"selections": [[]]}]}': "$.checks[0].selections[0] is not an object",
        '{"server": ""}': "$.server is not an object",
    }
    records = parse_records(spark, f"[{','.join(reasons)}]")
    assert [row["reason"] for row in records] == list(reasons.values())
    assert [json.loads(row["payload"]) for row in records] == [
        json.loads(text) for text in reasons
    ]
    assert {row["guid"] for row in records} == {None}


def test_missing_children_and_rejected_documents_produce_no_rows(spark):
    documents = [
        {"guid": "missing"},
        {"guid": "null", "checks": None},
        {
            "guid": "mixed",
            "checks": [{"guid": "c1"}, {"guid": "c2", "selections": [{}]}],
        },
        make_order_document("refused", 10, "ten"),
    ]
    tables = build_feed_rows(
        make_dataframe(spark, "order_pages", make_pages(1, documents, [])),
        ORDER_FEED,
        ORDER_FEED.levels,
    )
    assert values(tables["pos_orders"], "order_id") == [
        ("missing",),
        ("mixed",),
        ("null",),
    ]
    assert values(tables["order_checks"], "order_id", "check_id") == [
        ("mixed", "c1"),
        ("mixed", "c2"),
    ]
    assert values(tables["order_check_selections"], "selection_id", "check_id") == [
        (None, "c2")
    ]


def test_rosters_are_enriched_with_location_and_jobs_are_exploded(spark):
    jobs = [{"guid": "cook", "externalId": "7", "employee_id": "ignored"}, {}]
    rosters = [
        make_response(1, [{"guid": "ann", "jobReferences": jobs}]),
        make_response(2, [{"guid": "bob"}], location_id="unlisted"),
    ]
    responses = make_dataframe(spark, "employee_responses", rosters)
    locations = [LOCATION]
    tables = build_feed_rows(
        responses,
        EMPLOYEE_FEED,
        EMPLOYEE_FEED.levels,
        make_dataframe(spark, "locations", locations),
    )
    assert values(
        tables["employees"], "employee_id", "restaurant_external_id", "restaurant_name"
    ) == [
        ("ann", "north", "Corner Mart"),
        ("bob", "unlisted", None),
    ]
    assert values(tables["employee_jobs"], "employee_id", "job_id", "external_id") == [
        ("ann", None, None),
        ("ann", "cook", "7"),
    ]


def test_nested_modifiers_are_flattened_to_any_depth(spark):
    depth, modifiers = 24, []
    for _ in range(depth):
        modifiers = [
            "not an object",
            {"guid": "m", "price": 0.005, "modifiers": modifiers},
        ]
    document = {"checks": [{}, {"selections": [{"guid": "s", "modifiers": modifiers}]}]}
    tree = build_modifier_tree(
        make_dataframe(spark, "order_pages", make_pages(1, [document], []))
    )
    assert values(tree, "depth", "path", "selection_id", "subtree_price") == [
        (level, "2.1" + ".2" * level, "s", Decimal("0.01") * (depth + 1 - level))
        for level in range(1, depth + 1)
    ]
