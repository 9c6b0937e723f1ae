"""Test that scans return documents only from valid bodies, complete batches and latest attempts."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests.support import (
    assert_tables_equal,
    make_dataframe,
    make_pages,
    make_response,
    values,
)
from tillhouse.feeds import ORDER_FEED, TIME_ENTRY_FEED
from tillhouse.sources.responses import count_records, raw_reader, scan, typed_reader

# Synthetic response bodies mapped to expected record counts. Most are deliberately invalid (None).
BODIES = {
    "[]": 0,
    " [ ]\n": 0,
    '[1, "two", null, [3], {}]': 5,
    '[{"guid": "a", "guid": "b"}]': 1,
    None: None,
    "": None,
    "null": None,
    '"[1]"': None,
    '{"error": []}': None,
    "<html></html>": None,
    '[{"guid": "a"}': None,
    "[1] trailing": None,
    "[1]]": None,
    "[1],[2]": None,
    "[1],0]": None,
    "[1,]": None,
    "['single']": None,
    "[NaN]": None,
    "[01]": None,
}


def scan_responses(spark, feed, responses):
    return scan(make_dataframe(spark, feed.response_table, responses), raw_reader(feed))


@pytest.mark.parametrize("reader_of", [raw_reader, typed_reader])
def test_two_job_staging_matches_single_plan_output(spark, reader_of):
    bodies = [
        *BODIES,
        '[{"guid": "a", "x": 1e400}]',
        f' [{{"guid": "b"}}, {"7" * 2000}]\r\n',
    ]
    responses_df = make_dataframe(
        spark,
        "time_entry_responses",
        [make_response(n, b) for n, b in enumerate(bodies)] * 2,
    )
    reader = reader_of(TIME_ENTRY_FEED)
    staged_df = reader.stage(responses_df)
    assert_tables_equal(staged_df, reader.documents(responses_df).drop("document"))
    counts = dict(values(staged_df, "batch_id", "record_count"))
    assert list(counts.values()) == [*BODIES.values(), 1, 2]


def test_count_records_accepts_only_well_formed_json_arrays(spark):
    responses = [make_response(n, body) for n, body in enumerate(BODIES)]
    counts_df = count_records(
        make_dataframe(spark, "time_entry_responses", responses), TIME_ENTRY_FEED
    )
    assert values(counts_df, "batch_id", "record_count") == list(
        enumerate(BODIES.values())
    )


def test_pagination_stops_at_first_empty_page_not_at_partial_page(spark):
    result = scan_responses(
        spark, ORDER_FEED, make_pages(1, [1, 2], [3], [4, 5], [], [6, 7, 8], "broken")
    )
    assert values(result.documents, "page", "position") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 2),
    ]
    assert result.failed_batches.isEmpty()


def test_batch_fails_atomically_and_reports_the_reason(spark):
    responses = [
        *make_pages(1, [1], [2]),
        *make_pages(2, [1]),
        make_response(2, [], page=2, status=503),
        *make_pages(3, [1], "[2", []),
        make_response(4, [1], page=1),
        make_response(4, [], page=3),
        make_response(5, [], page=2),
        make_response(6, [], page=0),
        *make_pages(7, [1], []),
    ]
    result = scan_responses(spark, ORDER_FEED, responses)
    assert values(result.documents, "batch_id") == [(7,)]
    assert values(result.failed_batches, "batch_id", "failure") == [
        (1, "page 3: missing"),
        (2, "page 2: status 503"),
        (3, "page 2: body is not a JSON array"),
        (4, "page 2: missing"),
        (5, "page 1: missing"),
        (6, "page 1: missing"),
    ]


def test_latest_attempt_supersedes_earlier_ones_even_if_it_fails(spark):
    paged_responses = [
        *make_pages(1, ["old"], []),
        *make_pages(1, ["new"], [], attempt=2),
        *make_pages(2, ["old"], []),
        *make_pages(2, ["new"], attempt=2),
    ]
    unpaged_responses = [
        make_response(1, ["old"]),
        make_response(1, ["new"], attempt=2),
        make_response(2, ["old"]),
        make_response(2, ["new"], attempt=2, status=500),
    ]
    for feed, responses in (
        (ORDER_FEED, paged_responses),
        (TIME_ENTRY_FEED, unpaged_responses),
    ):
        assert values(
            scan_responses(spark, feed, responses).documents, "batch_id", "payload"
        ) == [(1, '"new"')]


def test_scan_returns_every_element_and_extracts_only_string_guids(spark):
    elements = [
        {"guid": "a", "x": [1.5]},
        {"guid": 7},
        {"guid": {}},
        None,
        "{text",
        [1],
        True,
    ]
    result = scan_responses(spark, TIME_ENTRY_FEED, [make_response(1, elements)])
    rows = values(result.documents, "position", "guid", "payload")
    assert [guid for _, guid, _ in rows] == ["a", *[None] * 6]
    assert [
        json.loads(payload, parse_float=Decimal) for _, _, payload in rows
    ] == elements
