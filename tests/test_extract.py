"""Tests for API extraction. No network is used; URLs, secrets and tokens are fake."""

from __future__ import annotations

import io
import json
from dataclasses import asdict, replace
from datetime import UTC, date, datetime
from functools import partial
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse
from urllib.request import Request
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import broadcast, length

from tests.support import (
    LOCATION,
    make_dataframe,
    make_pages,
    values,
    write_input_tables,
)
from tillhouse import cli
from tillhouse.feeds import ALL_FEEDS, EMPLOYEE_FEED, ORDER_FEED, TIME_ENTRY_FEED
from tillhouse.rules import DayRange
from tillhouse.sources import api
from tillhouse.sources.api import (
    ApiClient,
    ApiSettings,
    BatchRequest,
    PaginationLimitExceeded,
    LoginFailed,
)
from tillhouse.sources.extract import extract
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.windows import build_request_windows

SECRET = "made-up-secret"
SETTINGS = ApiSettings(
    login_url="https://pos.invalid/login",
    feed_urls={feed.name: f"https://pos.invalid/{feed.name}" for feed in ALL_FEEDS},
    location_header="Shop",
    credentials={"clientSecret": SECRET},
    retry_delay_seconds=0,
)
LOGIN_RESPONSE = (200, '{"token": {"accessToken": "made-up-token"}}')
DAY = DayRange(date(2025, 11, 3), date(2025, 11, 3))


def fetched(*responses, paged=True, batches=1, **settings):
    """Run the client against stubbed responses and return each row's (attempt, page, status)."""
    response_iter = iter(responses)
    client = ApiClient(
        replace(SETTINGS, **settings), lambda request: next(response_iter)
    )
    requests = [
        BatchRequest(n, "orders", paged, "north", DAY.first, (), 1)
        for n in range(batches)
    ]
    result = [
        (row["attempt"], row["page"], row["status"]) for row in client.fetch(requests)
    ]
    assert next(response_iter, None) is None
    return result


def test_pagination_stops_at_first_empty_page():
    responses = [LOGIN_RESPONSE, (200, "[1, 2]"), (200, "[3]"), (200, "[]")]
    assert fetched(*responses) == [(1, 1, 200), (1, 2, 200), (1, 3, 200)]
    assert fetched(LOGIN_RESPONSE, (200, "[1]"), paged=False) == [(1, 1, 200)]


def test_failed_attempt_is_retried_once_from_first_page():
    responses = [LOGIN_RESPONSE, (200, "[1]"), (429, "[]"), (200, '{"error": "busy"}')]
    assert fetched(*responses) == [(1, 1, 200), (1, 2, 429), (2, 1, 200)]


def test_failed_batches_share_one_retry_delay(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(api, "time", SimpleNamespace(sleep=sleep_calls.append))
    responses = [LOGIN_RESPONSE, (503, None), (503, None), (200, "[]"), (200, "[]")]
    assert fetched(*responses, batches=2) == [
        (1, 1, 503),
        (1, 1, 503),
        (2, 1, 200),
        (2, 1, 200),
    ]
    assert len(sleep_calls) == 1


def test_expired_token_is_refreshed_without_consuming_retry():
    assert fetched(LOGIN_RESPONSE, (401, None), LOGIN_RESPONSE, (200, "[]")) == [
        (1, 1, 200)
    ]


def test_pagination_continues_while_feed_returns_new_content():
    responses = [(200, f"[{page // 2}]") for page in range(100_001)]
    assert fetched(LOGIN_RESPONSE, *responses, (200, "[]"))[-1] == (1, 100_002, 200)


def test_pagination_raises_on_cycle_or_page_limit():
    with pytest.raises(PaginationLimitExceeded, match="orders of north"):
        fetched(LOGIN_RESPONSE, *[(200, "[1]"), (200, "[2]")] * 100)
    with pytest.raises(PaginationLimitExceeded, match="page 3"):
        fetched(LOGIN_RESPONSE, *[(200, f"[{page}]") for page in range(9)], max_pages=2)


def test_failed_login_raises_without_leaking_secrets():
    with pytest.raises(LoginFailed) as exc_info:
        fetched((403, f"bad secret {SECRET}"), (200, '{"token": {}}'))
    assert SECRET not in f"{exc_info.value} {SETTINGS}"


def test_transport_decodes_response_body_as_utf8(monkeypatch):
    response = addinfourl(io.BytesIO('["맵게"]'.encode()), {}, SETTINGS.login_url, 200)
    monkeypatch.setattr(api, "urlopen", lambda request, timeout: response)
    assert api.http_transport(Request(SETTINGS.login_url)) == (200, '["맵게"]')


def test_transport_returns_http_and_connection_errors_as_responses(monkeypatch):
    errors = iter(
        [HTTPError("", 503, "", None, io.BytesIO(b"busy")), URLError("no route")]
    )

    def raise_next_error(request, timeout):
        raise next(errors)

    monkeypatch.setattr(api, "urlopen", raise_next_error)
    assert api.http_transport(Request(SETTINGS.login_url)) == (503, "busy")
    assert api.http_transport(Request(SETTINGS.login_url)) == (
        api.STATUS_NO_RESPONSE,
        None,
    )


def test_request_window_spans_calendar_day_at_extract_offset(spark):
    locations = make_dataframe(spark, "locations", [LOCATION])
    for offset, start in (
        (4, datetime(2025, 11, 2, 20)),
        (-7, datetime(2025, 11, 3, 7)),
    ):
        windows = build_request_windows(locations, DAY, [ORDER_FEED], offset)
        assert values(windows, "window_start", "window_end") == [
            (start, start.replace(day=start.day + 1))
        ]


def make_echo_transport(failing_location=None):
    """Build a fake transport that echoes the query parameters and partition ID as one document."""

    def handle_request(request):
        url = urlparse(request.full_url)
        location = request.get_header("Shop")
        if url.path == "/login":
            return (
                LOGIN_RESPONSE
                if json.loads(request.data) == {"clientSecret": SECRET}
                else (403, None)
            )
        if request.get_header("Authorization") != "Bearer made-up-token":
            return 401, None
        query = {key: value for key, (value,) in parse_qs(url.query).items()}
        if location == failing_location:
            return 500, "down"
        if query.get("page") == "2":
            return 200, "[]"
        return 200, json.dumps(
            [{"query": query, "tasks": TaskContext.get().partitionId()}]
        )

    return handle_request


def test_requests_include_window_params_and_run_in_two_partitions(spark, tmp_path):
    locations = make_dataframe(
        spark, "locations", [{"external_id": str(n)} for n in range(12)]
    )
    landing = LandingZone(spark, tmp_path)
    batches = extract(
        locations, DAY, SETTINGS, landing, ALL_FEEDS, make_echo_transport()
    )
    assert values(batches, "attempt", "failure") == [(1, None)] * 36

    def read_documents(feed):
        return [
            doc
            for (body,) in values(landing.responses(feed), "body")
            for doc in json.loads(body)
        ]

    window_params = {
        "startDate": "2025-11-03T00:00:00.000+0400",
        "endDate": "2025-11-03T23:59:59.999+0400",
    }
    assert read_documents(ORDER_FEED)[0]["query"] == {**window_params, "page": "1"}
    assert read_documents(TIME_ENTRY_FEED)[0]["query"] == window_params
    assert read_documents(EMPLOYEE_FEED)[0]["query"] == {}
    assert {doc["tasks"] for doc in read_documents(ORDER_FEED)} == {0, 1}


def test_extract_rerun_fetches_only_failed_batches(spark, tmp_path):
    locations = make_dataframe(
        spark, "locations", [{"external_id": "up"}, {"external_id": "down"}]
    )
    landing = LandingZone(spark, tmp_path)

    def run_extract(failing_location):
        batches = extract(
            locations,
            DAY,
            SETTINGS,
            landing,
            [ORDER_FEED],
            make_echo_transport(failing_location),
        )
        return values(batches, "location_id", "attempt", "failure")

    assert run_extract("down") == [("down", 2, "page 1: status 500"), ("up", 1, None)]
    assert run_extract("up") == [("down", 3, None), ("up", 1, None)]


def test_extract_rerun_plans_from_stored_record_counts(spark, tmp_path):
    locations = make_dataframe(spark, "locations", [LOCATION])
    landing = LandingZone(spark, tmp_path)
    extract(locations, DAY, SETTINGS, landing, [ORDER_FEED], make_echo_transport())
    # The bodies are corrupted on purpose, so that parsing one would fail its batch.
    corrupted = LandingZone(spark, tmp_path / "spoiled")
    corrupted.add(
        landing.record_counts(ORDER_FEED).selectExpr("*", "'[cut' AS body"), ORDER_FEED
    )
    batches = extract(
        locations, DAY, SETTINGS, corrupted, [ORDER_FEED], make_echo_transport("north")
    )
    assert values(batches, "attempt", "failure") == [(1, None)]
    assert all(
        '"record_count"' in file.read_text()
        for file in tmp_path.glob("orders/*/*.json")
    )


def test_extract_skips_incomplete_days_and_uses_fetch_date_for_roster(spark, tmp_path):
    locations = make_dataframe(spark, "locations", [LOCATION])
    landing = LandingZone(spark, tmp_path)
    days = DAY._replace(last=date(2025, 11, 9))
    now = datetime(2025, 11, 4, 20, tzinfo=UTC)
    feeds = [ORDER_FEED, EMPLOYEE_FEED]
    batches = extract(
        locations, days, SETTINGS, landing, feeds, make_echo_transport(), now=now
    )
    requested = [
        (feed, day.day) for feed, day in values(batches, "feed", "extract_date")
    ]
    assert requested == [("employees", 5), ("orders", 3), ("orders", 4)]


def test_cli_exits_with_error_until_all_batches_succeed(tmp_path, spark, monkeypatch):
    settings_path = tmp_path / "api.json"
    input_dir = write_input_tables(tmp_path, locations=[LOCATION])
    settings_path.write_text(json.dumps(asdict(SETTINGS)))
    command = (
        f"extract --data {input_dir} --landing {tmp_path}/landing --api {settings_path}"
    )

    def run_cli(failing_location):
        monkeypatch.setattr(
            cli,
            "extract",
            partial(extract, transport=make_echo_transport(failing_location)),
        )
        cli.main(f"{command} --first-day 2024-01-01 --last-day 2024-01-01".split())

    with pytest.raises(SystemExit, match="2 batches failed"):
        run_cli("north")
    run_cli(None)


def test_large_daily_partition_is_split_across_files_regardless_of_compressibility(
    spark, tmp_path
):
    # Synthetic data: 100 pages for a single day, each about 1 MB of spaces.
    metadata_df = make_dataframe(spark, "order_pages", make_pages(1, [])).drop(
        "response_id", "page", "body"
    )
    pages_df = spark.range(100).selectExpr(
        "id AS response_id",
        "int(id) + 1 AS page",
        "repeat(' ', 1000000 + int(id)) AS body",
    )
    landing = LandingZone(spark, tmp_path)
    landing.add(pages_df.crossJoin(broadcast(metadata_df)), ORDER_FEED)

    landed_df = landing.responses(ORDER_FEED).withColumn("length", length("body"))
    assert set(values(landed_df, "page", "length")) == {
        (n + 1, 10**6 + n) for n in range(100)
    }
    assert landed_df.count() == 100
    assert max(file.stat().st_size for file in tmp_path.rglob("*.json")) < 50 * 10**6
