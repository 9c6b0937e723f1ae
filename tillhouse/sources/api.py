"""HTTP client for extraction, run inside Spark tasks.

This module uses only the standard library and is shipped to executors with the task. Secrets and
bodies are never logged or included in error messages.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from hashlib import sha256
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from tillhouse.functions.json_arrays import split_json_array

# Sentinel HTTP status recorded when no response was received.
STATUS_NO_RESPONSE = 0

# Sentinel record count for an error response or a body that is not a complete JSON array.
STATUS_UNUSABLE = -1

# Pagination is considered stuck after this many consecutive pages duplicate earlier ones.
_MAX_STALE_PAGES = 100

# Sends a request and returns the response status and body.
Transport = Callable[[Request], tuple[int, str | None]]


class LoginFailed(RuntimeError):
    """The API did not issue an access token."""


class PaginationLimitExceeded(RuntimeError):
    """A paginated feed keeps returning duplicate pages or exceeds the configured page limit."""


def http_transport(
    request: Request, timeout_seconds: float = 120
) -> tuple[int, str | None]:
    """Send an HTTP request. Errors are returned as ordinary responses so they get recorded."""
    try:
        try:
            response = urlopen(request, timeout=timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return STATUS_NO_RESPONSE, None


@dataclass(frozen=True)
class ApiSettings:
    """API endpoints, concurrency limit and retry policy.

    `credentials` is sent as the JSON body of the login request. `feed_urls` maps feed names to
    URLs, and `location_header` names the header that selects a location.
    """

    login_url: str
    feed_urls: Mapping[str, str]
    location_header: str
    credentials: Mapping[str, str] = field(repr=False)
    concurrent_requests: int = 2
    retries: int = 1
    retry_delay_seconds: float = 600
    # If set, a batch with more non-empty pages than this raises `PaginationLimitExceeded`.
    max_pages: int | None = None


class BatchRequest(NamedTuple):
    """Request parameters and attempt number for one batch."""

    batch_id: int
    feed: str
    paged: bool
    location_id: str
    extract_date: date
    query: Iterable[tuple[str, str]]
    attempt: int


def _parse_response(status: int, body: str | None) -> object:
    """Return the parsed JSON body of a successful response, or None."""
    try:
        return json.loads(body) if status == HTTPStatus.OK and body else None
    except (ValueError, RecursionError):
        return None


class ApiClient:
    """Sends API requests sequentially, reusing one access token."""

    def __init__(self, settings: ApiSettings, transport: Transport):
        self._settings = settings
        self._transport = transport
        self._token: str | None = None

    def fetch(self, batches: Iterable[BatchRequest]) -> Iterator[dict[str, object]]:
        """Fetch the batches and yield one record per response.

        Failed batches are retried from their first page after the others finish, so an outage
        costs one retry delay rather than one per batch.
        """
        for retry in range(self._settings.retries + 1):
            if retry:
                time.sleep(self._settings.retry_delay_seconds)
            failed_batches = []
            for batch in batches:
                if not (yield from self._attempt(batch)):
                    failed_batches.append(batch._replace(attempt=batch.attempt + 1))
            if not failed_batches:
                return
            batches = failed_batches

    def _attempt(self, batch: BatchRequest) -> Generator[dict[str, object], None, bool]:
        """Yield the responses of one attempt, and return whether it is complete."""
        seen_digests: set[bytes] = set()
        stale_pages = 0
        max_pages = self._settings.max_pages
        for page in count(1):
            status, body = self._get(batch, page)
            records = split_json_array(body or "") if status == HTTPStatus.OK else None
            response = {"page": page, "status": status, "body": body}
            response["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
            response["record_count"] = (
                STATUS_UNUSABLE if records is None else len(records)
            )
            yield batch._asdict() | response
            if not (batch.paged and records):
                return records is not None
            digest = sha256(body.encode()).digest()
            stale_pages = stale_pages + 1 if digest in seen_digests else 0
            seen_digests.add(digest)
            if stale_pages >= _MAX_STALE_PAGES or (
                max_pages is not None and page > max_pages
            ):
                batch_label = (
                    f"{batch.feed} of {batch.location_id} for {batch.extract_date}"
                )
                raise PaginationLimitExceeded(
                    f"the pages of {batch_label} show no end at page {page}"
                )

    def _get(self, batch: BatchRequest, page: int) -> tuple[int, str | None]:
        url = self._settings.feed_urls[batch.feed]
        if query := dict(batch.query) | ({"page": page} if batch.paged else {}):
            url += ("&" if "?" in url else "?") + urlencode(query)
        request = Request(
            url, headers={self._settings.location_header: batch.location_id}
        )

        def send() -> tuple[int, str | None]:
            self._token = self._token or self._log_in()
            request.add_unredirected_header("Authorization", f"Bearer {self._token}")
            return self._transport(request)

        status, body = send()
        if status != HTTPStatus.UNAUTHORIZED:
            return status, body
        # Tokens expire during long extracts, so reauthenticate without using up a batch retry.
        self._token = None
        return send()

    def _log_in(self) -> str:
        settings = self._settings
        body = json.dumps(dict(settings.credentials)).encode()
        request = Request(
            settings.login_url, body, {"Content-Type": "application/json"}
        )
        for attempt in range(settings.retries + 1):
            if attempt:
                time.sleep(settings.retry_delay_seconds)
            status, response_body = self._transport(request)
            # Extract the bearer token from the login response.
            match _parse_response(status, response_body):
                case {"token": {"accessToken": str(token)}} if token:
                    return token
        raise LoginFailed(
            f"the login was answered with status {status} and no access token"
        )
