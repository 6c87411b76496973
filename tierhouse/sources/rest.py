"""Parallel ingestion from a REST API with `limit`/`offset` pagination.

A scan returns its call log in the schema of the `api_responses` feed, so downstream code handles
live and recorded calls the same way.
"""

from __future__ import annotations

import itertools
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tierhouse.functions.columns import build_schema
from tierhouse.session import materialize
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.sources.pages import MIN_ERROR_STATUS, MAX_ATTEMPTS, PAGE_KEYS

# Serialize this module with the task so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends a request with a timeout and returns (status, body). Raises OSError if there is no response.
Transport = Callable[[urllib.request.Request, float], tuple[int, str]]


def send_over_http(
    request: urllib.request.Request, timeout_seconds: float
) -> tuple[int, str]:
    try:
        response = urllib.request.urlopen(request, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Route:
    """Request configuration for an endpoint. If `paged` is false, it is fetched once with only its `params`.

    For paginated routes, `limit` in `params` overrides the page size and `offset` sets the starting record.
    """

    path: str
    method: str = "GET"
    params: Mapping[str, object] = field(default_factory=dict)
    paged: bool = True


@dataclass(frozen=True)
class RestService:
    """Connection, pagination and retry settings for a REST API.

    Attributes:
        base_url: URL prefix for each route's path.
        token: Bearer token. Never exposed in tables, logs or query plans.
        page_size: The `limit` per request, unless the route overrides it. The API may return fewer records.
        lanes: Number of concurrent tasks per endpoint.
        timeout_seconds: Request timeout.
        attempts: Maximum number of attempts per page.
        backoff_seconds: Initial and maximum delay for exponential backoff. The delay doubles after each retry.
        transport: Function used to send requests.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    page_size: int = 1000
    lanes: int = 8
    timeout_seconds: float = 30
    attempts: int = MAX_ATTEMPTS
    backoff_seconds: tuple[float, float] = (2, 10)
    transport: Transport = send_over_http


def scan(
    spark: SparkSession,
    service: RestService,
    routes: Mapping[str, Route],
    run_date: date,
) -> DataFrame:
    """Fetch all pages of the given routes and return one row per API call.

    The page count is unknown, so task `i` of `n` fetches pages `i, i + n, ...` until a response is empty or
    retries are exhausted. After a partial page, the task requests the remaining records. The call log is
    materialized so that later actions don't call the API again. A retried Spark task repeats its requests, so
    routes should be free of side effects.
    """
    task_args = [
        (endpoint, route, task_index)
        for endpoint, route in routes.items()
        for task_index in range(service.lanes if route.paged else 1)
    ]
    if not task_args:
        raise ValueError("there is no endpoint to scan")

    def fetch_pages(task: dict) -> Iterator[list[dict]]:
        for calls in paginate_lane(service, *task_args[task["id"]]):
            yield [{**call, LOAD_DATE: run_date} for call in calls]

    return materialize(
        _fetch_call_log(
            spark.range(len(task_args), numPartitions=len(task_args)), fetch_pages
        )
    )


def _fetch_call_log(
    tasks: DataFrame, fetch_pages: Callable[[dict], Iterator[list[dict]]]
) -> DataFrame:
    schema = build_schema({**FEEDS["api_responses"], LOAD_DATE: "date"})
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                for calls in fetch_pages(task):
                    yield pa.RecordBatch.from_pylist(calls, arrow_schema)

    return tasks.mapInArrow(fetch_partition, schema).withColumn(
        "request_id", F.xxhash64(*PAGE_KEYS, "attempt")
    )


def paginate_lane(
    service: RestService, endpoint: str, route: Route, task_index: int
) -> Iterator[list[dict]]:
    """Fetch the pages assigned to one task, yielding the logged attempts for each request."""
    page_size = int(route.params.get("limit", service.page_size))
    first_offset = int(route.params.get("offset", 0))
    if page_size < 1:
        raise ValueError(f"endpoint {endpoint} needs a limit of at least 1")
    previous_body = None
    for page in itertools.count(task_index, service.lanes):
        offset, end_offset = (
            first_offset + page * page_size,
            first_offset + (page + 1) * page_size,
        )
        while offset < end_offset:
            calls, record_count = _fetch_page(
                service, _build_request(service, route, offset, end_offset - offset)
            )
            if record_count and calls[-1]["body"] == previous_body:
                raise ValueError(
                    f"endpoint {endpoint} ignores the offset; configure it as not paged"
                )
            yield [
                {**call, "endpoint": endpoint, "page_offset": offset} for call in calls
            ]
            if not (record_count and route.paged):
                return
            previous_body, offset = calls[-1]["body"], offset + record_count


def _build_request(
    service: RestService, route: Route, offset: int, limit: int
) -> urllib.request.Request:
    pagination_params = {"limit": limit, "offset": offset} if route.paged else {}
    query = urlencode({**route.params, **pagination_params}, doseq=True)
    url = service.base_url + route.path + (f"?{query}" if query else "")
    request = urllib.request.Request(
        url, headers={"Content-Type": "application/json"}, method=route.method
    )
    if service.token:
        # Don't forward the token on redirects, which may point to another host.
        request.add_unredirected_header("Authorization", f"Bearer {service.token}")
    return request


def _fetch_page(
    service: RestService, request: urllib.request.Request
) -> tuple[list[dict], int]:
    """Fetch a page with retries, returning the logged attempts and the last response's record count."""
    calls = []
    delay, max_delay = service.backoff_seconds
    for attempt in range(1, service.attempts + 1):
        if calls:
            time.sleep(delay)
            delay = min(2 * delay, max_delay)
        calls.append({"attempt": attempt, **_send_request(service, request)})
        document = _parse_response(calls[-1])
        if document is not None:
            payload = (
                document.get("data", document)
                if isinstance(document, dict)
                else document
            )
            return calls, (
                len(payload) if isinstance(payload, list) else int(bool(payload))
            )
    return calls, 0


def _send_request(service: RestService, request: urllib.request.Request) -> dict:
    requested_at = datetime.now(UTC)
    start_time = time.monotonic()
    try:
        status, body = service.transport(request, service.timeout_seconds)
    except (OSError, HTTPException):
        status = body = None
    elapsed_ms = int(1000 * (time.monotonic() - start_time))
    return {
        "requested_at": requested_at,
        "http_status": status,
        "elapsed_ms": elapsed_ms,
        "body": body,
    }


def _parse_response(call: dict) -> list | dict | None:
    """Return the response body as a parsed JSON array or object, or None if the call was unsuccessful."""
    if call["http_status"] is None or call["http_status"] >= MIN_ERROR_STATUS:
        return None
    try:
        document = json.loads(call["body"] or "")
    except ValueError:
        return None
    return document if isinstance(document, (list, dict)) else None
