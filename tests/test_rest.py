"""Tests for the live REST scan and ingestion, using an in-process fake service with no network access."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from importlib import resources
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from tests.archives import D1, D2, make_api_call_row, write_archive
from tests.comparison import assert_rows
from tierhouse.jobs.service import rest_live_scan
from tierhouse.plans.extraction import ExtractionFailed, extract, find_scans
from tierhouse.plans.intake import extract_and_load, run_ingestion
from tierhouse.plans.service_config import ServiceConfig
from tierhouse.quality.actions import QualityGate, quarantine_table
from tierhouse.sources import rest
from tierhouse.sources.rest import RestService, Route

# Dummy token for tests only.
TOKEN = "not-a-real-token"
ORDERS_ROUTE = {"orders": Route("/v1/orders", params={"region": "sul"})}


def make_fake_service(
    records: dict[str, list], failures: dict[int, list] | None = None, most: int = 1000
) -> RestService:
    """Serve `records` by endpoint, up to `most` per page. `failures` maps offsets to responses to return first."""
    pending = {
        offset: list(responses) for offset, responses in (failures or {}).items()
    }

    def transport(request, timeout_seconds):
        url = urlsplit(request.full_url)
        query = dict(parse_qsl(url.query))
        offset = int(query.get("offset", 0))
        limit = min(most, int(query.get("limit", 1000)))
        if (
            request.get_header("Authorization") != f"Bearer {TOKEN}"
            or timeout_seconds != 30
        ):
            return 401, "{}"
        if pending.get(offset):
            if (response := pending[offset].pop(0)) is None:
                raise TimeoutError
            return response
        if (endpoint_records := records.get(url.path.removeprefix("/v1/"))) is None:
            return 404, "{}"
        return 200, json.dumps({"data": endpoint_records[offset : offset + limit]})

    return RestService(
        "https://shop.invalid",
        TOKEN,
        page_size=5,
        lanes=3,
        backoff_seconds=(0, 0),
        transport=transport,
    )


def make_order_records(count: int) -> dict[str, list[dict]]:
    return {"orders": [{"id": order_id} for order_id in range(count)]}


@pytest.mark.parametrize("count", [15, 37])
def test_scan_fetches_each_record_once_after_retries(spark, count):
    failures = {5: [None, (200, '{"data":[')], 10: [(503, "<html></html>")]}
    calls_df = rest.scan(
        spark, make_fake_service(make_order_records(count), failures), ORDERS_ROUTE, D1
    )
    assert_rows(
        extract(find_scans(calls_df)),
        [(order_id, "orders") for order_id in range(count)],
    )
    assert_rows(
        calls_df.filter("page_offset = 5").select("attempt", "http_status"),
        [(1, None), (2, 200), (3, 200)],
    )
    assert TOKEN not in str(calls_df.collect())


def test_scan_fetches_all_records_when_server_caps_page_size(spark):
    service = replace(
        make_fake_service(make_order_records(5000), most=130), page_size=1000
    )
    (scan,) = find_scans(rest.scan(spark, service, ORDERS_ROUTE, D1))
    assert_rows(
        scan.verbatim({"id": "bigint"}), [(order_id,) for order_id in range(5000)]
    )


def test_route_overrides_limit_and_start_offset(spark):
    routes = {"orders": Route("/v1/orders", params={"limit": 8, "offset": 3})}
    calls_df = rest.scan(
        spark, replace(make_fake_service(make_order_records(19)), lanes=1), routes, D1
    )
    assert_rows(calls_df.select("page_offset"), [(3,), (11,), (19,)])
    assert_rows(
        extract(find_scans(calls_df)).select("id"),
        [(order_id,) for order_id in range(3, 19)],
    )


def test_replay_returns_recorded_responses_and_reports_failed_pages(spark, tmp_path):
    recorded = [
        (0, 1, 200, '[{"id":1},{"id":2}]'),
        (0, 2, 200, '[{"id":"after the answer"}]'),
        (2, 1, None, None),
        (2, 2, 200, '{"data":['),
        (2, 3, 200, '{"data":{"id":3}}'),
        *((3, attempt, 503, "{}") for attempt in (1, 2, 3)),
        (3, 4, 200, '[{"id":"too late"}]'),
        (9, 2, 200, "[]"),
    ]
    calls = [
        make_api_call_row(index, D1, "orders", *values)
        for index, values in enumerate(recorded)
    ]
    expected = [
        (0, True, 1, 1, '{"id":1}'),
        (0, True, 1, 2, '{"id":2}'),
        (2, True, 3, 1, '{"id":3}'),
    ]
    expected += [(3, False, 3, None, None), (9, True, 2, None, None)]
    result_df = rest_live_scan(spark, write_archive(tmp_path, api_responses=calls))
    assert_rows(result_df, [("orders", D1, *row) for row in expected])


def test_replay_reads_all_pages_without_python_tasks(spark, tmp_path, capsys):
    calls = [
        make_api_call_row(0, D1, "orders", 0, 1, 200, '[{"id":1}]'),
        make_api_call_row(1, D1, "orders", 1, 4, 200, '[{"id":"too late"}]'),
    ]
    result_df = rest_live_scan(spark, write_archive(tmp_path, api_responses=calls))
    assert_rows(
        result_df,
        [
            ("orders", D1, 0, True, 1, 1, '{"id":1}'),
            ("orders", D1, 1, False, 3, None, None),
        ],
    )
    result_df.explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_exhausted_retries_fail_extraction_and_leave_table_unchanged(spark, warehouse):
    table = warehouse.find("bronze", "orders")
    assert extract_and_load(lambda: spark.range(2), table) == 2
    calls_df = rest.scan(
        spark,
        make_fake_service(make_order_records(20), {5: [(500, "{}")] * 3}),
        ORDERS_ROUTE,
        D1,
    )
    with pytest.raises(ExtractionFailed, match="orders"):
        extract_and_load(lambda: extract(find_scans(calls_df)), table)
    assert extract_and_load(lambda: spark.range(1), table, append=True) == 3


def test_unpaginated_endpoint_is_called_once(spark):
    routes = {"orders": Route("/v1/orders", params={"limit": 7}, paged=False)}
    calls_df = rest.scan(spark, make_fake_service(make_order_records(20)), routes, D1)
    assert (calls_df.count(), extract(find_scans(calls_df)).count()) == (1, 7)


def test_scan_raises_when_service_ignores_offset(spark):
    service = replace(
        make_fake_service({}), transport=lambda request, timeout: (200, '[{"id":1}]')
    )
    with pytest.raises(Exception, match="ignores the offset"):
        rest.scan(spark, service, ORDERS_ROUTE, D1)


def test_retries_use_capped_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(rest.time, "sleep", delays.append)
    service = RestService(
        "https://shop.invalid", attempts=5, transport=lambda request, timeout: (429, "")
    )
    (calls,) = rest.paginate_lane(service, "orders", ORDERS_ROUTE["orders"], 0)
    assert (len(calls), delays) == (5, [2, 4, 8, 10])


def test_http_error_is_returned_as_status_and_body(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO("indisponível".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert rest.send_over_http(urllib.request.Request("https://shop.invalid"), 30) == (
        503,
        "indisponível",
    )


def test_token_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.setenv("TIERHOUSE_SERVICE_TOKEN", TOKEN)
    config = ServiceConfig.from_toml(
        (resources.files("tierhouse.plans") / "service.toml").read_text()
    )
    assert config.service.token == TOKEN and TOKEN not in repr(config)


def test_ingestion_filters_quarantines_and_continues_after_endpoint_failure(warehouse):
    default_config = ServiceConfig.default()
    endpoints = {
        **default_config.endpoints,
        "orders": replace(default_config.endpoints["orders"], append=True),
    }
    orders_by_day = {
        D1: [
            {"id": 1, "customer_id": 7, "total": 5, "status": "completed", "points": 1},
            {
                "id": 2,
                "customer_id": 7,
                "total": -5,
                "status": "completed",
                "points": 2,
            },
            {"id": 3, "customer_id": 7, "total": 5, "status": "pending"},
        ],
        D2: [
            {
                "id": 4,
                "customer_id": 7,
                "total": 0.5,
                "status": "completed",
                "points": {"kind": "gold"},
            }
        ],
    }
    for day, orders in orders_by_day.items():
        config = ServiceConfig(
            make_fake_service({"orders": orders}), endpoints, QualityGate("quarantine")
        )
        with pytest.raises(ExceptionGroup) as exc_info:
            run_ingestion(warehouse, config, day)
        assert exc_info.group_contains(ExtractionFailed, match="customers")

    published_df = (
        warehouse.find("bronze", "orders")
        .read()
        .select("order_id", "order_amount", F.to_json("points"))
    )
    assert_rows(published_df, [(1, 5.0, "1"), (4, 0.5, '{"kind":"gold"}')])
    quarantined_df = quarantine_table(warehouse, "orders").read()
    assert_rows(
        quarantined_df.select("order_id", "broken_rules"),
        [(2, "is_numeric:order_amount")],
    )
    assert not warehouse.find("bronze", "customers").exists()


@pytest.mark.parametrize("enabled", [True, False])
def test_timestamp_formats_and_report_table_are_configurable(warehouse, enabled):
    config = ServiceConfig.from_toml(f"""
        service = {{ base_url = "" }}
        report = {{ enabled = {json.dumps(enabled)}, output_table = "checks" }}
        [endpoints.orders]
        route = {{ path = "/v1/orders" }}
        target_table = "orders"
        rules = [{{ check_type = "not_null", column = "paid" }}]
        times = {{ include = ["paid"], exclude = ["lifetime_value"], formats = ["dd/MM/yyyy"] }}
    """)
    orders = [
        {
            "order_date": "03/01/1970",
            "paid": "1970-01-01T00:01:00Z",
            "lifetime_value": 7,
        }
    ]
    run_ingestion(
        warehouse, replace(config, service=make_fake_service({"orders": orders})), D1
    )
    bronze_df = warehouse.find("bronze", "orders").read()
    assert_rows(
        bronze_df.selectExpr("bigint(order_date)", "bigint(paid)", "lifetime_value"),
        [(2 * 86_400, 60, 7)],
    )
    assert warehouse.find("bronze", "checks").exists() == enabled
    assert not warehouse.find("bronze", "data_quality_report").exists()
