"""Tests that API record values are preserved through intermediate storage and table writes, using synthetic data."""

from __future__ import annotations

from tests.archives import D1, D2, D3, D4, make_api_call_row, write_archive
from tests.comparison import assert_rows
from tierhouse import cli
from tierhouse.jobs import service


def write_response_archive(folder, **bodies: str) -> str:
    calls = [
        make_api_call_row(index, D1, endpoint, 0, 1, 200, body)
        for index, (endpoint, body) in enumerate(bodies.items())
    ]
    return write_archive(folder, api_responses=calls)


def test_fractional_id_becomes_null_without_affecting_other_ids(spark, tmp_path):
    folder = write_response_archive(
        tmp_path, customers='[{"id":1},{"id":2},{"id":1.5}]'
    )
    assert_rows(service.api_extract(spark, folder).select("id"), [(1,), (2,), (None,)])
    assert_rows(
        service.api_route_to_tables(spark, folder).select("customer_id"),
        [(1,), (2,), (None,)],
    )


def test_deduplication_distinguishes_ids_beyond_double_precision(spark, tmp_path):
    records = [
        f'{{"id":{record_id},"name":"Ana"}}'
        for record_id in (2**53, 2**53 + 1, "1.5", "1.50")
    ]
    folder = write_response_archive(tmp_path, customers=f"[{','.join(records)}]")
    assert_rows(
        service.api_extract_and_load(spark, folder).select("rows_extracted"), [(3,)]
    )
    assert_rows(
        service.api_ingest_validated(spark, folder),
        [("customers", D1, 3, 0, 0, "PASS")],
    )


def test_field_is_preserved_when_name_casing_differs_across_endpoints(spark, tmp_path):
    folder = write_response_archive(
        tmp_path,
        customers='[{"Order_Date":"1970-01-03"}]',
        orders='[{"order_date":"1970-01-02"}]',
    )
    extracted_df = service.api_extract(spark, folder).selectExpr(
        "_source_table", "bigint(order_date)"
    )
    assert_rows(extracted_df, [("customers", None), ("orders", 86_400)])


def test_large_number_types_are_inferred_from_literal_syntax(spark, tmp_path):
    digits = str(10**40)
    folder = write_response_archive(
        tmp_path,
        orders=f'[{{"a":{10**20}.0,"b":-{digits},"c\\"{digits}":"{digits}","d":{digits}e1}}]',
    )
    expected = [
        ("a", "number"),
        ("b", "integer"),
        (f'c"{digits}', "string"),
        ("d", "number"),
    ]
    assert_rows(
        service.json_infer_schema(spark, folder).select("field", "inferred_type"),
        expected,
    )


def test_custom_config_controls_datetime_parsing(spark, tmp_path):
    customers = [
        '{"id":1,"created_at":"02/01/1970","birth_date":"31/02/1970"}',
        '{"id":1,"created_at":"1970-01-01T21:00:00-03:00","birth_date":"01/01/0000"}',
        '{"id":"2","created_at":"2/1/1970"}',
    ]
    orders = [
        '{"id":3,"Delivery_Time":"02/01/1970","delivery_time":"1970-01-05"}',
        '{"id":4,"Delivery_Time":7}',
    ]
    folder = write_response_archive(
        tmp_path,
        customers=f"[{','.join(customers)}]",
        orders=f"[{','.join(orders)}]",
        other="[{}]",
    )
    stored_df = service.api_configured_intake(spark, folder)
    expected = [
        (1, 86_400, None, None),
        (None, None, None, None),
        (3, None, None, "02/01/1970"),
        (4, None, None, None),
    ]
    assert_rows(
        stored_df.selectExpr("id", "bigint(created_at)", "birth_date", "delivery_text"),
        expected,
    )


def test_intake_appends_recorded_daily_batches_with_minimal_config(warehouse, tmp_path):
    bodies = {
        D1: '[{"kind":1}]',
        D2: '[{"Kind":"a"}]',
        D3: '[{"Kind":"b"}]',
        D4: '[{"kind":"c"}]',
    }
    calls = [
        make_api_call_row(index, day, "notes", 0, 1, 200, bodies[day])
        for index, day in enumerate(bodies)
    ]
    log_path = f"{write_archive(tmp_path, api_responses=calls)}/api_responses.parquet"
    (config_path := tmp_path / "own.toml").write_text("endpoints.notes.append = true")
    cli.main(
        ["intake", str(config_path), "--root", warehouse.root, "--recorded", log_path]
    )
    stored_df = (
        warehouse.find("bronze", "notes")
        .read()
        .selectExpr("load_dt", "string(kind)", "string(Kind_)")
    )
    assert_rows(
        stored_df, [(D1, "1", None), (D2, None, "a"), (D3, None, "b"), (D4, "c", None)]
    )
