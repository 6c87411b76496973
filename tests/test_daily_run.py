"""Test daily runs from CSV files to the gold layer, including reruns, failures and repairs."""

from __future__ import annotations

from datetime import date

import pytest

from tests.archives import D1, D2
from tests.comparison import assert_rows, collect_row_counts
from tierhouse import cli
from tierhouse.jobs.validation import ORDER_RULES
from tierhouse.plans import bronze, silver
from tierhouse.plans.model import BRANDS, LINES, ORDERS, RETAIL_TABLES
from tierhouse.quality.actions import quarantine_table
from tierhouse.quality.report import QUALITY_REPORT
from tierhouse.sources.archive import Archive
from tierhouse.sources.feeds import delivered_schema
from tierhouse.tables import Warehouse

FILES = {
    D1: {
        "marca": ["1,Alfa", '2,"Beta, Ltda"'],
        "produto": [
            "10,1,Tênis,calcados",
            "11,2,Camisa,vestuario",
            "12,9,Bola,acessorios",
        ],
        "meta": ["2024,03,1,1000.0", "2024,3,2,500.0", "2024,,1,10.0"],
        "pedido": [
            "100,2024-03-05,SP,350.0",
            "101,2023-10-31,RJ,80.0",
            "102,2024-01-01,MG,0.0",
        ],
        "pedido_item": [
            "100,10,250.0,1,N",
            "100,11,50.0,2,S",
            "101,12,80.0,1,N",
            "101,99,1.0,1,N",
            "999,10,2.0,1,N",
        ],
    },
    D2: {
        "marca": ["1,Alfa Sport", "3,Gama"],
        "produto": ["11,3,Camisa,vestuario"],
        "pedido": ["101,2023-11-01,RJ,81"],
    },
}


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {
        (spec.layer, spec.name): collect_row_counts(warehouse.read(spec))
        for spec in RETAIL_TABLES
    }


def test_merge_returns_duplicate_count(spark, warehouse, odd_archive):
    bronze.backfill(warehouse, LINES, Archive(spark, odd_archive).rows("pedido_item"))
    assert silver.merge_day(warehouse, LINES, D1) == 1


def test_validated_merge_is_idempotent(spark, warehouse, odd_archive):
    bronze.backfill(warehouse, ORDERS, Archive(spark, odd_archive).rows("pedido"))
    tables = [
        warehouse.table(ORDERS.silver),
        warehouse.table(QUALITY_REPORT),
        quarantine_table(warehouse, "pedido"),
    ]
    snapshots = []
    for _ in range(2):
        silver.merge_day(warehouse, ORDERS, D2, ORDER_RULES)
        snapshots.append([collect_row_counts(table.read()) for table in tables])
    assert snapshots[0] == snapshots[1]
    assert [row_counts.total() for row_counts in snapshots[0]] == [2, 3, 4]


def test_repairs_do_not_publish_quarantined_rows(spark, warehouse):
    orders = [
        (1, D1, "SP", -5.0, D1),
        (2, D1, "SP", 7.0, D1),
        (1, D1, "SP", 5.0, D2),
        (2, D1, "SP", -7.0, D2),
    ]
    bronze.backfill(
        warehouse, ORDERS, spark.createDataFrame(orders, delivered_schema("pedido"))
    )
    for run_date in (D1, D2):
        silver.merge_day(warehouse, ORDERS, run_date, ORDER_RULES)
    cli.main(["restate", "pedido", "--root", warehouse.root])
    assert_rows(
        warehouse.read(ORDERS.silver).select("id", "vlr_total"),
        [("1", 5.0), ("2", 7.0)],
    )
    cli.main(["withdraw", "pedido", str(D2), "--root", warehouse.root])
    assert_rows(warehouse.read(ORDERS.silver).select("id", "vlr_total"), [("2", 7.0)])
    assert quarantine_table(warehouse, "pedido").partitions() == {D1}


def test_daily_run_removes_duplicates_left_by_full_refresh(warehouse, tmp_path):
    options = [
        "--root",
        warehouse.root,
        "--landing",
        str(tmp_path),
        "--only",
        "marca",
        "--layers",
        "bronze",
        "silver",
    ]
    (tmp_path / "marca.csv").write_text("id,nome\n1,Alfa\n1,Beta\n1,Beta\n")
    cli.main(["run", "--run-date", str(D1), "--full-refresh", *options])
    (tmp_path / "marca.csv").write_text("id,nome\n2,Gama\n")
    cli.main(["run", "--run-date", str(D2), *options])
    assert_rows(
        warehouse.read(BRANDS.silver), [("1", "Beta", D1, D1), ("2", "Gama", D2, D2)]
    )


def test_sql_file_loads_unregistered_feed(warehouse, tmp_path):
    (tmp_path / "loja.csv").write_text("cidade,id\nNatal,7\n")
    (sql_file := tmp_path / "loja.sql").write_text(
        "SELECT id + 1 AS id, cidade FROM {landing.loja}"
    )
    options = [
        "--root",
        warehouse.root,
        "--run-date",
        str(D1),
        "--landing",
        str(tmp_path),
    ]
    cli.main(["sql", str(sql_file), "bronze", "loja", *options])
    assert_rows(warehouse.find("bronze", "loja").read(), [(8, "Natal", D1)])
