"""Tests for data quality rules, the quality report and the quality gate."""

from __future__ import annotations

import pytest

from tests.archives import D1, D2
from tests.comparison import assert_rows, assert_same_table, collect_row_counts, run_sql
from tierhouse.jobs.validation import quality_report
from tierhouse.jobs.validation_sql import FAILURES_PER_CHECK
from tierhouse.plans.intake import validate_and_publish
from tierhouse.plans.service_config import ServiceConfig
from tierhouse.quality.actions import QualityGate, QualityGateFailed, split_by_rules
from tierhouse.quality.report import QUALITY_REPORT, check_table, store_report
from tierhouse.quality.rules import Rule

ENDPOINT = ServiceConfig.default().endpoints["orders"]


@pytest.fixture
def orders(spark):
    rows = [
        ("1", "1", "10.5"),
        ("2", "1", "0"),
        ("3", None, "5"),
        ("4", "2", "-1"),
        ("4", "2", "x"),
        (None, "3", None),
    ]
    return spark.createDataFrame(
        rows, "order_id string, customer_id string, order_amount string"
    )


@pytest.mark.parametrize("archive", ["small_archive", "odd_archive", "empty_archive"])
def test_daily_report_matches_sql(request, spark, archive):
    folder = request.getfixturevalue(archive)
    report_df = quality_report(spark, folder).drop("description", "details")
    assert_same_table(
        report_df, run_sql(folder, FAILURES_PER_CHECK).drop_columns("row_count")
    )


def test_invalid_rules_raise_value_error(orders):
    with pytest.raises(ValueError, match="unknown check"):
        Rule("is_pretty", "order_id")
    with pytest.raises(ValueError, match="needs a minimum"):
        Rule("at_least", "order_amount")
    with pytest.raises(ValueError, match="none of the columns"):
        check_table("orders", orders, [Rule("unique", "absent")])


def test_split_by_rules_preserves_all_input_rows(orders):
    valid_df, rejected_df = split_by_rules(
        orders, [*ENDPOINT.rules, Rule("unique", "order_amount")]
    )
    assert collect_row_counts(valid_df) + collect_row_counts(
        rejected_df.drop("broken_rules")
    ) == collect_row_counts(orders)
    both_violations = "unique:order_id,is_numeric:order_amount"
    expected = [
        ("3", "not_null:customer_id"),
        ("4", both_violations),
        ("4", both_violations),
        (None, "not_null:order_id"),
    ]
    assert_rows(rejected_df.select("order_id", "broken_rules"), expected)


def test_report_rerun_overwrites_only_matching_day_and_table(warehouse, orders):
    rules = [Rule("not_null", "order_id")]
    for table, day in [("a", D1), ("a", D2), ("b", D2)]:
        store_report(warehouse, check_table(table, orders, rules), day)
    store_report(warehouse, check_table("a", orders.limit(0), rules), D2)
    stored_df = warehouse.read(QUALITY_REPORT).select("table", "load_dt", "status")
    assert_rows(stored_df, [("a", D1, "FAIL"), ("a", D2, "PASS"), ("b", D2, "FAIL")])


def test_failed_quality_gate_raises_before_publishing(warehouse, orders):
    with pytest.raises(QualityGateFailed, match="4 checks"):
        validate_and_publish(
            warehouse, ENDPOINT, orders, D1, QualityGate("fail", max_failures_allowed=3)
        )
    assert not warehouse.find("bronze", "orders").exists()


@pytest.mark.parametrize(
    ("gate", "passed", "published"),
    [
        (QualityGate("log"), False, 6),
        (QualityGate("quarantine"), False, 2),
        (QualityGate("fail", 4), True, 6),
    ],
)
def test_non_blocking_quality_gate_publishes_and_logs_failures(
    warehouse, orders, caplog, gate, passed, published
):
    assert validate_and_publish(warehouse, ENDPOINT, orders, D1, gate) is passed
    assert warehouse.find("bronze", "orders").row_count() == published
    assert "orders breaks unique on order_id: 2 of 6 rows fail" in caplog.text
