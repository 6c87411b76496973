"""Data quality jobs for daily loads: reporting, quality gates and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.merge import AUDIT_DATES, INSERTED_ON
from tierhouse.operators.normalize import stack
from tierhouse.plans import bronze, silver
from tierhouse.plans.intake import validate_and_publish
from tierhouse.plans.model import ORDERS
from tierhouse.plans.run_log import record_run
from tierhouse.plans.service_config import Endpoint, ServiceConfig
from tierhouse.quality.actions import (
    QualityGate,
    QualityGateFailed,
    quarantine_table,
    split_by_rules,
)
from tierhouse.quality.report import QUALITY_REPORT, check_table
from tierhouse.quality.rules import BROKEN_RULES, Rule
from tierhouse.session import run_concurrently
from tierhouse.sources.archive import CLOSING_DATE, Source, open_archive
from tierhouse.sources.feeds import LOAD_DATE, RECORD_FEEDS
from tierhouse.tables import TableSpec, Warehouse

ORDER_RULES = (
    Rule("not_null", "id"),
    Rule("unique", "id"),
    Rule("at_least", "vlr_total", min_value=0),
)

QUALITY_GATE_RESULTS = TableSpec(
    "bronze",
    "gate_verdicts",
    {
        LOAD_DATE: "date",
        "passed": "boolean",
        "published_load_dt": "date",
        "published_rows": "bigint",
    },
    partition_by=LOAD_DATE,
)


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the configured rules on each day's customers and orders, and write a report partitioned by day.

    Returns one row per day, table and rule, with the number of failing rows. The rules are defined in
    `plans/service.toml`.
    """
    archive = open_archive(spark, source)
    report_table = Warehouse.temporary(spark).table(QUALITY_REPORT)

    def run_checks(endpoint: Endpoint) -> DataFrame:
        records = endpoint.canonical(archive.rows(RECORD_FEEDS[endpoint.name]))
        return check_table(endpoint.target_table, records, endpoint.rules, [LOAD_DATE])

    check_results = stack(map(run_checks, ServiceConfig.default().endpoints.values()))
    report_table.replace_partitions(check_results, archive.days(*RECORD_FEEDS.values()))
    return report_table.read().drop("row_count")


def quality_gate(
    spark: SparkSession, source: Source, max_failures_allowed: int = 0
) -> DataFrame:
    """Publish each daily load only if it passes the quality gate, and report the published load date after each run.

    A load passes if at most `max_failures_allowed` checks fail. Otherwise the published table retains the last
    load that passed.
    """
    archive = open_archive(spark, source)
    gate = QualityGate("fail", max_failures_allowed)

    def publish_daily_loads(endpoint: Endpoint) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        feed = RECORD_FEEDS[endpoint.name]
        target_table = warehouse.find("bronze", endpoint.target_table)
        results_table = warehouse.table(QUALITY_GATE_RESULTS)
        results_table.create()
        warehouse.table(QUALITY_REPORT).create()
        for day in archive.days(feed):
            try:
                passed = validate_and_publish(
                    warehouse, endpoint, archive.delivery(feed, day), day, gate
                )
            except QualityGateFailed:
                passed = False
            table_state = {
                "published_load_dt": target_table.marks().get(LOAD_DATE),
                "published_rows": target_table.row_count(),
            }
            record_run(results_table, day, passed=passed, **table_state)
        checks_by_load = warehouse.read(QUALITY_REPORT).groupBy(
            "table", LOAD_DATE, "row_count"
        )
        failure_counts = checks_by_load.agg(
            F.count_if(F.col("status") == "FAIL").alias("failed_checks")
        )
        return failure_counts.join(results_table.read(), LOAD_DATE).select(
            *failure_counts.columns, "passed", "published_load_dt", "published_rows"
        )

    return stack(
        run_concurrently(
            spark, publish_daily_loads, ServiceConfig.default().endpoints.values()
        )
    )


def quality_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Split API orders into a clean table and a quarantine table that records each row's failed rules.

    Returns the union of both tables, so every input row appears once, with its `destination`. Uniqueness is
    checked per load date.
    """
    warehouse = Warehouse.temporary(spark)
    endpoint = ServiceConfig.default().endpoints["orders"]
    orders = endpoint.canonical(open_archive(spark, source).rows("api_orders"))
    valid_df, rejected_df = split_by_rules(orders, endpoint.rules, [LOAD_DATE])
    target_table = warehouse.find("bronze", endpoint.target_table)
    quarantine = quarantine_table(warehouse, endpoint.target_table)
    quarantine.replace(rejected_df)
    target_table.replace(valid_df)
    output_dfs = [
        target_table.read().withColumns(
            {BROKEN_RULES: F.lit(""), "destination": F.lit("clean")}
        ),
        quarantine.read().withColumn("destination", F.lit("quarantine")),
    ]
    return stack(output_dfs).select(
        "order_id",
        "customer_id",
        "order_amount",
        LOAD_DATE,
        BROKEN_RULES,
        "destination",
    )


def validated_silver_load(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert each day's valid orders into silver, and return each order's state and quarantined row count.

    A row is quarantined if its id is null or duplicated within the day, or if its total is negative. `in_silver`
    is false for orders that never had a valid row.
    """
    warehouse = Warehouse.temporary(spark)
    bronze.backfill(warehouse, ORDERS, open_archive(spark, source).rows(ORDERS.feed))
    for day in sorted(warehouse.table(ORDERS.bronze).partitions()) or [CLOSING_DATE]:
        silver.merge_day(warehouse, ORDERS, day, ORDER_RULES)
    quarantine_counts = (
        quarantine_table(warehouse, ORDERS.feed)
        .read()
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("quarantined_rows"))
    )
    return quarantine_counts.join(warehouse.read(ORDERS.silver), "id", "full").select(
        "id",
        F.col(INSERTED_ON).isNotNull().alias("in_silver"),
        "data_pedido_dt",
        "sgl_uf_entrega",
        "vlr_total",
        *AUDIT_DATES,
        F.zeroifnull("quarantined_rows").alias("quarantined_rows"),
    )
