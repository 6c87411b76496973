"""Query plan scalability tests: predicate pushdown, bounded shuffle counts, no cross joins and no Python UDFs."""

from __future__ import annotations

import re
from uuid import uuid4

import pytest

from tests.archives import D1, D2
from tierhouse.catalog import discover_jobs
from tierhouse.plans import bronze, silver
from tierhouse.plans.model import LINES
from tierhouse.sources.archive import Archive
from tierhouse.sources.feeds import FEEDS
from tierhouse.tables import Table

# Maximum shuffle count for each job that runs as a single query plan, assuming no table is small enough to broadcast.
MAX_SHUFFLES = {
    "json_records": 0,
    "union_by_name": 0,
    "approx_heavy_products": 1,
    "delivery_change_feed": 2,
    "csv_infer_schema": 3,
    "customer_summary": 3,
    "daily_order_metrics": 3,
    "order_total_reconciliation": 3,
    "top_products": 9,
    "brand_growth": 10,
    "sales_rollup": 12,
}


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", MAX_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(
    spark, small_archive, settings, capsys, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_query_plan(discover_jobs()[job](spark, small_archive), capsys)
    assert plan.count("Exchange ") <= MAX_SHUFFLES[job]
    for forbidden_operator in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "EvalPython",
        "SinglePartition",
    ):
        assert forbidden_operator not in plan


def test_response_body_is_parsed_once(spark, small_archive, capsys):
    assert (
        get_query_plan(
            discover_jobs()["json_records"](spark, small_archive), capsys
        ).count("parseJson")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_archive, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_query_plan(
        Archive(spark, small_archive).current("api_orders", "customer_id", as_of=D2),
        capsys,
    )
    assert f"LessThanOrEqual(load_dt,{D2})" in plan
    assert "ReadSchema: struct<id:string,customer_id:string,load_dt:date>" in plan


@pytest.fixture
def writes(monkeypatch) -> list:
    """Capture the DataFrames written to tables, in write order."""
    written_dfs, original_write = [], Table._write

    def record_write(table, df):
        written_dfs.append(df)
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", record_write)
    return written_dfs


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the total number of shuffle records written by its stages."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@pytest.mark.parametrize(
    ("key_limit", "shuffled"), [(1 << 20, range(1, 100)), (0, range(50_000, 250_000))]
)
def test_merge_shuffles_unchanged_rows_only_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch, key_limit, shuffled
):
    monkeypatch.setattr("tierhouse.operators.merge.MAX_BROADCAST_KEY_BYTES", key_limit)
    for day, row_count in [(D1, 50_000), (D2, 5)]:
        lines_df = (
            spark.range(row_count)
            .selectExpr("id", "7L", f"{row_count}D", "1L", "'N'")
            .toDF(*FEEDS[LINES.feed])
        )
        bronze.load_day(warehouse, LINES, lines_df, day)
    silver.merge_day(warehouse, LINES, D1)
    assert (
        count_shuffled_rows(spark, lambda: silver.merge_day(warehouse, LINES, D2))
        in shuffled
    )
    assert dict(
        warehouse.read(LINES.silver).groupBy("vlr_unitario").count().collect()
    ) == {5: 5, 50_000: 49_995}
