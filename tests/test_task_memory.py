"""Check that no task buffers its entire input, whatever the configured scan partition size. All data is synthetic."""

from __future__ import annotations

from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.archives import D1, D3
from tests.comparison import collect_row_counts
from tierhouse import session
from tierhouse.plans import bronze, silver
from tierhouse.plans.model import LINES, ORDERS, PRODUCTS
from tierhouse.sources.feeds import FEEDS

ROWS, ROWS_PER_TASK = 10_000, 1000


@pytest.fixture(autouse=True)
def huge_tasks(settings, monkeypatch, warehouse):
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )


def deliveries(spark, entity, days: int, key_expr: str = "id"):
    """Build a single-partition DataFrame with half its rows on D1 and the rest spread over `days` dates and null."""
    date_expr = f"date_add(date'{D1}', int(if(id % 2 = 0, 0, nullif(id div 2 % {days + 1}, {days}))))"
    exprs_by_type = {
        "bigint": key_expr,
        "double": "double(id)",
        "string": "string(id % 3)",
        "date": date_expr,
    }
    columns = [exprs_by_type[dtype] for dtype in FEEDS[entity.feed].values()]
    return (
        spark.range(ROWS, numPartitions=1)
        .selectExpr(*columns, date_expr)
        .toDF(*FEEDS[entity.feed], "load_dt")
    )


def collect_stage_metrics(spark, action) -> list:
    """Run `action` and return the metrics of the Spark stages it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        store.lastStageAttempt(stage) for stage in stages if tracker.getStageInfo(stage)
    ]


def assert_small_clustered_files(table):
    for file in table.read().inputFiles():
        arrow_table = pq.ParquetFile(urlsplit(file).path).read()
        assert arrow_table.num_rows <= 2 * ROWS_PER_TASK
        for column in table.spec.cluster_by:
            assert arrow_table[column].to_pylist() == sorted(
                arrow_table[column].to_pylist()
            )


def test_backfill_with_few_partitions_does_not_buffer_rows(spark, warehouse):
    df = deliveries(spark, LINES, days=3)
    stages = collect_stage_metrics(spark, lambda: bronze.backfill(warehouse, LINES, df))
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    assert collect_row_counts(warehouse.read(LINES.bronze)) == collect_row_counts(
        bronze.to_snapshots(LINES, df)
    )


@pytest.mark.parametrize(("entity", "days"), [(LINES, 20), (PRODUCTS, 3)])
def test_backfill_with_many_partitions_or_clustering_sorts_in_chunks(
    spark, warehouse, entity, days
):
    df = deliveries(spark, entity, days)
    bronze.backfill(warehouse, entity, df)
    assert_small_clustered_files(warehouse.table(entity.bronze))
    assert collect_row_counts(warehouse.read(entity.bronze)) == collect_row_counts(
        bronze.to_snapshots(entity, df)
    )


@pytest.mark.parametrize("entity", [ORDERS, PRODUCTS])
def test_full_refresh_sorts_in_chunks(spark, warehouse, entity):
    bronze.load_day(warehouse, entity, deliveries(spark, entity, days=20), D1)
    silver.full_refresh(warehouse, entity, D3)
    assert_small_clustered_files(warehouse.table(entity.silver))
    silver_df, bronze_df = (
        warehouse.read(spec).select(*entity.columns)
        for spec in (entity.silver, entity.bronze)
    )
    assert collect_row_counts(silver_df) == collect_row_counts(bronze_df)
