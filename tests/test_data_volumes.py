"""Test that shuffle volume, storage size and task input size are appropriate for the workload. All data is synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.archives import D1, D2, D3
from tests.comparison import assert_rows
from tests.test_baskets_and_graphs import compute_exact_pagerank, make_memberships_df
from tests.test_query_plans import count_shuffled_rows
from tests.test_task_memory import collect_stage_metrics
from tierhouse import session
from tierhouse.operators import graphs, merge
from tierhouse.operators.key_filter import KeyBloomFilter
from tierhouse.operators.merge import (
    AUDIT_DATES,
    merge_into,
    rewrite_keys,
    upsert,
    with_audit_dates,
)
from tierhouse.plans import bronze, silver
from tierhouse.plans.model import LINES
from tierhouse.reports.audits import price_outliers
from tierhouse.reports.sales import sales_rollup
from tierhouse.sources.archive import Archive
from tierhouse.sources.feeds import delivered_schema
from tierhouse.tables import TableSpec, Warehouse


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Archive:
    """Build an archive with 20,000 lines across 2,000 orders on day one and a few changes on the next two days."""
    archive_dir = str(tmp_path_factory.mktemp("shop"))
    products = [
        (product_id, product_id % 10, "Bola", f"kind {product_id % 10}", D1)
        for product_id in range(999)
    ]
    order_lines = [(i // 10, i % 1000, 2.0, 1, "N", D1) for i in range(20_000)]
    feeds = {
        "marca": [(brand_id, f"brand {brand_id}", D1) for brand_id in range(10)],
        "produto": [
            *products,
            (999, 1, "Late", "kind 1", D2),
            (500, 3, "Moved", "kind 0", D2),
        ],
        "pedido": [
            *[(order_id, D1, "SP", 20.0, D1) for order_id in range(2000)],
            (7, D2, "RJ", 9.0, D2),
        ],
        "pedido_item": [
            *order_lines,
            (1, 10, 200.0, 1, "N", D2),
            (2, 20, 3.0, 1, "N", D3),
        ],
    }
    for feed, rows in feeds.items():
        spark.createDataFrame(rows, delivered_schema(feed)).write.parquet(
            str(Path(archive_dir, f"{feed}.parquet"))
        )
    return Archive(spark, archive_dir)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(("max_words", "most_candidates"), [(1, 10_000), (1000, 1500)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_candidates
):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    key_predicate = "key IS NULL OR key < 1000"
    bloom_filter = KeyBloomFilter.of(df.filter(key_predicate), max_words)
    candidates_df = bloom_filter.candidates(df, ["key"])
    unmatched_df = bloom_filter.others(df, ["key"])
    assert candidates_df.filter(key_predicate).count() == 1000
    assert 10_000 - unmatched_df.count() == candidates_df.count() <= most_candidates


def test_sorted_string_ids_compress_to_under_one_byte_each(spark, warehouse):
    table = warehouse.table(TableSpec("silver", "ids"))
    table.replace(
        spark.range(50_000, numPartitions=1).selectExpr("string(3000000000 + id) AS id")
    )
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 50_000
    )


def test_shuffle_partitions_scale_with_input_size(spark, warehouse, shop, monkeypatch):
    def get_partitions_after_read(read_fn, initial_partitions=None) -> int:
        new_session = spark.newSession()
        if initial_partitions:
            new_session.conf.set(session.INITIAL_PARTITIONS, initial_partitions)
        read_fn(new_session)
        return session.shuffle_partitions(new_session)

    for name, count in [("few", 5_000), ("many", 50_000)]:
        warehouse.find("silver", name).replace(
            spark.range(count, numPartitions=1).selectExpr("xxhash64(id) AS id")
        )
    monkeypatch.setattr(session, "PARQUET_BYTES_PER_PARTITION", 1000)
    assert (
        35
        < get_partitions_after_read(
            lambda new_session: Warehouse(new_session, warehouse.root)
            .find("silver", "few")
            .read()
        )
        < 50
    )
    assert (
        350
        < get_partitions_after_read(
            lambda new_session: Warehouse(new_session, warehouse.root)
            .find("silver", "many")
            .read()
        )
        < 500
    )
    assert (
        get_partitions_after_read(
            lambda new_session: Archive(new_session, shop.folder).rows("pedido_item")
        )
        > 20
    )
    assert (
        get_partitions_after_read(
            lambda new_session: Archive(new_session, shop.folder).rows("pedido_item"),
            initial_partitions="3",
        )
        == 3
    )


def test_pagerank_shuffles_memberships_twice_regardless_of_iteration_count(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "LANE_BASKETS", 50, raising=False)
    transactions = [
        list(range(basket % 7 * 20, basket % 7 * 20 + 150)) for basket in range(200)
    ]
    memberships_df = make_memberships_df(spark, transactions)
    ranks = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: ranks.extend(graphs.basket_pagerank(memberships_df).collect()),
        )
        < 3 * 30_000
    )
    expected = {
        item: score
        for item, (_, _, score) in compute_exact_pagerank(transactions).items()
    }
    assert {row.item: row.score for row in ranks} == pytest.approx(expected, rel=1e-3)


def test_rollup_does_not_reshuffle_order_lines_per_level(spark, shop):
    rows = []
    assert (
        count_shuffled_rows(
            spark, lambda: rows.extend(sales_rollup(spark, shop).collect())
        )
        < 70_000
    )
    assert [
        (row.lines, row.orders, row.order_total) for row in rows if row.depth == 0
    ] == [(20_000, 2000, 39_989)]


def test_full_table_merge_uses_single_join(spark, warehouse):
    target_df = with_audit_dates(
        spark.range(10_000).selectExpr("nullif(id, 500) AS id", "1 AS value"), D1
    )
    table = warehouse.table(
        TableSpec("silver", "whole", dict(target_df.dtypes), ("id",))
    )
    table.replace(target_df)
    source_df = spark.range(100, 10_200).selectExpr(
        "nullif(id, 500) AS id", "int(null) AS value"
    )
    assert count_shuffled_rows(spark, lambda: merge_into(table, source_df, D2)) < 31_000
    expected = [(1, D1, D1, 101), (None, D1, D2, 9899), (None, D2, D2, 201)]
    assert_rows(table.read().groupBy("value", *AUDIT_DATES).count(), expected)


def test_full_table_merge_checks_conflicts_without_extra_shuffle(spark, warehouse):
    source_df = spark.range(50_000).selectExpr(
        "id div 10 AS id", "id % 10 AS part", "id AS value"
    )
    table = warehouse.table(
        TableSpec(
            "silver", "whole", dict(source_df.dtypes) | AUDIT_DATES, ("id", "part")
        )
    )
    table.replace(with_audit_dates(source_df, D1))
    assert (
        count_shuffled_rows(spark, lambda: merge_into(table, source_df, D2)) < 100_100
    )
    assert_rows(table.read().groupBy(*AUDIT_DATES).count(), [(D1, D2, 50_000)])


@pytest.mark.parametrize(("frequent_key", "outer_joins"), [("-1", 0), ("null", 1)])
def test_hot_key_is_excluded_from_outer_join(
    spark, warehouse, monkeypatch, frequent_key, outer_joins
):
    source_df = spark.range(20_000).selectExpr(
        f"if(id % 5 = 0, {frequent_key}, id) AS id", "id AS value"
    )
    table = warehouse.table(
        TableSpec("silver", "whole", dict(source_df.dtypes) | AUDIT_DATES, ("id",))
    )
    table.replace(with_audit_dates(source_df.filter("id > 0"), D1))
    monkeypatch.setattr(
        merge, "_merged_whole", outer_join_spy := Mock(wraps=merge._merged_whole)
    )
    merge_into(table, source_df, D2)
    assert outer_join_spy.call_count == outer_joins
    assert_rows(
        table.read().groupBy(*AUDIT_DATES).count(), [(D1, D2, 16_000), (D2, D2, 4000)]
    )


def test_merge_shuffles_source_once_and_never_shuffles_target(spark, warehouse, shop):
    bronze.backfill(warehouse, LINES, shop.rows(LINES.feed))
    assert (
        count_shuffled_rows(spark, lambda: silver.merge_day(warehouse, LINES, D1))
        < 21_000
    )
    assert (
        count_shuffled_rows(spark, lambda: silver.merge_day(warehouse, LINES, D2)) < 100
    )
    assert_rows(
        warehouse.read(LINES.silver).groupBy(*AUDIT_DATES).count(),
        [(D1, D1, 19_999), (D1, D2, 1)],
    )


def test_initial_merge_reads_snapshot_and_deduplicated_rows_once_each(
    spark, warehouse, shop
):
    bronze.backfill(warehouse, LINES, shop.rows(LINES.feed))
    stages = collect_stage_metrics(
        spark, lambda: silver.merge_day(warehouse, LINES, D1)
    )
    assert sum(stage.inputRecords() for stage in stages) == 2 * 20_000


def test_rewrite_keys_compares_target_rows_with_changes_once(spark, warehouse):
    df = spark.range(10_000).selectExpr("id", "-id AS value")
    table = warehouse.table(TableSpec("silver", "values", dict(df.dtypes), ("id",)))
    table.replace(df)
    # The shuffle budget covers the Bloom filter words, target rows, and affected keys before and after deduplication.
    assert (
        count_shuffled_rows(
            spark,
            lambda: rewrite_keys(
                table, df, lambda target_df: target_df.filter("id < 10")
            ),
        )
        <= 40_000
    )
    assert table.row_count() == 10


def test_upsert_is_correct_when_keys_exceed_bloom_filter_capacity(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tierhouse.operators.merge.MAX_BROADCAST_KEY_BYTES", 64)
    source_df = spark.createDataFrame(
        [(key, [None, D1, D2][key % 3]) for key in range(900)], "id bigint, day date"
    )
    table = warehouse.table(
        TableSpec(
            "silver", "dated", dict(source_df.dtypes) | AUDIT_DATES, ("id",), "day"
        )
    )
    for run_date, batch_predicate in [
        (D1, "true"),
        (D2, "id % 6 = 0"),
        (D3, "id % 6 = 1"),
    ]:
        upsert(table, source_df.filter(batch_predicate), run_date)
    expected = [
        (None, D1, 150),
        (None, D2, 150),
        (D1, D1, 150),
        (D1, D3, 150),
        (D2, D1, 300),
    ]
    assert_rows(table.read().groupBy("day", "aud_update_dt").count(), expected)


def test_full_refresh_copies_order_lines_to_silver_without_shuffle(
    spark, warehouse, shop
):
    bronze.backfill(warehouse, LINES, shop.rows(LINES.feed))
    assert (
        count_shuffled_rows(spark, lambda: silver.full_refresh(warehouse, LINES, D3))
        == 0
    )
    assert warehouse.table(LINES.silver).row_count() == 20_002


def test_scan_task_size_is_bounded_for_large_archive(spark, tmp_path):
    order_lines_df = spark.range(2_000_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id_pedido", "xxhash64(-id) id_produto"
    )
    order_lines_df.write.parquet(str(tmp_path / "pedido_item.parquet"))
    scan_session = spark.newSession()
    scan_session.conf.set("spark.sql.files.minPartitionNum", "1")
    partition_ids_df = (
        Archive(scan_session, str(tmp_path))
        .rows("pedido_item")
        .selectExpr("spark_partition_id() AS task")
    )
    assert (
        max(count for _, count in partition_ids_df.groupBy("task").count().collect())
        <= 500_000
    )


def test_price_outliers_does_not_shuffle_non_outlier_lines(spark, shop):
    rows = []
    assert (
        count_shuffled_rows(
            spark, lambda: rows.extend(price_outliers(spark, shop).collect())
        )
        < 20_000
    )
    assert rows == [(1, 10, D2, 200.0, 2.0, 21, "high")]
