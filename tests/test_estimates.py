"""Tests that approximate aggregates and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tests.archives import D1, write_archive
from tests.comparison import run_sql
from tierhouse.jobs.upkeep import dev_environment_sample
from tierhouse.reports import estimates
from tierhouse.sources.feeds import FEEDS, RETAIL_FEEDS
from tierhouse.sql_parts import current, month_id


@pytest.fixture(params=["medium_archive", "odd_archive", "empty_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_rows_by_key(
    folder: str, sql: str, num_key_columns: int
) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_distinct_orders(spark, folder):
    sql = f"""
        SELECT id_marca, l.load_dt, count(*), count(DISTINCT id_pedido)
        FROM pedido_item l LEFT JOIN {current("produto")} ON id = id_produto
        WHERE id_pedido IS NOT NULL GROUP BY id_marca, ROLLUP (l.load_dt)
    """
    exact = query_rows_by_key(folder, sql, 2)
    for row in estimates.approx_distinct_orders(spark, folder).collect():
        line_count, order_count = exact.pop((row.id_marca, row.load_dt))
        assert row.lines == line_count
        assert row.approx_orders == pytest.approx(order_count, rel=0.04, abs=1)
    assert not exact


def test_order_value_quantiles(spark, folder):
    sql = f"""
        SELECT {month_id("data")}, sgl_uf_entrega, list(vlr_total ORDER BY vlr_total)
        FROM {current("pedido", "id IS NOT NULL")} WHERE data IS NOT NULL AND vlr_total IS NOT NULL GROUP BY ALL
    """
    exact = query_rows_by_key(folder, sql, 2)
    for row in estimates.approx_order_value_quantiles(spark, folder).collect():
        (totals,) = exact.pop((row.month_id, row.sgl_uf_entrega))
        assert row.orders == len(totals) and row.p50 <= row.p90 <= row.p99
        rank_tolerance = 0.005 * len(totals) + 1
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(totals)
                <= max_rank + rank_tolerance
            )
    assert not exact


def assert_heavy_products(spark, folder: str) -> None:
    sql = """
        SELECT load_dt, id_produto, count(*), (sum(count(*)) OVER (PARTITION BY load_dt))::BIGINT
        FROM pedido_item WHERE id_produto IS NOT NULL GROUP BY load_dt, id_produto
    """
    exact = query_rows_by_key(folder, sql, 2)
    for row in estimates.approx_heavy_products(spark, folder).collect():
        lines, day_lines = exact.pop((row.load_dt, row.id_produto))
        assert row.day_lines == day_lines and lines >= 0.004 * day_lines
        assert abs(row.approx_lines - lines) <= 0.001 * day_lines
    assert all(lines < 0.005 * day_lines for lines, day_lines in exact.values())


def test_heavy_products(spark, folder):
    assert_heavy_products(spark, folder)


def test_heavy_products_when_cardinality_exceeds_tracking_capacity(spark, tmp_path):
    product_ids = [1] * 500 + [2] * 399 + [3] * 30_000 + list(range(10, 69_111))
    lines = [(1, product_id, 1.0, 1, "N", D1) for product_id in product_ids]
    assert_heavy_products(spark, write_archive(tmp_path, pedido_item=lines))


def test_column_profile(spark, folder):
    profile = {
        row[:3]: row for row in estimates.column_profile(spark, folder).collect()
    }
    for feed in RETAIL_FEEDS:
        for column in FEEDS[feed]:
            for (day,), (values,) in query_rows_by_key(
                folder, f"SELECT load_dt, list({column}) FROM {feed} GROUP BY 1", 1
            ).items():
                row = profile.pop((feed, day, column))
                numbers, dates, strings = (
                    [value for value in values if isinstance(value, value_type)]
                    for value_type in (int | float, date, str)
                )
                assert (row.row_count, row.null_count) == (
                    len(values),
                    values.count(None),
                )
                assert (row.min_number, row.max_number) == (
                    min(numbers, default=None),
                    max(numbers, default=None),
                )
                assert (row.min_date, row.max_date) == (
                    min(dates, default=None),
                    max(dates, default=None),
                )
                assert row.max_length == max(map(len, strings), default=None)
                assert row.approx_distinct == pytest.approx(
                    len(set(values) - {None}), rel=0.04
                )
    assert not profile


def test_sample_contains_complete_orders_without_state_or_month_bias(
    spark, medium_archive
):
    sql = f"""
        SELECT id, count(*), (SELECT count(*) FROM pedido_item WHERE id_pedido = id),
               min(sgl_uf_entrega), min({month_id("data")})
        FROM pedido WHERE id IS NOT NULL GROUP BY id
    """
    orders = query_rows_by_key(medium_archive, sql, 1)
    sample = dev_environment_sample(spark, medium_archive).collect()
    assert all(row[1:] == orders[row.id,][:2] for row in sample)

    population_counts = Counter(
        group for order in orders.values() for group in ("all", *order[2:])
    )
    sample_counts = Counter(
        group for row in sample for group in ("all", *orders[row.id,][2:])
    )
    assert all(
        abs(sample_counts[group] - 0.05 * size) <= 2 + 1.1 * math.sqrt(size)
        for group, size in population_counts.items()
    )


def test_sample_depends_only_on_id_and_seed(spark, tmp_path_factory):
    def get_sampled_ids(ids, seed):
        folder = write_archive(
            tmp_path_factory.mktemp("orders"),
            pedido=[(key, D1, "SP", 1.0, D1) for key in ids],
        )
        return {
            row.id for row in dev_environment_sample(spark, folder, seed=seed).collect()
        }

    baseline_ids = get_sampled_ids(range(1000), seed=0)
    assert baseline_ids == get_sampled_ids(
        [None, *range(2000, -1, -1), *range(500)], seed=0
    ) & set(range(1000))
    assert baseline_ids != get_sampled_ids(range(1000), seed=1)
