"""Test market basket and graph operators against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.comparison import assert_rows, run_sql
from tierhouse.operators import baskets
from tierhouse.operators.graphs import basket_pagerank, connected_components
from tierhouse.reports.baskets import product_copurchase_rank


def make_memberships_df(spark, transactions: list[list[int]]):
    rows = [
        (basket, item) for basket, items in enumerate(transactions) for item in items
    ]
    edge_case_rows = [(None, 1), (0, None), *rows[:5]]
    return baskets.build_memberships(
        spark.createDataFrame(rows + edge_case_rows, "basket bigint, item bigint"),
        "basket",
        "item",
    )


def count_itemsets(transactions: list[list[int]], size: int) -> Counter:
    return Counter(
        items for basket in transactions for items in combinations(sorted(basket), size)
    )


def compute_exact_pagerank(
    transactions: list[list[int]],
) -> dict[int, tuple[int, int, float]]:
    """Solve the PageRank linear system and return each connected item's degree, weighted degree and score."""
    pair_counts = count_itemsets(transactions, 2)
    index_by_item = {
        item: i
        for i, item in enumerate(
            sorted({item for pair in pair_counts for item in pair})
        )
    }
    adjacency = np.zeros((len(index_by_item), len(index_by_item)))
    for (src, dst), count in pair_counts.items():
        adjacency[index_by_item[src], index_by_item[dst]] = adjacency[
            index_by_item[dst], index_by_item[src]
        ] = count
    weights = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index_by_item)) - 0.85 * adjacency / weights,
        np.full(len(index_by_item), 0.15 / len(index_by_item)),
    )
    return {
        item: (np.count_nonzero(adjacency[i]), weights[i], scores[i])
        for item, i in index_by_item.items()
    }


@pytest.fixture(scope="module")
def contents():
    """Generate many small baskets, plus enough large ones that some pairs co-occur only in large baskets."""
    rng = random.Random(3)
    small_baskets = [rng.sample(range(25), rng.randint(1, 6)) for _ in range(150)]
    large_baskets = [
        rng.sample(range(10, 110), size) for size in (33, 35, 35, 40, 48, 70)
    ]
    return [*small_baskets, *large_baskets, [500], [501, 502]]


def test_frequent_pairs_are_exact(spark, contents):
    item_counts = count_itemsets(contents, 1)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in count_itemsets(contents, 2).items()
        if n >= 3
    ]
    assert_rows(
        baskets.find_frequent_pairs(make_memberships_df(spark, contents), 3), expected
    )


def test_neighbour_counts_are_exact(spark, contents):
    expected = Counter(item for pair in count_itemsets(contents, 2) for item in pair)
    assert_rows(
        baskets.neighbour_counts(make_memberships_df(spark, contents)),
        list(expected.items()),
    )


def test_frequent_itemsets_are_exact(spark, contents):
    expected = [
        (list(items), n)
        for size in (2, 3, 4)
        for items, n in count_itemsets(contents, size).items()
        if n >= 4
    ]
    actual = baskets.find_frequent_itemsets(
        make_memberships_df(spark, contents), 4, 4
    ).collect()
    assert any(len(items) == 4 for items, _ in expected)
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_neighbour_counts_avoid_pair_expansion_for_many_large_baskets(spark):
    large_baskets_df = spark.range(100_000).selectExpr(
        "id % 5 AS basket", "id div 5 AS item"
    )
    memberships_df = baskets.build_memberships(
        large_baskets_df.union(spark.sql("VALUES (9, 0), (9, 1), (9, -1)")),
        "basket",
        "item",
    )
    counts_df = baskets.neighbour_counts(memberships_df).groupBy("neighbours").count()
    assert_rows(counts_df, [(19_999, 19_998), (20_000, 2), (2, 1)])


def test_two_large_baskets_are_not_expanded_into_pairs(spark):
    """Expanding these two baskets into item pairs would produce ten billion rows."""
    large_baskets_df = spark.range(100_000).selectExpr(
        "stack(2, 1L, id, 2L, id + 50000) AS (basket, item)"
    )
    memberships_df = baskets.build_memberships(
        large_baskets_df.union(spark.sql("VALUES (3, 60000), (3, 70000), (3, 1)")),
        "basket",
        "item",
    )
    assert_rows(
        baskets.find_frequent_pairs(memberships_df, 3), [(60_000, 70_000, 3, 3, 3)]
    )
    counts_df = baskets.neighbour_counts(memberships_df).groupBy("neighbours").count()
    assert_rows(counts_df, [(99_999, 100_000), (149_999, 50_000)])


def test_pagerank_converges_within_tolerance_on_slow_mixing_graph(spark):
    transactions = [
        [0, 1],
        [0, 2],
        [0, 3],
        [10, 11],
        *[[20, 21, 22]] * 30,
        [22, 23],
        [23, 24],
        [30],
    ]
    expected = {
        item: score
        for item, (_, _, score) in compute_exact_pagerank(transactions).items()
    }
    ranks_df = basket_pagerank(make_memberships_df(spark, transactions))
    assert {row.item: row.score for row in ranks_df.collect()} == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("archive", ["small_archive", "odd_archive"])
def test_copurchase_ranks_match_exact_solution(request, spark, archive):
    archive_dir = request.getfixturevalue(archive)
    sql = "SELECT list(DISTINCT id_produto) FROM pedido_item WHERE id_pedido + id_produto NOTNULL GROUP BY id_pedido"
    expected = compute_exact_pagerank(run_sql(archive_dir, sql)[0].to_pylist())
    ranks = product_copurchase_rank(spark, archive_dir).collect()
    assert sorted(row[:3] for row in ranks) == [
        (item, *metrics[:2]) for item, metrics in expected.items()
    ]
    assert all(
        row.score == pytest.approx(expected[row.id_produto][2], rel=1e-3)
        for row in ranks
    )
    assert sum(row.score for row in ranks) == pytest.approx(1, abs=1e-9)


def test_empty_archive_returns_no_ranks(spark, empty_archive):
    assert product_copurchase_rank(spark, empty_archive).count() == 0


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = [str(node_id) for node_id in random.Random(5).sample(range(10_000), 420)]
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise(cycle + cycle),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one string, other string")
    )
    assert_rows(
        components_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )
