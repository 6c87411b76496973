"""Connected components and PageRank, implemented as iterative aggregations and joins.

Each iteration is materialized to shared storage and replaces the previous one, which truncates lineage and
limits recomputation after executor loss to one iteration. Adjacency lists are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import lookup
from tierhouse.session import materialize, release_materialized, shuffle_partitions

# Target number of baskets per salt bucket (`lane`). Salting spreads a hot item's baskets across tasks.
LANE_BASKETS = 20_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the component's minimum node ID.

    Alternates large-star and small-star steps (Kiveris et al., 2014), roughly halving path lengths per
    iteration, until each component is a star centred on its minimum node.
    """
    endpoints = [
        F.greatest(*links.columns).alias("high"),
        F.least(*links.columns).alias("low"),
    ]
    edges = materialize(links.select(endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    edges_with_min = lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return edges_with_min.select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return edges_with_min.select(
        high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()


def basket_pagerank(
    basket_items: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the `weight` and PageRank `score` of each connected item in the basket co-occurrence graph.

    Each shared basket adds one edge between two items. Iteration stops when the residual guarantees that
    every score's relative error is within `tolerance`. If convergence is slow, it switches to second-order
    Richardson iteration (Golub and Varga, 1961), whose worst case takes about a third as many iterations.
    """
    basket_items = basket_items.filter("size > 1")
    aggregations = [
        F.sum(F.col("size") - 1).alias("weight"),
        F.count("*").alias("baskets"),
    ]
    weights = materialize(basket_items.groupBy("item").agg(*aggregations))
    if weights.isEmpty():
        return weights.select("item", "weight", F.lit(0.0).alias("score"))

    # Small enough to broadcast: there is at most one hot item per LANE_BASKETS basket-item rows.
    hot_items = F.broadcast(
        weights.select("item", _salt_bucket_count().alias("lanes")).filter("lanes > 1")
    )
    salt = F.pmod(F.xxhash64("basket"), F.coalesce("lanes", F.lit(1))).alias("lane")
    with (
        _persist_partitioned(
            basket_items.join(hot_items, "item", "left").select("item", salt, "basket"),
            "item",
            "lane",
        ) as by_item,
        _persist_partitioned(
            basket_items.select("basket", "item"), "basket"
        ) as by_basket,
    ):
        return _iterate_until_converged(weights, by_item, by_basket, damping, tolerance)


def _salt_bucket_count() -> Column:
    return F.ceil(F.col("baskets") / LANE_BASKETS)


@contextmanager
def _persist_partitioned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Persist rows to disk, partitioned and sorted by `keys`, so joins on `keys` shuffle only the other side."""
    partitioned = rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
    persisted = partitioned.sortWithinPartitions(*keys).persist(StorageLevel.DISK_ONLY)
    try:
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def _iterate_until_converged(
    weights: DataFrame,
    by_item: DataFrame,
    by_basket: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    node_count, total_weight = weights.agg(F.count("*"), F.sum("weight")).first()
    weight, previous_score, score, updated_score = map(
        F.col, ("weight", "previous", "score", "stepped")
    )
    teleport = (1 - damping) / node_count
    optimal_momentum = 2 / (1 + math.sqrt(1 - damping**2))
    rate_with_momentum = math.sqrt(optimal_momentum - 1)
    ranks = weights.withColumn(
        "score", teleport + damping * weight / total_weight
    ).withColumn("previous", score)
    momentum = 1.0
    previous_error = math.inf
    previous_min_contribution = 0.0
    last_materialized = weights
    while True:
        update_expr = teleport + damping * F.col("received")
        ranks = materialize(
            _propagate_scores(ranks, by_item, by_basket).select(
                *ranks.columns, update_expr.alias("stepped")
            )
        )
        release_materialized(last_materialized)
        last_materialized = ranks

        # A residual of e * teleport bounds the error by e * score, and a residual of
        # e * (1 - damping) * weight bounds it by e * weight. Each bound gets half of the tolerance.
        residual_scale = (
            teleport + (1 - damping) * previous_min_contribution * weight
        ) / 2
        error, min_contribution = ranks.agg(
            F.max(F.abs(updated_score - score) / residual_scale),
            F.min(updated_score / weight),
        ).first()
        if (
            error * max(previous_min_contribution, min_contribution)
            < tolerance * min_contribution
        ):
            return ranks.select("item", "weight", updated_score.alias("score"))

        if error > rate_with_momentum * previous_error:
            momentum = optimal_momentum
        previous_error = error
        previous_min_contribution = max(min_contribution, 0.0)
        next_score = previous_score + momentum * (updated_score - previous_score)
        ranks = ranks.select(
            "item",
            "weight",
            "baskets",
            next_score.alias("score"),
            score.alias("previous"),
        )


def _propagate_scores(
    ranks: DataFrame, by_item: DataFrame, by_basket: DataFrame
) -> DataFrame:
    """Add a `received` column with the sum of each item's incoming score contributions.

    Item-to-item edges are never built. Contributions are summed per basket and the item's own are subtracted,
    so each iteration is linear in the number of basket-item rows regardless of basket size.
    """
    contribution = F.col("score") / F.col("weight")
    exploded_salt = F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1)).alias(
        "lane"
    )
    contributions = by_item.join(
        ranks.select("item", exploded_salt, contribution.alias("sent")),
        ["item", "lane"],
    )
    basket_totals = contributions.groupBy("basket").agg(F.sum("sent").alias("pool"))
    item_totals = (
        by_basket.join(basket_totals, "basket")
        .groupBy("item")
        .agg(F.sum("pool").alias("pools"))
    )
    return ranks.join(item_totals, "item").withColumn(
        "received", F.col("pools") - F.col("baskets") * contribution
    )
