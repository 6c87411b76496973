"""Market basket analysis. A basket is the set of distinct products in one order, across all loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.baskets import (
    count_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    build_memberships,
    neighbour_counts,
)
from tierhouse.operators.graphs import basket_pagerank
from tierhouse.sources.archive import Archive, Source, open_archive


def order_baskets(archive: Archive) -> DataFrame:
    return build_memberships(archive.rows("pedido_item"), "id_pedido", "id_produto")


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return frequent product pairs with their confidence and lift.

    `confidence` is the fraction of the first product's baskets that also contain the second. `lift` is the
    ratio of observed co-occurrence to that expected if the products were independent.
    """
    memberships = order_baskets(open_archive(spark, source))
    confidence = F.col("baskets") / F.col("item_baskets")
    return find_frequent_pairs(memberships, min_baskets).select(
        F.col("item").alias("product_a"),
        F.col("partner").alias("product_b"),
        "baskets",
        F.col("item_baskets").alias("baskets_a"),
        F.col("partner_baskets").alias("baskets_b"),
        confidence.alias("confidence"),
        (confidence * count_baskets(memberships) / F.col("partner_baskets")).alias(
            "lift"
        ),
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 5,
    support_denominator: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets that are candidates for product bundles.

    An itemset must appear in at least `min_baskets` baskets and have a support of at least
    1 / `support_denominator`. `support` is the fraction of all baskets that contain it.
    """
    memberships = order_baskets(open_archive(spark, source))
    total_baskets = count_baskets(memberships)
    min_support_count = max(min_baskets, -(-total_baskets // support_denominator))
    return find_frequent_itemsets(memberships, min_support_count, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def product_copurchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph.

    An edge's weight is the number of baskets containing both products. Scores sum to 1; products that were
    only ever ordered alone are excluded.
    """
    memberships = order_baskets(open_archive(spark, source))
    ranked = neighbour_counts(memberships).join(basket_pagerank(memberships), "item")
    return ranked.withColumnRenamed("item", "id_produto")
