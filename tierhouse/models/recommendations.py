"""Item-to-item product recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.baskets import (
    find_frequent_pairs,
    item_counts,
    build_memberships,
)
from tierhouse.operators.joins import lookup, matching
from tierhouse.operators.ordered import top_n_per_group
from tierhouse.reports import facts
from tierhouse.session import materialize
from tierhouse.sources.archive import Source, open_archive

MIN_SHARED_BASKETS = 3

# Recommendation reasons, from lowest to highest priority.
REASONS = ["best_seller", "category_best_seller", "bought_together"]


def product_recommendations(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Generate recommendations for every product in the catalogue from purchased baskets."""
    archive = open_archive(spark, source)
    products = archive.current("produto", "id", "categoria").filter("id IS NOT NULL")
    catalogue = materialize(
        products.select(
            F.col("id").alias("item"), F.lower(F.trim("categoria")).alias("category")
        )
    )
    lines = matching(
        facts.sold_lines(archive).withColumnRenamed("id_produto", "item"),
        catalogue,
        ["item"],
    )
    recommendations = recommend(
        build_memberships(lines, "id_pedido", "item"), catalogue, count
    )
    return recommendations.withColumnsRenamed(
        {"item": "id_produto", "partner": "recommended_id"}
    )


def recommend(memberships: DataFrame, catalogue: DataFrame, count: int) -> DataFrame:
    """Return the top `count` recommendations per catalogue item, with their rank (`place`), `reason` and `score`.

    Frequently co-purchased items rank first, by cosine similarity, which corrects for item popularity. The list is
    backfilled with category best sellers and then overall best sellers, both with score 0.
    """
    similarity = F.col("baskets") / F.sqrt(
        F.col("item_baskets").cast("double") * F.col("partner_baskets")
    )
    co_purchased = (
        find_frequent_pairs(memberships, MIN_SHARED_BASKETS)
        .select("item", "partner", _ranking_key("bought_together", similarity))
        .selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)", "merit"
        )
    )

    item_sales = materialize(
        catalogue.join(item_counts(memberships), "item").withColumnRenamed(
            "item", "partner"
        )
    )
    by_sales = [F.desc("item_baskets"), F.asc("partner")]
    # Take one extra candidate because self-recommendations are filtered out below.
    category_fallback = lookup(
        catalogue,
        top_n_per_group(item_sales, ["category"], by_sales, count + 1),
        ["category"],
        "inner",
    )
    top_items = (
        item_sales.orderBy(by_sales)
        .limit(count + 1)
        .agg(F.collect_list(F.struct("partner", "item_baskets")))
    )
    global_fallback = catalogue.select("item", top_items.scalar().alias("best")).select(
        "item", F.inline("best")
    )

    popularity = F.col("item_baskets").cast("double")
    candidates = (
        co_purchased.union(
            category_fallback.select(
                "item", "partner", _ranking_key("category_best_seller", popularity)
            )
        )
        .union(
            global_fallback.select(
                "item", "partner", _ranking_key("best_seller", popularity)
            )
        )
        .filter("item != partner")
        .groupBy("item", "partner")
        .agg(F.max("merit").alias("merit"))
    )
    reason = F.lit(REASONS)[F.col("merit.reason")]
    score = F.when(reason == "bought_together", F.col("merit.strength")).otherwise(0.0)
    ranked = top_n_per_group(
        candidates, ["item"], [F.desc("merit"), F.asc("partner")], count
    )
    return ranked.select(
        "item", "place", "partner", reason.alias("reason"), score.alias("score")
    )


def _ranking_key(reason: str, score: Column) -> Column:
    return F.struct(
        F.lit(REASONS.index(reason)).alias("reason"), score.alias("strength")
    ).alias("merit")
