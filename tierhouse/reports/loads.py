"""Operational reports on how loads process source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.amounts import safe_divide, sum_or_zero
from tierhouse.functions.columns import all_not_null
from tierhouse.functions.dates import month_id
from tierhouse.operators.history import change_feed
from tierhouse.operators.joins import lookup
from tierhouse.operators.normalize import stack
from tierhouse.reports import facts
from tierhouse.sources.archive import Archive, Source, open_archive
from tierhouse.sources.feeds import BUSINESS_KEYS, LOAD_DATE, RETAIL_FEEDS

OUTCOMES = {"insert": "inserted", "update": "changed", "unchanged": "unchanged"}

# The free-text columns that dashboards group by.
GROUPING_COLUMNS = (
    ("pedido", "sgl_uf_entrega"),
    ("produto", "categoria"),
    ("marca", "nome"),
)


def merge_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count inserted, updated, unchanged, duplicate and null-key rows per feed and load date."""
    archive = open_archive(spark, source)

    def count_outcomes(feed: str) -> DataFrame:
        df, keys = archive.rows(feed), BUSINESS_KEYS[feed]
        source_counts = df.groupBy(LOAD_DATE).agg(
            F.count("*").alias("delivered"),
            F.count_if(~all_not_null(*keys)).alias("keyless"),
        )
        change_counts = (
            change_feed(df, keys, LOAD_DATE)
            .groupBy(LOAD_DATE)
            .agg(
                *[
                    F.count_if(F.col("change") == change).alias(name)
                    for change, name in OUTCOMES.items()
                ]
            )
        )
        counts = source_counts.join(change_counts, LOAD_DATE, "left").fillna(0)
        duplicate_count = F.expr("delivered - keyless - inserted - changed - unchanged")
        return counts.select(
            F.lit(feed).alias("table_name"), "*", duplicate_count.alias("repeated")
        )

    return stack(map(count_outcomes, RETAIL_FEEDS))


def full_refresh_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much join fan-out from duplicate keys would inflate monthly totals in a full refresh.

    Each line is weighted by its number of join matches to avoid materializing the fan-out.
    """
    archive = open_archive(spark, source)
    current_totals = (
        facts.with_order(archive.current("pedido_item"), archive, "data")
        .groupBy(month_id("data").alias("month_id"))
        .agg(F.count("*").alias("lines"), F.sum(facts.line_cents()).alias("cents"))
    )
    metrics = [
        sum_or_zero(name).alias(name)
        for name in ("lines", "cents", "refreshed_lines", "refreshed_cents")
    ]
    monthly = (
        stack([current_totals, _full_refresh_totals(archive)])
        .groupBy("month_id")
        .agg(*metrics)
    )
    return monthly.withColumn(
        "inflation", safe_divide(F.col("refreshed_cents"), F.col("cents"))
    )


def _full_refresh_totals(archive: Archive) -> DataFrame:
    fanout = F.coalesce("copies", F.lit(1))
    brands = (
        archive.rows("marca")
        .groupBy(F.col("id").alias("id_marca"))
        .agg(F.count("*").alias("copies"))
    )
    products = (
        lookup(archive.rows("produto"), brands, ["id_marca"])
        .groupBy(F.col("id").alias("id_produto"))
        .agg(F.sum(fanout).alias("copies"))
    )
    order_totals = (
        lookup(archive.rows("pedido_item"), products, ["id_produto"])
        .groupBy(F.col("id_pedido").alias("id"))
        .agg(
            F.sum(fanout).alias("refreshed_lines"),
            F.sum(fanout * facts.line_cents()).alias("refreshed_cents"),
        )
    )
    order_rows = lookup(archive.rows("pedido"), order_totals, ["id"], "inner")
    return order_rows.select(
        month_id("data").alias("month_id"), "refreshed_lines", "refreshed_cents"
    )


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find case or padding variants of states, categories and brand names that split dashboard groups.

    Each variant is listed with its canonical spelling (`usual`), the most frequent one among current rows.
    """
    archive = open_archive(spark, source)

    def count_values(feed: str, column: str) -> DataFrame:
        values = (
            archive.current(feed, column)
            .select(F.lit(f"{feed}.{column}"), column)
            .toDF("column_name", "spelling")
        )
        return values.groupBy("column_name", "spelling").agg(
            F.count("*").alias("row_count")
        )

    keys = ["column_name", "folded"]
    counts = stack(count_values(*spec) for spec in GROUPING_COLUMNS).withColumn(
        "folded", F.lower(F.trim("spelling"))
    )
    canonical = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    variants = lookup(
        counts, counts.groupBy(keys).agg(canonical.alias("usual")), keys
    ).filter("spelling != usual")
    return variants.select("column_name", "spelling", "usual", "row_count")
