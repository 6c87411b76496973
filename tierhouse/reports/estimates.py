"""Sketch-based approximate aggregates. Each task shuffles one bounded-size sketch per group instead of raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from tierhouse.functions.columns import named
from tierhouse.functions.dates import month_id
from tierhouse.operators.normalize import stack
from tierhouse.reports import facts
from tierhouse.sources.archive import Source, open_archive
from tierhouse.sources.feeds import LOAD_DATE, RETAIL_FEEDS
from tierhouse.tables import TableSpec, Warehouse

# Each HyperLogLog sketch has 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many products bounds the count error at 0.03% of all lines.
MAX_TRACKED_PRODUCTS = 10_000

ORDER_SKETCHES = TableSpec(
    "gold",
    "brand_order_sketches",
    {"id_marca": "bigint", LOAD_DATE: "date", "lines": "bigint", "sketch": "binary"},
    partition_by=LOAD_DATE,
)


def approx_distinct_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct orders per brand, by day and overall (null `load_dt`), from the stored daily sketches."""
    archive = open_archive(spark, source)
    table = Warehouse.temporary(spark).table(ORDER_SKETCHES)
    lines = facts.with_product(
        archive.rows("pedido_item").filter("id_pedido IS NOT NULL"), archive, "id_marca"
    )
    table.replace(
        lines.groupBy("id_marca", LOAD_DATE).agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("id_pedido", SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    daily = table.read()
    overall = daily.groupBy("id_marca").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        stack([daily, overall])
        .withColumn("approx_orders", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and state."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "vlr_total", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        open_archive(spark, source)
        .current("pedido")
        .filter("id IS NOT NULL AND data IS NOT NULL AND vlr_total IS NOT NULL")
        .groupBy(month_id("data").alias("month_id"), "sgl_uf_entrega")
        .agg(
            F.count("*").alias("orders"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )


def approx_heavy_products(
    spark: SparkSession, source: Source, min_share: float = 0.0045
) -> DataFrame:
    """Find heavy-hitter products per load date: by default, all above 0.5% of lines and none below 0.4%."""
    max_results = int(1 / min_share) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("id_produto"),
        F.lit(2 * max_results),
        F.lit(MAX_TRACKED_PRODUCTS),
    )
    return (
        open_archive(spark, source)
        .rows("pedido_item")
        .filter("id_produto IS NOT NULL")
        .groupBy(LOAD_DATE)
        .agg(F.count("*").alias("day_lines"), top_k.alias("heaviest"))
        .select(
            LOAD_DATE,
            "day_lines",
            F.inline("heaviest").alias("id_produto", "approx_lines"),
        )
        .filter(F.col("approx_lines") >= min_share * F.col("day_lines"))
        .select(LOAD_DATE, "id_produto", "day_lines", "approx_lines")
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each retail feed column per load date: null count, range, maximum length and distinct count.

    Only `approx_distinct` is an estimate. Metrics that don't apply to a column's type are null.
    """
    archive = open_archive(spark, source)

    def profile_feed(feed: str) -> DataFrame:
        df = archive.rows(feed)
        column_profiles = F.array(
            [_profile_column(field) for field in df.schema if field.name != LOAD_DATE]
        )
        daily_profiles = df.groupBy(LOAD_DATE).agg(column_profiles.alias("columns"))
        return daily_profiles.select(
            F.lit(feed).alias("table_name"), LOAD_DATE, F.inline("columns")
        )

    return stack(map(profile_feed, RETAIL_FEEDS))


def _profile_column(field: StructField) -> Column:
    column = named(field.name)

    def restrict_to_type(
        expected_type: type, metric: Column, result_type: str
    ) -> Column:
        return (
            metric if isinstance(field.dataType, expected_type) else F.lit(None)
        ).cast(result_type)

    # Hash the values first because HLL sketches support few input types and ignore empty strings.
    sketch = F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_LG_CONFIG_K
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        restrict_to_type(NumericType, F.min(column), "double").alias("min_number"),
        restrict_to_type(NumericType, F.max(column), "double").alias("max_number"),
        restrict_to_type(DateType, F.min(column), "date").alias("min_date"),
        restrict_to_type(DateType, F.max(column), "date").alias("max_date"),
        restrict_to_type(StringType, F.max(F.length(column)), "int").alias(
            "max_length"
        ),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )
