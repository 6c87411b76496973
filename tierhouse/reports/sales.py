"""Sales dashboard reports. Window partitions hold only one order's lines or rows aggregated by date and brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.amounts import safe_divide, sum_or_zero
from tierhouse.functions.columns import all_not_null
from tierhouse.functions.dates import month_id, month_number
from tierhouse.operators.joins import lookup
from tierhouse.operators.ordered import scan_in_order, top_n_per_group
from tierhouse.reports import facts
from tierhouse.sources.archive import Source, open_archive

ROLLUP_DIMENSIONS = ("month_id", "sgl_uf_entrega", "categoria", "nome_marca")

# A product gets the first class whose threshold (in percent) exceeds the revenue share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales by month, state, category and brand, counting each order once per subtotal.

    Each order's lines are sorted by category and brand, and its first line in each group is flagged. This
    replaces distinct aggregates with plain sums, so subtotals can be computed from the finest-grain aggregates.
    """
    archive = open_archive(spark, source)
    products = facts.with_brand_name(
        archive.current("produto", "id", "id_marca", "categoria"), archive
    )
    catalogue = products.selectExpr("id AS id_produto", "categoria", "nome_marca")
    lines = lookup(
        facts.sold_lines(archive).filter(all_not_null("id_pedido")),
        catalogue,
        ["id_produto"],
    )
    lines = lines.select(
        "id_pedido",
        "categoria",
        "nome_marca",
        "qtd_produto",
        facts.line_value().alias("revenue"),
    )

    # An order has at most one current line per product. The join reuses the window's shuffle.
    order_window = Window.partitionBy("id_pedido").orderBy("categoria", "nome_marca")
    lines = lines.withColumn(
        "before", F.lag(F.struct("categoria", "nome_marca")).over(order_window)
    )
    lines = lines.join(
        archive.current("pedido").withColumnRenamed("id", "id_pedido"), "id_pedido"
    )
    is_first = {2: F.col("before").isNull()}
    is_first[3] = is_first[2] | ~F.col("before.categoria").eqNullSafe(
        F.col("categoria")
    )
    is_first[4] = is_first[3] | ~F.col("before.nome_marca").eqNullSafe(
        F.col("nome_marca")
    )
    base_aggregates = (
        lines.withColumn("month_id", month_id("data"))
        .groupBy(*ROLLUP_DIMENSIONS)
        .agg(
            F.count("*").alias("lines"),
            F.sum("qtd_produto").alias("units"),
            *[
                F.count_if(flag).alias(f"orders_{depth}")
                for depth, flag in is_first.items()
            ],
            F.sum("revenue").alias("revenue"),
            *[
                F.sum(F.when(flag, F.col("vlr_total"))).alias(f"total_{depth}")
                for depth, flag in is_first.items()
            ],
        )
    )

    def select_by_depth(metric: str) -> Column:
        # Month and state are order-level attributes, so the depth-2 metrics also apply to coarser levels.
        return F.expr(
            f"CASE depth WHEN 4 THEN {metric}_4 WHEN 3 THEN {metric}_3 ELSE {metric}_2 END"
        )

    group_keys = [
        F.when(F.col("depth") > i, F.col(name)).alias(name)
        for i, name in enumerate(ROLLUP_DIMENSIONS)
    ]
    return (
        base_aggregates.withColumn("depth", F.explode(F.lit([0, 1, 2, 3, 4])))
        .groupBy("depth", *group_keys)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(select_by_depth("orders")).alias("orders"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero(select_by_depth("total")).alias("order_total"),
        )
    )


def daily_order_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order count, total value and average value per state and day, with rolling 7- and 28-day sums.

    Rolling windows cover calendar days up to and including the row's date, even days without orders.
    """
    daily = (
        open_archive(spark, source)
        .current("pedido")
        .filter(all_not_null("id", "data"))
        .groupBy("sgl_uf_entrega", "data")
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("vlr_total").alias("order_value"),
            F.avg("vlr_total").alias("average_ticket"),
        )
    )

    def rolling_sum(column: str, days: int) -> Column:
        state_window = Window.partitionBy("sgl_uf_entrega").orderBy("day_number")
        return F.sum(column).over(state_window.rangeBetween(1 - days, 0))

    return daily.withColumn("day_number", F.unix_date("data")).select(
        *daily.columns,
        rolling_sum("orders", 7).alias("orders_7d"),
        rolling_sum("order_value", 7).alias("value_7d"),
        rolling_sum("order_value", 28).alias("value_28d"),
    )


def brand_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each brand's monthly revenue, share and rank, with month-over-month and year-over-year ratios.

    Revenue is in cents. A ratio is null if the comparison month had no positive revenue.
    """
    monthly = (
        facts.brand_sales(open_archive(spark, source))
        .groupBy("id_marca", F.trunc("data", "month").alias("month_start"))
        .agg(F.sum(facts.line_cents()).alias("cents"))
    )
    revenue = F.col("cents")
    month_window = Window.partitionBy("month_start")

    def growth_ratio(lag_months: int) -> Column:
        brand_window = Window.partitionBy("id_marca").orderBy("month_number")
        return safe_divide(
            revenue,
            F.sum(revenue).over(brand_window.rangeBetween(-lag_months, -lag_months)),
        )

    return monthly.withColumn("month_number", month_number("month_start")).select(
        *monthly.columns,
        safe_divide(revenue, F.sum(revenue).over(month_window)).alias("share"),
        F.rank().over(month_window.orderBy(revenue.desc())).alias("month_rank"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def top_products(spark: SparkSession, source: Source, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by units sold for each month and category.

    Ties are broken by ascending product id. Products with a null category are ranked as a separate group.
    """
    archive = open_archive(spark, source)
    monthly = (
        facts.with_order_date(facts.sold_lines(archive), archive).groupBy(
            month_id("data").alias("month_id"), "id_produto"
        )
        # Current lines are unique per order and product, so the line count equals the distinct order count.
        .agg(sum_or_zero("qtd_produto").alias("units"), F.count("*").alias("orders"))
    )
    enriched = facts.with_product(monthly, archive, "nome", "categoria", how="inner")
    ranked = top_n_per_group(
        enriched,
        ["month_id", "categoria"],
        [F.desc("units"), F.asc("id_produto")],
        top_n,
    )
    return ranked.selectExpr(
        "month_id",
        "categoria",
        "place",
        "id_produto",
        "nome AS nome_produto",
        "units",
        "orders",
    )


def product_abc(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first 80% of revenue and class B the next 15%, which helps prioritize inventory. Products
    without positive revenue are excluded.
    """
    revenues = (
        facts.sold_lines(open_archive(spark, source))
        .filter(all_not_null("id_pedido", "id_produto"))
        .groupBy("id_produto")
        .agg(F.sum(facts.line_cents()).alias("cents"))
        .filter("cents > 0")
        .withColumns({"descending": -F.col("cents"), "products": F.lit(1)})
    )
    ranked = scan_in_order(
        revenues, [], ["descending", "id_produto"], ["cents", "products"]
    )
    preceding_cents = (F.col("running_cents") - F.col("cents")).cast("decimal(20,0)")
    total_cents = F.col("total_cents").cast("decimal(20,0)")
    classes = [
        F.when(preceding_cents * 100 < total_cents * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "id_produto",
        "cents",
        F.col("running_products").alias("place"),
        (F.col("running_cents") / F.col("total_cents")).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def cancellation_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the line cancellation rate and cancelled value by category, by state, by both and overall.

    `grain` distinguishes subtotal nulls from an unknown category or state.
    """
    archive = open_archive(spark, source)
    lines = facts.with_order(archive.current("pedido_item"), archive, "sgl_uf_entrega")
    base_aggregates = (
        facts.with_product(lines, archive, "categoria")
        .groupBy("categoria", "sgl_uf_entrega")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(facts.is_cancelled()).alias("cancelled_lines"),
            F.sum(F.when(facts.is_cancelled(), facts.line_value())).alias(
                "cancelled_value"
            ),
        )
    )
    cube = base_aggregates.cube("categoria", "sgl_uf_entrega").agg(
        F.lit(["category_state", "category", "state", "all"])[F.grouping_id()].alias(
            "grain"
        ),
        F.sum("lines").alias("lines"),
        F.sum("cancelled_lines").alias("cancelled_lines"),
        (F.sum("cancelled_lines") / F.sum("lines")).alias("cancel_rate"),
        sum_or_zero("cancelled_value").alias("cancelled_value"),
    )
    return cube.select("grain", *[name for name in cube.columns if name != "grain"])
