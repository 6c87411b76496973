"""Jobs that derive change history from daily snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.amounts import cents
from tierhouse.functions.dates import month_id
from tierhouse.operators.history import (
    VERSION_COLUMNS,
    change_feed,
    daily_states,
    lookup_as_of,
    record_versions,
)
from tierhouse.sources.archive import Source, open_archive
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.tables import MANY_WRITERS, TableSpec, Warehouse

PRODUCT_HISTORY = TableSpec(
    "silver",
    "product_history",
    {"id": "bigint", "version_no": "int"} | FEEDS["produto"] | VERSION_COLUMNS,
    keys=("id",),
    partition_by="valid_from",
    writers_per_partition=MANY_WRITERS,
)


def delivery_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each delivery of an order as an insert, an update or unchanged, and list the changed columns.

    Returns one row per order and load date, compared with that order's previous load. An order that is
    missing from a load is not treated as deleted.
    """
    return change_feed(
        open_archive(spark, source).rows("pedido"), ["id"], LOAD_DATE
    ).select(
        "id",
        LOAD_DATE,
        "change",
        "changed_columns",
        "data",
        "sgl_uf_entrega",
        "vlr_total",
        F.col("previous.load_dt").alias("previous_load_dt"),
        F.col("previous.vlr_total").alias("previous_vlr_total"),
    )


def product_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each product's brand, name and category.

    `valid_to` is the start date of the next version, or null for the current one. Reverting to earlier values
    also creates a new version.
    """
    archive = open_archive(spark, source)
    history = Warehouse.temporary(spark).table(PRODUCT_HISTORY)
    history.create()
    for load_date in archive.days("produto"):
        record_versions(history, archive.delivery("produto", load_date), load_date)
    return history.read()


def lines_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each order line with the category and brand as of its load date.

    Unlike gold, the result never changes once a line is loaded, so past reports are reproducible. If a product
    arrives after the line, the line's product attributes are null.
    """
    archive = open_archive(spark, source)
    lines = archive.rows("pedido_item").select(
        "id_pedido", "id_produto", "qtd_produto", LOAD_DATE
    )
    products = archive.rows("produto").withColumnsRenamed(
        {"id": "id_produto", LOAD_DATE: "product_load_dt"}
    )
    brands = archive.rows("marca").toDF("id_marca", "nome_marca", "brand_load_dt")
    with_product = lookup_as_of(
        lines, products, ["id_produto"], LOAD_DATE, "product_load_dt"
    )
    with_brand = lookup_as_of(
        with_product, brands, ["id_marca"], LOAD_DATE, "brand_load_dt"
    )
    return with_brand.select(
        *lines.columns, "product_load_dt", "categoria", "id_marca", "nome_marca"
    )


def late_order_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Report how late-arriving and corrected orders change monthly order counts and totals at each load.

    Uses deltas instead of rebuilding a snapshot per day. Each delivery adds an order to its month and subtracts
    the previous version from that version's month. Monthly figures are the running sum of those deltas.
    """
    archive = open_archive(spark, source)

    def build_delta(date_column: str, total_column: str, sign: int) -> Column:
        amount = sign * F.zeroifnull(cents(F.col(total_column)))
        return F.struct(
            month_id(date_column).alias("month_id"),
            F.lit(sign).alias("n"),
            amount.alias("cents"),
        )

    deltas = F.array(
        build_delta("data", "vlr_total", 1),
        build_delta("previous.data", "previous.vlr_total", -1),
    )
    changes = (
        daily_states(archive.rows("pedido"), ["id"], LOAD_DATE)
        .select(F.col(LOAD_DATE).alias("changed_on"), F.inline(deltas))
        .filter(F.col("month_id").isNotNull())
        .groupBy("month_id", "changed_on")
        .agg(
            F.struct(F.sum("n").alias("n"), F.sum("cents").alias("cents")).alias(
                "change"
            )
        )
        .groupBy("month_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("changed_on", "change"))).alias(
                "change_by_day"
            )
        )
    )
    load_dates = F.explode(F.lit(archive.days("pedido")).cast("array<date>"))
    change = F.try_element_at("change_by_day", F.col(LOAD_DATE))
    orders_change = F.zeroifnull(change["n"])
    cents_change = F.zeroifnull(change["cents"])
    cumulative_window = Window.partitionBy("month_id").orderBy(LOAD_DATE)
    restated = changes.withColumn(LOAD_DATE, load_dates).select(
        LOAD_DATE,
        "month_id",
        F.sum(orders_change).over(cumulative_window).alias("orders"),
        F.sum(cents_change).over(cumulative_window).alias("total_cents"),
        orders_change.alias("orders_change"),
        cents_change.alias("cents_change"),
    )
    return restated.filter("orders > 0 OR orders_change < 0")
