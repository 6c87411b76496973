"""Table maintenance jobs: range scans, reclustering, rollback and sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.sampling import is_sampled
from tierhouse.operators.joins import lookup, matching
from tierhouse.operators.merge import AUDIT_DATES, UPDATED_ON, with_audit_dates
from tierhouse.operators.normalize import stack
from tierhouse.plans import bronze, silver
from tierhouse.plans.model import LINES, ORDERS, SNAPSHOT_DATE
from tierhouse.session import run_concurrently, materialize, transient_steps
from tierhouse.sources.archive import OPENING_DATE, Source, open_archive
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.tables import TableSpec, Warehouse

ORDER_BATCHES = TableSpec(
    "bronze",
    "order_batches",
    ORDERS.columns | {SNAPSHOT_DATE: "date"},
    partition_by=SNAPSHOT_DATE,
    cluster_by=("month_id", "sgl_uf_entrega"),
)


def layer_table_scan(
    spark: SparkSession,
    source: Source,
    start_date: date = date(2024, 2, 1),
    end_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Read a range of order dates from prod (all deliveries) and dev (first delivery only).

    Tables are resolved by environment, layer and name. Partition pruning limits the scan to the date range,
    which is inclusive at both ends.
    """
    archive = open_archive(spark, source)
    warehouse = Warehouse.temporary(spark)
    first_day = min(archive.days(ORDERS.feed), default=OPENING_DATE)
    orders_by_env = {
        "prod": archive.rows(ORDERS.feed),
        "dev": archive.rows_of_day(ORDERS.feed, first_day),
    }

    def write_and_scan(env: str) -> DataFrame:
        env_warehouse = warehouse.environment(env)
        orders = with_audit_dates(orders_by_env[env], F.col(LOAD_DATE))
        env_warehouse.table(ORDERS.silver).replace(
            orders.select(*bronze.business_columns(ORDERS), *AUDIT_DATES)
        )
        orders_in_range = env_warehouse.find("silver", "bt_pedido").read_between(
            start_date, end_date
        )
        dataset = F.lit(env_warehouse.dataset("silver")).alias("dataset")
        return orders_in_range.select(
            dataset, "id", "data_pedido_dt", "sgl_uf_entrega", "vlr_total"
        )

    return stack(run_concurrently(spark, write_and_scan, orders_by_env))


def append_and_recluster(spark: SparkSession, source: Source) -> DataFrame:
    """Append each day's orders by column name, then rewrite the table clustered by month and state."""
    archive = open_archive(spark, source)
    table = Warehouse.temporary(spark).table(ORDER_BATCHES)

    def append_day(day: date) -> None:
        batch = archive.delivery(ORDERS.feed, day)
        table.append(
            batch.select(
                F.lit(day).alias(SNAPSHOT_DATE), *bronze.business_columns(ORDERS)
            )
        )

    table.create()
    run_concurrently(spark, append_day, archive.days(ORDERS.feed))
    table.recluster()
    return table.read()


def delivery_withdrawal(
    spark: SparkSession, source: Source, day: date = date(2024, 3, 11)
) -> DataFrame:
    """Roll back one day's delivery and report whether each order was removed, restored or kept.

    An order is removed if it appeared only in that delivery. It is restored to its previous version if that
    delivery held its latest one.
    """
    warehouse = Warehouse.temporary(spark)
    bronze.backfill(warehouse, ORDERS, open_archive(spark, source).rows(ORDERS.feed))
    silver.restate(warehouse, ORDERS)
    pre_rollback_df = warehouse.read(ORDERS.silver).select(
        "id", F.col(UPDATED_ON).alias("last_delivered")
    )
    silver.roll_back_delivery(warehouse, ORDERS, day)
    outcome = (
        F.when(F.col(UPDATED_ON).isNull(), "removed")
        .when(F.col("last_delivered") == day, "restored")
        .otherwise("kept")
    )
    return lookup(
        pre_rollback_df, warehouse.read(ORDERS.silver), ["id"], nulls_match=True
    ).select(
        F.col("id").cast("bigint"),
        outcome.alias("outcome"),
        F.col("data_pedido_dt").alias("data"),
        "sgl_uf_entrega",
        "vlr_total",
        *AUDIT_DATES,
    )


def dev_environment_sample(
    spark: SparkSession, source: Source, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Populate the dev bronze layer with a deterministic sample of orders, including all their deliveries and lines.

    Returns the order and line row counts for each sampled order. Lines are filtered by the same hash before the
    join with orders, so only the sample is shuffled.
    """
    archive = open_archive(spark, source)
    warehouse = Warehouse.temporary(spark).environment("dev")
    orders = archive.rows(ORDERS.feed).filter(is_sampled(F.col("id"), fraction, seed))
    lines = archive.rows(LINES.feed).filter(
        is_sampled(F.col("id_pedido"), fraction, seed)
    )
    bronze.backfill(warehouse, ORDERS, orders)
    with transient_steps():
        lines = materialize(
            matching(lines, orders.selectExpr("id AS id_pedido"), ["id_pedido"])
        )
        bronze.backfill(warehouse, LINES, lines)

    def count_rows_per_order(table: TableSpec, key: str, alias: str) -> DataFrame:
        return (
            warehouse.read(table)
            .groupBy(F.col(key).cast("bigint").alias("id"))
            .agg(F.count("*").alias(alias))
        )

    order_counts = count_rows_per_order(ORDERS.bronze, "id", "order_rows")
    line_counts = count_rows_per_order(LINES.bronze, "id_pedido", "line_rows")
    return order_counts.join(line_counts, "id", "left").withColumn(
        "line_rows", F.zeroifnull("line_rows")
    )
