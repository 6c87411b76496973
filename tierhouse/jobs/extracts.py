"""Jobs that filter, normalize and load decoded API records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.parsing import parse_number
from tierhouse.operators.normalize import (
    SOURCE_TABLE,
    coerce_datetimes,
    column_completeness,
    normalize,
    stack,
    union_with_schema,
    tag_source,
)
from tierhouse.plans.intake import extract_and_load
from tierhouse.plans.service_config import ServiceConfig
from tierhouse.session import run_concurrently, materialize
from tierhouse.sources.archive import Source, open_archive
from tierhouse.sources.feeds import FEEDS, LOAD_DATE, RECORD_FEEDS
from tierhouse.tables import TableSpec, Warehouse

COMPLETED_ORDERS = TableSpec(
    "bronze",
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_amount": "double",
        "status": "string",
        "order_date": "string",
        "update_time": "string",
        "coupon": "string",
        "note": "string",
        LOAD_DATE: "date",
    },
    partition_by=LOAD_DATE,
)

NORMALIZED_CUSTOMER_COLUMNS = {
    "id": "string",
    "name": "string",
    "email": "string",
    "phone": "string",
    "active": "boolean",
    "created_at": "string",
    "birth_date": "timestamp",
    "last_login_time": "timestamp",
    "updated_by": "timestamp",
    SOURCE_TABLE: "string",
}


def api_customers_load(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the bronze table with active, recently created customers, using canonical column names."""
    endpoint = ServiceConfig.default().endpoints["customers"]
    table = Warehouse.temporary(spark).find("bronze", endpoint.target_table)
    table.replace(
        endpoint.canonical(
            endpoint.filtered(open_archive(spark, source).rows("api_customers"))
        )
    )
    return table.read().select(
        "customer_id", "customer_name", "email", "created_at", LOAD_DATE
    )


def api_orders_append(spark: SparkSession, source: Source) -> DataFrame:
    """Append each day's completed orders to bronze, using canonical column names."""
    archive = open_archive(spark, source)
    table = Warehouse.temporary(spark).table(COMPLETED_ORDERS)
    endpoint = ServiceConfig.default().endpoints["orders"]
    table.create()
    for load_date in archive.days("api_orders"):
        orders = endpoint.canonical(
            endpoint.filtered(archive.rows_of_day("api_orders", load_date))
        )
        table.append(
            orders.withColumn("order_amount", parse_number(F.col("order_amount")))
        )
    return table.read().select(
        "order_id", "customer_id", "order_amount", "coupon", LOAD_DATE
    )


def drop_null_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Write each daily extract without its all-null columns, and report which columns were retained."""
    archive = open_archive(spark, source)
    warehouse = Warehouse.temporary(spark)
    column_stats = [
        tag_source(column_completeness(archive.rows(feed), [LOAD_DATE]), name)
        for name, feed in RECORD_FEEDS.items()
    ]
    report = materialize(
        stack(column_stats).select(
            SOURCE_TABLE,
            LOAD_DATE,
            "column_name",
            "row_count",
            "filled",
            (F.col("filled") > 0).alias("kept"),
        )
    )

    def write_extract(extract: tuple) -> None:
        endpoint, load_date, columns = extract
        feed = RECORD_FEEDS[endpoint]
        df = archive.rows_of_day(feed, load_date).select(
            *[name for name in FEEDS[feed] if name in columns], LOAD_DATE
        )
        warehouse.find("bronze", f"{endpoint}_{load_date:%Y%m%d}").replace(df)

    retained_columns = F.collect_set(F.when(F.col("kept"), F.col("column_name")))
    run_concurrently(
        spark,
        write_extract,
        report.groupBy(SOURCE_TABLE, LOAD_DATE).agg(retained_columns).collect(),
    )
    return report


def normalize_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize all customer records as one extract: drop all-null columns, parse timestamps and deduplicate.

    Timestamp columns are detected by name, so `updated_by` becomes a null timestamp and
    `created_at` remains a string.
    """
    customers = open_archive(spark, source).rows("api_customers").drop(LOAD_DATE)
    table = Warehouse.temporary(spark).find("bronze", "customers")
    extract_and_load(lambda: tag_source(normalize(customers), "customers"), table)
    return union_with_schema(spark, NORMALIZED_CUSTOMER_COLUMNS, [table.read()])


def load_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return row and column counts for each daily extract, before and after normalization."""
    archive = open_archive(spark, source)

    def compute_metrics(endpoint: str, feed: str) -> DataFrame:
        records = archive.rows(feed)
        raw_counts = (
            column_completeness(records, [LOAD_DATE])
            .groupBy(LOAD_DATE, F.col("row_count").alias("rows_before"))
            .agg(
                F.count("*").alias("columns_before"),
                F.count_if(F.col("filled") > 0).alias("columns_after"),
            )
        )
        distinct_counts = (
            coerce_datetimes(records)
            .distinct()
            .groupBy(LOAD_DATE)
            .agg(F.count("*").alias("rows_after"))
        )
        return tag_source(raw_counts.join(distinct_counts, LOAD_DATE), endpoint)

    metrics = stack(
        compute_metrics(endpoint, feed) for endpoint, feed in RECORD_FEEDS.items()
    )
    return metrics.select(
        SOURCE_TABLE,
        LOAD_DATE,
        "rows_before",
        "rows_after",
        "columns_before",
        "columns_after",
    )


def union_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Union API customers, API orders and file-based orders by column name, tagging each row with its source.

    `id` is numeric in one source and a string in the others, so it is cast to string.
    """
    archive = open_archive(spark, source)
    sources = {**RECORD_FEEDS, "pedido": "pedido"}
    unioned = stack(
        tag_source(archive.rows(feed), name) for name, feed in sources.items()
    )
    return unioned.select(
        SOURCE_TABLE, *[name for name in unioned.columns if name != SOURCE_TABLE]
    )
