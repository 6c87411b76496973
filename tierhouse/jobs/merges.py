"""Jobs that apply each merge strategy to the archive's incremental deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.parsing import parse_instant, parse_number
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import matching, not_matching
from tierhouse.operators.merge import (
    AUDIT_DATES,
    INSERTED_ON,
    merge_into,
    upsert,
    upsert_if_newer,
    with_audit_dates,
)
from tierhouse.operators.normalize import coerce_datetimes, stack
from tierhouse.plans import bronze, gold
from tierhouse.plans.model import ENTITIES, GOLD_ORDERS, LINES, Entity
from tierhouse.plans.service_config import ServiceConfig
from tierhouse.session import materialize
from tierhouse.sources.archive import CLOSING_DATE, OPENING_DATE, Source, open_archive
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.tables import MANY_WRITERS, TableSpec, Warehouse

LINES_BY_ORDER = replace(
    LINES.silver,
    name="lines_by_order",
    columns=FEEDS[LINES.feed] | AUDIT_DATES,
    keys=("id_pedido",),
)

SERVICE_ORDERS = TableSpec(
    "silver",
    "service_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_amount": "double",
        "status": "string",
        "order_date": "timestamp",
        "update_time": "timestamp",
        LOAD_DATE: "date",
        **AUDIT_DATES,
    },
    keys=("order_id",),
    partition_by=INSERTED_ON,
    writers_per_partition=MANY_WRITERS,
)


def merge_upsert(
    spark: SparkSession, source: Source, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Upsert all later product rows into the initial load.

    Rows for existing products are deduplicated to the latest per id, as multiple matches would be a merge conflict.
    Rows with new or null ids are inserted without deduplication. `action` records the outcome for each row.
    """
    archive = open_archive(spark, source)
    products = archive.rows("produto")
    first_load_date = min(archive.days("produto"), default=run_date)
    target = with_audit_dates(
        archive.delivery("produto", first_load_date), first_load_date
    )
    incremental_rows = products.filter(F.col(LOAD_DATE) > first_load_date)
    updates = latest_per_key(
        matching(incremental_rows, target, ["id"]), ["id"], [LOAD_DATE]
    )
    incoming = updates.unionByName(not_matching(incremental_rows, target, ["id"]))
    return _store_and_merge(target, incoming, ["id"], run_date)


def merge_guarded(spark: SparkSession, source: Source) -> DataFrame:
    """Merge all order rows, allowing only the latest load to match, so older rows are reinserted as duplicates.

    This shows the effect of a date predicate in the merge condition when bronze retains history, and is why
    the daily run filters to the day's snapshot before merging.
    """
    archive = open_archive(spark, source)
    orders = archive.rows("pedido")
    run_date = max(archive.days("pedido"), default=CLOSING_DATE)
    is_run_date = F.col(LOAD_DATE) == run_date
    has_id = F.col("id").isNotNull()
    existing_orders = latest_per_key(
        orders.filter(has_id & ~is_run_date), ["id"], [LOAD_DATE]
    )
    target = with_audit_dates(existing_orders, F.col(LOAD_DATE)).drop(LOAD_DATE)
    incoming = latest_per_key(orders.filter(has_id & is_run_date), ["id"]).union(
        orders.filter(~(has_id & is_run_date))
    )
    return _store_and_merge(target, incoming, ["id"], run_date, guard=is_run_date)


def merge_composite(
    spark: SparkSession,
    source: Source,
    snapshot_date: date = OPENING_DATE,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Merge current wide rows into an older snapshot on the composite key, leaving stale and duplicate rows.

    A row with a null product or brand id never matches, and a brand change produces a new key. `gold.update`
    avoids both problems; `action` shows how many rows are affected.
    """
    archive = open_archive(spark, source)
    columns = [*GOLD_ORDERS.keys, "vlr_unitario", "qtd_produto"]
    target = with_audit_dates(
        gold.from_archive(archive, as_of=snapshot_date).select(columns), snapshot_date
    )
    return _store_and_merge(
        target, gold.from_archive(archive).select(columns), GOLD_ORDERS.keys, run_date
    )


def _store_and_merge(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    run_date: date,
    guard: Column | None = None,
) -> DataFrame:
    """Merge `incoming` into a temporary copy of `target`; `action` marks each row as kept, updated or inserted."""
    target = target.withColumn("action", F.lit("kept"))
    spec = TableSpec("silver", "merged", dict(target.dtypes), tuple(keys))
    table = Warehouse.temporary(target.sparkSession).table(spec)
    table.replace(target)
    merge_into(
        table,
        materialize(incoming, compact=True),
        run_date,
        guard=guard,
        action_column="action",
    )
    return table.read()


def merge_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the load dates and keys where merging on each table's first key column would fail without deduplication.

    A key conflicts when it is duplicated within a load and already appeared in an earlier one. The key is
    the order id for order lines and the month for sales targets.
    """
    archive = open_archive(spark, source)

    def select_merge_keys(entity: Entity) -> DataFrame:
        df = archive.rows(entity.feed).select(
            *bronze.business_columns(entity), LOAD_DATE
        )
        key = F.col(entity.silver.keys[0]).alias("key_value")
        return df.select(F.lit(entity.feed).alias("table_name"), LOAD_DATE, key)

    key_counts = (
        stack(map(select_merge_keys, ENTITIES))
        .filter(F.col("key_value").isNotNull())
        .groupBy("table_name", LOAD_DATE, "key_value")
        .agg(F.count("*").alias("source_rows"))
    )
    first_load_date = F.min(LOAD_DATE).over(
        Window.partitionBy("table_name", "key_value")
    )
    return key_counts.withColumn("first_load_dt", first_load_date).filter(
        "source_rows > 1 AND first_load_dt < load_dt"
    )


def order_lines_replace(spark: SparkSession, source: Source) -> DataFrame:
    """Replace all lines of each incoming order, deleting omitted lines and preserving repeated products.

    Lines have no line number, so the order is the only unit that can be replaced safely. Both audit
    dates are tracked at the order level.
    """
    archive = open_archive(spark, source)
    table = Warehouse.temporary(spark).table(LINES_BY_ORDER)
    table.create()
    for load_date in archive.days(LINES.feed):
        upsert(
            table,
            archive.delivery(LINES.feed, load_date).filter("id_pedido IS NOT NULL"),
            load_date,
            whole_groups=True,
        )
    return table.read()


def api_orders_to_silver(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert API orders into a typed silver table, keeping the latest version of each order.

    Versions can arrive out of order, so they are ranked by `update_time`, with the load date only as a
    tiebreaker. Unparseable timestamps and totals become null.
    """
    archive = open_archive(spark, source)
    table = Warehouse.temporary(spark).table(SERVICE_ORDERS)
    endpoint = ServiceConfig.default().endpoints["orders"]
    table.create()
    for load_date in archive.days("api_orders"):
        extract = (
            archive.rows_of_day("api_orders", load_date)
            .drop("coupon", "note")
            .filter("id IS NOT NULL")
        )
        latest_orders = latest_per_key(
            extract, ["id"], [parse_instant(F.col("update_time"))]
        )
        typed = coerce_datetimes(latest_orders).withColumn(
            "total", parse_number(F.col("total"))
        )
        upsert_if_newer(
            table,
            with_audit_dates(endpoint.canonical(typed), load_date),
            ["update_time", LOAD_DATE],
        )
    return table.read().drop(LOAD_DATE)
