"""Micro-batch sinks for the streaming tables.

These streams must never drop late rows, so their state has to cover every key ever seen. State is stored
in Parquet tables rather than in Spark's state store: each batch is pre-aggregated by key before the
shuffle, then joined only to the stored rows with matching keys. Writes to these state tables are
append-only. When a key has multiple versions, readers select the latest (merge-on-read), and compaction
runs as a separate step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.amounts import cents
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import matching, not_matching
from tierhouse.operators.merge import (
    AUDIT_DATES,
    INSERTED_ON,
    UPDATED_ON,
    latest_with_audit_dates,
    with_audit_dates,
)
from tierhouse.operators.normalize import coerce_datetimes, stack
from tierhouse.plans.bronze import business_columns
from tierhouse.plans.model import LINES
from tierhouse.plans.store_files import StoreFiles
from tierhouse.quality.report import check_status
from tierhouse.quality.rules import Rule, count_failures, value_counts
from tierhouse.session import PARQUET_BYTES_PER_PARTITION, materialize
from tierhouse.sources.archive import distinct_load_dates
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.streaming.batches import MicroBatch
from tierhouse.tables import FEW_DATES, MANY_WRITERS, Table, TableSpec, Warehouse

LIVE_LINES = replace(
    LINES.silver,
    name="live_lines",
    columns=LINES.silver.columns | {"deliveries": "bigint"},
)

LIVE_ORDERS = TableSpec(
    "silver",
    "live_orders",
    FEEDS["pedido"] | AUDIT_DATES,
    keys=("id",),
    partition_by=INSERTED_ON,
    writers_per_partition=MANY_WRITERS,
)

DAILY_TOTALS = TableSpec(
    "gold",
    "daily_totals",
    {
        "data": "date",
        "sgl_uf_entrega": "string",
        "orders": "bigint",
        "total_cents": "bigint",
    },
    keys=("data", "sgl_uf_entrega"),
)

RECORD_DIGEST = "aud_digest"

DISTINCT_ORDER_RECORDS = TableSpec(
    "bronze",
    "distinct_order_records",
    FEEDS["api_orders"]
    | {"order_date": "timestamp", "update_time": "timestamp", RECORD_DIGEST: "binary"},
)

LIVE_QUALITY = TableSpec(
    "bronze",
    "live_quality_report",
    {
        LOAD_DATE: "date",
        "rule": "string",
        "row_count": "bigint",
        "failed_rows": "bigint",
        "status": "string",
    },
    keys=(LOAD_DATE, "rule"),
)

LIVE_QUALITY_VALUES = TableSpec(
    "bronze",
    "live_quality_values",
    {LOAD_DATE: "date", "rule": "string", "value": "string", "holders": "bigint"},
    keys=(LOAD_DATE, "rule", "value"),
    partition_by=LOAD_DATE,
)


def ingest_store_lines(files: StoreFiles, batch: MicroBatch) -> None:
    """Append a batch's valid CSV lines to bronze and its malformed lines to quarantine."""
    accepted_df, rejected_df = files.split(batch.rows)
    batch.apply_once(files.accepted, lambda table: table.append(accepted_df))
    batch.apply_once(files.quarantine, lambda table: table.append(rejected_df))


def upsert_lines(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append the batch's latest version of each order line, with its source record count in `deliveries`.

    A batch with few load dates is deduplicated per date. Each task's rows are then already sorted by partition, so the
    write needs no further shuffle or sort. A batch with many dates is repartitioned by date to limit the file count.
    """
    spec = LIVE_LINES
    batch_df = batch.rows.select(*LINES.columns, LOAD_DATE)
    if len(batch_df.select(LOAD_DATE).distinct().collect()) <= FEW_DATES:
        lines_df = _to_live_lines_schema(
            latest_per_key(batch_df, [LOAD_DATE, *spec.keys], deliveries=F.count("*"))
        )
        spec = replace(spec, writers_per_partition=None)
    else:
        lines_df = _get_latest_lines(
            _to_live_lines_schema(batch_df.withColumn("deliveries", F.lit(1)))
        )
    batch.apply_once(warehouse.table(spec), lambda table: table.append(lines_df))


def read_current_lines(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each order line written by `upsert_lines`, whether or not the table is compacted.

    A line has at most one version per batch and day, so there is no key skew and versions are shuffled without
    pre-aggregation. Keys are cast back to their numeric source type, which shuffles fewer bytes than strings.
    """
    table = warehouse.table(LIVE_LINES)
    keys = LIVE_LINES.keys
    # Give each task a third of the usual input size, so compaction has enough memory to sort the wider output by date.
    num_tasks = max(
        3 * table.size() // PARQUET_BYTES_PER_PARTITION,
        warehouse.spark.sparkContext.defaultParallelism,
    )
    versions_df = table.read_or_empty().withColumns(
        {key: F.col(key).cast("bigint") for key in keys}
    )
    latest_df = _get_latest_lines(versions_df.repartition(num_tasks, *keys))
    return latest_df.select(*business_columns(LINES), *AUDIT_DATES, "deliveries")


def compact_lines(warehouse: Warehouse) -> None:
    """Compact the table to the latest version of each order line. The stream must not be running."""
    table = warehouse.table(LIVE_LINES)
    table.replace(
        read_current_lines(warehouse), few_dates=len(table.partitions()) <= FEW_DATES
    )


def compact_orders(warehouse: Warehouse) -> None:
    """Compact the orders used for the daily totals to their latest versions. The stream must not be running."""
    orders_table = warehouse.table(LIVE_ORDERS)
    orders_table.replace(_get_latest_orders(orders_table.read_or_empty()))


def _to_live_lines_schema(lines_df: DataFrame) -> DataFrame:
    audited_df = with_audit_dates(lines_df, F.col(LOAD_DATE))
    return audited_df.select(*business_columns(LINES), *AUDIT_DATES, "deliveries")


def _get_latest_lines(lines_df: DataFrame) -> DataFrame:
    return latest_with_audit_dates(
        lines_df, LIVE_LINES.keys, [UPDATED_ON], deliveries=F.sum("deliveries")
    )


def _get_latest_orders(orders_df: DataFrame) -> DataFrame:
    return latest_with_audit_dates(orders_df, LIVE_ORDERS.keys, [UPDATED_ON])


def update_daily_totals(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Update the daily totals by retracting the stored version of each incoming order and adding its latest version.

    The totals are written first, while the orders table still holds the previous state.
    """
    orders_table = warehouse.table(LIVE_ORDERS)
    incoming_df = with_audit_dates(
        batch.rows.filter("id IS NOT NULL"), F.col(LOAD_DATE)
    ).drop(LOAD_DATE)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *DAILY_TOTALS.keys,
            F.lit(sign),
            sign * F.zeroifnull(cents(F.col("vlr_total"))),
        )

    def apply_deltas(totals_table: Table) -> None:
        before_df = materialize(
            _get_latest_orders(
                matching(orders_table.read_or_empty(), incoming_df, ["id"])
            )
        )
        after_df = _get_latest_orders(before_df.unionByName(incoming_df))
        combined_df = (
            totals_table.read_or_empty()
            .union(to_deltas(before_df, -1))
            .union(to_deltas(after_df, 1))
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("orders", "total_cents")]
        totals_table.replace(
            combined_df.groupBy(*DAILY_TOTALS.keys).agg(*sum_exprs).filter("orders > 0")
        )

    batch.apply_once(warehouse.table(DAILY_TOTALS), apply_deltas)
    batch.apply_once(
        orders_table, lambda table: table.append(_get_latest_orders(incoming_df))
    )


def append_new_records(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Parse the timestamps of API order records and append the records not already in the table.

    Records are deduplicated by their SHA-256 digest, so that is the only stored column a batch reads.
    """
    record_json = F.to_json(
        F.struct(*FEEDS["api_orders"]), {"timeZone": "UTC", "ignoreNullFields": "true"}
    )
    records_df = coerce_datetimes(batch.rows.drop(LOAD_DATE)).distinct()

    def append_deduplicated(table: Table) -> None:
        hashed_df = materialize(
            records_df.withColumn(RECORD_DIGEST, F.unhex(F.sha2(record_json, 256)))
        )
        existing_df = matching(table.read_or_empty(), hashed_df, [RECORD_DIGEST])
        table.append(not_matching(hashed_df, existing_df, [RECORD_DIGEST]))

    batch.apply_once(warehouse.table(DISTINCT_ORDER_RECORDS), append_deduplicated)


def update_quality_report(
    warehouse: Warehouse, rules: Sequence[Rule], batch: MicroBatch
) -> None:
    """Add in-batch rule failures and cross-batch duplicates to each day's quality report.

    The report is written first, while the values table still holds only earlier batches.
    """
    values_table = warehouse.table(LIVE_QUALITY_VALUES)
    incoming_df = _count_uniqueness_values(batch.rows, rules)
    rule_name = F.lit([rule.name for rule in rules])[F.col("rule_no")]
    batch_failures_df = count_failures(batch.rows, rules, [LOAD_DATE]).withColumn(
        "rule", rule_name
    )

    def merge_counts(report_table: Table) -> None:
        dupes_df = _find_cross_batch_duplicates(
            incoming_df, values_table.read_or_empty(distinct_load_dates(batch.rows))
        )
        totals_df = (
            stack([report_table.read_or_empty(), batch_failures_df, dupes_df])
            .groupBy(*LIVE_QUALITY.keys)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("failed_rows").alias("failed_rows"),
            )
        )
        report_table.replace(
            totals_df.withColumn("status", check_status(F.col("failed_rows")))
        )

    batch.apply_once(warehouse.table(LIVE_QUALITY), merge_counts)
    batch.apply_once(values_table, lambda table: table.append(incoming_df))


def _count_uniqueness_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the occurrences of each value per uniqueness rule and load date."""
    values_df = LIVE_QUALITY_VALUES.no_rows(df.sparkSession)
    for rule in rules:
        if rule.compares_rows:
            counts_df = value_counts(df, rule, [LOAD_DATE]).withColumn(
                "rule", F.lit(rule.name)
            )
            values_df = values_df.union(
                counts_df.selectExpr(LOAD_DATE, "rule", "string(_value)", "_holders")
            )
    return values_df


def _find_cross_batch_duplicates(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Count rows whose value is unique within this batch or within earlier batches, but appears in both."""
    join_keys = list(LIVE_QUALITY_VALUES.keys)
    prior_df = (
        matching(existing_df, incoming_df, join_keys)
        .groupBy(join_keys)
        .agg(F.sum("holders").alias("earlier_holders"))
    )
    failed_rows_expr = "int(holders = 1) + int(earlier_holders = 1) AS failed_rows"
    return incoming_df.join(prior_df, join_keys).selectExpr(
        *LIVE_QUALITY.keys, failed_rows_expr
    )
