"""Silver layer: the current state of each brand, product, sales target, order and order line."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import matching, not_matching
from tierhouse.operators.merge import (
    INSERTED_ON,
    UPDATED_ON,
    latest_with_audit_dates,
    rewrite_keys,
    upsert,
    upsert_if_newer,
    with_audit_dates,
)
from tierhouse.plans import bronze
from tierhouse.plans.model import SNAPSHOT_DATE, Entity
from tierhouse.quality.actions import quarantine_table, split_by_rules
from tierhouse.quality.report import check_table, store_report
from tierhouse.quality.rules import Rule
from tierhouse.session import materialize, transient_steps
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Number of recent merges whose table version and snapshot date are kept in the table metadata.
MAX_MERGE_HISTORY = 32


def merge_day(
    warehouse: Warehouse, entity: Entity, run_date: date, rules: Sequence[Rule] = ()
) -> int:
    """Upsert the run date's bronze snapshot and return the number of duplicate rows dropped from it.

    If `rules` are given, the day's quality report is stored and rows that violate a rule are quarantined.
    Days must be merged oldest first, since an older one would overwrite newer values; use `load_late_delivery`
    to backfill. Any duplicate keys left by a full refresh are removed before the merge.
    """
    table = warehouse.table(entity.silver)
    keys = entity.silver.keys
    if run_date < (watermark := merged_up_to(table)):
        raise ValueError(
            f"{table.spec.name} already holds {watermark}, which is after {run_date}; backfill that day"
        )
    _deduplicate_table(table, entity)
    snapshot_df = (
        warehouse.table(entity.bronze).read({run_date}).select(*entity.columns)
    )
    dedup_metrics = Observation()
    with transient_steps():
        if rules:
            store_report(
                warehouse, check_table(entity.feed, snapshot_df, rules), run_date
            )
            snapshot_df, rejected_df = split_by_rules(snapshot_df, rules)
            quarantine_table(warehouse, entity.feed).replace_day(rejected_df, run_date)
        else:
            _clear_quarantine(warehouse, entity, run_date)
        deduped_df = latest_per_key(
            snapshot_df, keys, _tie_breakers(entity), repeats=F.count("*") - 1
        )
        deduped_df = deduped_df.observe(
            dedup_metrics, F.sum("repeats").alias("repeats")
        ).drop("repeats")
        deduped_df = materialize(deduped_df, compact=True)
        upsert(_with_merge_marker(table, run_date), deduped_df, run_date)
    duplicate_count = dedup_metrics.get["repeats"] or 0
    log.info(
        "merged %s into %s, dropping %d repeated rows",
        run_date,
        entity.silver.name,
        duplicate_count,
    )
    return duplicate_count


def merged_up_to(table: Table) -> date:
    """Return a silver table's high watermark: the latest date merged, or `date.min` if there is none."""
    return date.fromisoformat(table.marks().get("merged_up_to", str(date.min)))


def days_merged_since(table: Table, version: int) -> list[date] | None:
    """Return the update dates of rows changed after `version`, or None if any change wasn't a recorded merge."""
    merges = _read_merge_history(table)
    latest_version = table.version()
    days = [
        merges.get(merge_version)
        for merge_version in range(version + 1, latest_version + 1)
    ]
    if version > latest_version or None in days or table.marks().get("holds_repeats"):
        return None
    return [date.fromisoformat(day) for day in days]


def full_refresh(warehouse: Warehouse, entity: Entity, run_date: date) -> None:
    """Overwrite the silver table with all bronze rows, including duplicates.

    This is equivalent to merging into a truncated table: nothing can match, so no join is needed.
    """
    df = with_audit_dates(
        warehouse.read(entity.bronze).select(*entity.columns), run_date
    )
    table = warehouse.table(entity.silver).marking(
        merged_up_to=str(run_date), holds_repeats=True
    )
    if entity.silver.layout == (INSERTED_ON,):
        # All rows have the same insert date, so no sort is needed.
        table.replace(df, few_dates=True)
    else:
        table.replace_in_bulk(df)


def current_state(entity: Entity, snapshots: DataFrame) -> DataFrame:
    """Return the latest row per key in one aggregation, equivalent to merging bronze `snapshots` day by day."""
    audit_dates = {INSERTED_ON: F.min(SNAPSHOT_DATE), UPDATED_ON: F.max(SNAPSHOT_DATE)}
    df = snapshots.select(*entity.columns, SNAPSHOT_DATE)
    order_by = [SNAPSHOT_DATE, *_tie_breakers(entity)]
    return latest_per_key(df, entity.silver.keys, order_by, **audit_dates).drop(
        SNAPSHOT_DATE
    )


def restate(warehouse: Warehouse, entity: Entity) -> None:
    """Rebuild the silver table from all non-quarantined bronze rows, deriving audit dates from snapshot dates."""
    bronze_table = warehouse.table(entity.bronze)
    watermark = max(bronze_table.partitions(), default=date.min)
    table = warehouse.table(entity.silver).marking(
        merged_up_to=str(watermark), holds_repeats=False
    )
    table.replace(
        current_state(
            entity, _exclude_quarantined(warehouse, entity, bronze_table.read())
        )
    )


def roll_back_delivery(warehouse: Warehouse, entity: Entity, day: date) -> None:
    """Roll back one day's delivery from bronze and silver, as if it had never been loaded.

    Only that delivery's keys are recomputed, using the same logic as `restate`. The bronze partition identifies
    those keys, so it is deleted last, which makes an interrupted rollback safe to rerun.
    """
    bronze_table = warehouse.table(entity.bronze)
    days = bronze_table.partitions()
    if day not in days:
        return
    rollback_df = bronze_table.read({day})
    remaining_df = matching(
        bronze_table.read(days - {day}),
        rollback_df,
        entity.silver.keys,
        nulls_match=True,
    )
    restored_df = current_state(
        entity, _exclude_quarantined(warehouse, entity, remaining_df)
    )
    rewrite_keys(warehouse.table(entity.silver), rollback_df, lambda _: restored_df)
    _clear_quarantine(warehouse, entity, day)
    bronze_table.delete_day(day)


def load_late_delivery(
    warehouse: Warehouse, entity: Entity, delivery: DataFrame, day: date
) -> None:
    """Backfill `delivery` into bronze and silver as of `day`, replacing any existing delivery for that day.

    Conflicts with silver rows are resolved by update date, so backfilling a missed day reads no other snapshot.
    """
    bronze_table = warehouse.table(entity.bronze)
    table = warehouse.table(entity.silver)
    _deduplicate_table(table, entity)
    with transient_steps():
        if day in bronze_table.partitions():
            # Materialize first so an unreadable delivery fails before the existing one is deleted.
            delivery = materialize(delivery)
            roll_back_delivery(warehouse, entity, day)
        bronze.load_day(warehouse, entity, delivery, day)
    table = _with_merge_marker(table, day)
    upsert_if_newer(
        table,
        current_state(entity, bronze_table.read({day})),
        [UPDATED_ON, *_tie_breakers(entity)],
    )


def _read_merge_history(table: Table) -> dict[int, str]:
    return dict(json.loads(table.marks().get("merges", "[]")))


def _with_merge_marker(table: Table, day: date) -> Table:
    """Return a table handle whose next write is recorded as the merge of `day`."""
    merges = [*_read_merge_history(table).items(), (table.version() + 1, str(day))][
        -MAX_MERGE_HISTORY:
    ]
    return table.marking(
        merged_up_to=str(max(day, merged_up_to(table))), merges=json.dumps(merges)
    )


def _deduplicate_table(table: Table, entity: Entity) -> None:
    if table.marks().get("holds_repeats"):
        # Omit the run's pending markers, or a resumed run would treat the day as already merged.
        target_table = replace(table, pending_marks={"holds_repeats": False})
        target_table.replace(
            latest_with_audit_dates(
                table.read(), entity.silver.keys, _tie_breakers(entity)
            )
        )


def _exclude_quarantined(
    warehouse: Warehouse, entity: Entity, snapshots: DataFrame
) -> DataFrame:
    """Filter out the bronze rows that were quarantined when their snapshot was merged."""
    quarantine = quarantine_table(warehouse, entity.feed)
    if not quarantine.exists():
        return snapshots
    rejected_df = quarantine.read().withColumnRenamed(LOAD_DATE, SNAPSHOT_DATE)
    return not_matching(
        snapshots, rejected_df, [SNAPSHOT_DATE, *entity.columns], nulls_match=True
    )


def _clear_quarantine(warehouse: Warehouse, entity: Entity, day: date) -> None:
    quarantine = quarantine_table(warehouse, entity.feed)
    if day in quarantine.partitions():
        quarantine.delete_day(day)


def _tie_breakers(entity: Entity) -> list[Column]:
    """Return the non-key ID columns, cast from string back to their source type so they sort numerically."""
    return [
        F.col(name).cast("bigint")
        for name, dtype in entity.columns.items()
        if name not in entity.silver.keys
        and (dtype, FEEDS[entity.feed].get(name)) == ("string", "bigint")
    ]
