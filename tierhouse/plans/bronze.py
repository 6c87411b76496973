"""Bronze layer: daily snapshots of all source rows, with typed columns and audit metadata."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_id, month_id_from_parts
from tierhouse.plans.model import ORDERS, SNAPSHOT_DATE, SOURCE, TARGETS, Entity
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.tables import Warehouse


def derived_columns(entity: Entity) -> dict[str, Column]:
    """Return expressions for the entity's columns that are renamed or computed from its feed."""
    if entity is ORDERS:
        return {"data_pedido_dt": F.col("data"), "month_id": month_id("data")}
    if entity is TARGETS:
        return {"month_id": month_id_from_parts(F.col("ano"), F.col("mes"))}
    return {}


def business_columns(entity: Entity) -> list[Column]:
    """Return expressions that map source columns to the entity's schema. IDs are cast to string."""
    derived = derived_columns(entity)
    return [
        derived.get(name, F.col(name)).cast(dtype).alias(name)
        for name, dtype in entity.columns.items()
    ]


def source_name(entity: Entity) -> str:
    """Return the logical name of an entity's source file, independent of its landing location."""
    return f"landing/{entity.feed}.csv"


def to_snapshot(
    entity: Entity, raw_df: DataFrame, snapshot_date: date | Column
) -> DataFrame:
    """Convert raw rows to the bronze schema, adding the snapshot date and source audit columns."""
    audit_columns = [
        F.lit(snapshot_date).alias(SNAPSHOT_DATE),
        F.lit(source_name(entity)).alias(SOURCE),
    ]
    return raw_df.select(*business_columns(entity), *audit_columns)


def to_snapshots(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Convert multiple days of raw rows to the bronze schema, using `load_dt` as the snapshot date."""
    return to_snapshot(entity, raw_df, F.col(LOAD_DATE))


def load_day(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, run_date: date
) -> None:
    """Overwrite only the run date's snapshot, so reruns are idempotent."""
    warehouse.table(entity.bronze).replace_day(
        to_snapshot(entity, raw_df, run_date), run_date
    )


def full_refresh(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, run_date: date
) -> None:
    """Overwrite the table with the run date's snapshot, dropping all other snapshots."""
    table = warehouse.table(entity.bronze)
    table.replace_day(
        to_snapshot(entity, raw_df, run_date), run_date, keep_other_days=False
    )


def backfill(warehouse: Warehouse, entity: Entity, raw_df: DataFrame) -> None:
    """Overwrite the table with multiple daily snapshots in one write. Scans `raw_df` more than once."""
    warehouse.table(entity.bronze).replace_in_bulk(to_snapshots(entity, raw_df))
