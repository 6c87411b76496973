"""Expose a warehouse as an `Archive`, so reports and models can run on the tables written by the daily runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.plans.model import ENTITIES, SNAPSHOT_DATE, Entity
from tierhouse.sources.archive import Archive
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.tables import TableNotFound, Warehouse


class StoredArchive(Archive):
    """An archive that reads retail deliveries from bronze, and current rows from silver to avoid a shuffle."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def rows(self, feed: str) -> DataFrame:
        snapshots = self.warehouse.read(_entity_for_feed(feed).bronze)
        return snapshots.select(
            *_delivered_columns(feed), F.col(SNAPSHOT_DATE).alias(LOAD_DATE)
        )

    def current(self, feed: str, *columns: str, as_of: date | None = None) -> DataFrame:
        silver = self.warehouse.table(_entity_for_feed(feed).silver)
        if as_of is not None or silver.marks().get("holds_repeats"):
            return super().current(feed, *columns, as_of=as_of)
        return (
            silver.read()
            .select(_delivered_columns(feed))
            .select(*(columns or FEEDS[feed]))
        )


def _entity_for_feed(feed: str) -> Entity:
    for entity in ENTITIES:
        if entity.feed == feed:
            return entity
    raise TableNotFound(f"a warehouse keeps no history of {feed}")


def _delivered_columns(feed: str) -> list[Column]:
    """Return expressions that reconstruct a feed's source columns from its stored columns."""
    month_id_pattern = "^(-?[0-9]+)-(-?[0-9]+)$"
    derived = {
        "data": F.col("data_pedido_dt"),
        "ano": F.regexp_extract("month_id", month_id_pattern, 1),
        "mes": F.regexp_extract("month_id", month_id_pattern, 2),
    }
    return [
        derived.get(name, F.col(name)).cast(dtype).alias(name)
        for name, dtype in FEEDS[feed].items()
    ]
