"""Parquet tables addressed by environment, layer and name."""

from tierhouse.tables.spec import FEW_DATES, MANY_WRITERS, SchemaConflict, TableSpec
from tierhouse.tables.table import Table, TableNotFound
from tierhouse.tables.warehouse import Warehouse

__all__ = [
    "FEW_DATES",
    "MANY_WRITERS",
    "SchemaConflict",
    "Table",
    "TableNotFound",
    "TableSpec",
    "Warehouse",
]
