"""Definitions of the eleven retail tables: five bronze, five silver and one denormalized gold table.

Names follow the retailer's conventions: marca (brand), produto (product), meta (sales target), pedido (order) and
pedido_item (order line). The prefix `lk_` marks a lookup table, `bt_` a fact table and `aud_` an audit column.
"""

from __future__ import annotations

from dataclasses import dataclass

from tierhouse.operators.merge import AUDIT_DATES, INSERTED_ON
from tierhouse.tables import MANY_WRITERS, TableSpec

SNAPSHOT_DATE = "aud_partition_dt"
SOURCE = "aud_source"
SNAPSHOT_AUDIT = {SNAPSHOT_DATE: "date", SOURCE: "string"}

BRAND_COLUMNS = {"id": "string", "nome": "string"}
PRODUCT_COLUMNS = {
    "id": "string",
    "id_marca": "string",
    "nome": "string",
    "categoria": "string",
}
TARGET_COLUMNS = {"month_id": "string", "id_marca": "string", "vlr_meta": "double"}
ORDER_COLUMNS = {
    "id": "string",
    "data_pedido_dt": "date",
    "month_id": "string",
    "sgl_uf_entrega": "string",
    "vlr_total": "double",
}
LINE_COLUMNS = {
    "id_pedido": "string",
    "id_produto": "string",
    "vlr_unitario": "double",
    "qtd_produto": "bigint",
    "flg_cancelado": "string",
}


@dataclass(frozen=True)
class Entity:
    """A retail feed's two tables: daily snapshots in bronze and the current state in silver."""

    bronze: TableSpec
    silver: TableSpec

    @property
    def feed(self) -> str:
        return self.bronze.name

    @property
    def columns(self) -> dict[str, str]:
        """The business columns shared by both tables."""
        return {
            name: dtype
            for name, dtype in self.bronze.columns.items()
            if name not in SNAPSHOT_AUDIT
        }


BRANDS = Entity(
    TableSpec(
        "bronze", "marca", BRAND_COLUMNS | SNAPSHOT_AUDIT, partition_by=SNAPSHOT_DATE
    ),
    TableSpec(
        "silver",
        "lk_marca",
        BRAND_COLUMNS | AUDIT_DATES,
        keys=("id",),
        partition_by=INSERTED_ON,
        writers_per_partition=1,
    ),
)
PRODUCTS = Entity(
    TableSpec(
        "bronze",
        "produto",
        PRODUCT_COLUMNS | SNAPSHOT_AUDIT,
        partition_by=SNAPSHOT_DATE,
        cluster_by=("categoria",),
    ),
    TableSpec(
        "silver",
        "lk_produto",
        PRODUCT_COLUMNS | AUDIT_DATES,
        keys=("id",),
        partition_by=INSERTED_ON,
        cluster_by=("categoria",),
        writers_per_partition=MANY_WRITERS,
    ),
)
TARGETS = Entity(
    TableSpec(
        "bronze", "meta", TARGET_COLUMNS | SNAPSHOT_AUDIT, partition_by=SNAPSHOT_DATE
    ),
    TableSpec(
        "silver",
        "bt_meta",
        TARGET_COLUMNS | AUDIT_DATES,
        keys=("month_id", "id_marca"),
        cluster_by=("month_id",),
    ),
)
ORDERS = Entity(
    TableSpec(
        "bronze", "pedido", ORDER_COLUMNS | SNAPSHOT_AUDIT, partition_by=SNAPSHOT_DATE
    ),
    TableSpec(
        "silver",
        "bt_pedido",
        ORDER_COLUMNS | AUDIT_DATES,
        keys=("id",),
        partition_by="data_pedido_dt",
        writers_per_partition=1,
    ),
)
LINES = Entity(
    TableSpec(
        "bronze",
        "pedido_item",
        LINE_COLUMNS | SNAPSHOT_AUDIT,
        partition_by=SNAPSHOT_DATE,
    ),
    TableSpec(
        "silver",
        "bt_pedido_item",
        LINE_COLUMNS | AUDIT_DATES,
        keys=("id_pedido", "id_produto"),
        partition_by=INSERTED_ON,
        writers_per_partition=MANY_WRITERS,
    ),
)

ENTITIES = (BRANDS, PRODUCTS, TARGETS, ORDERS, LINES)
GOLD_SOURCES = (BRANDS, PRODUCTS, ORDERS, LINES)

GOLD_ORDERS = TableSpec(
    "gold",
    "orders",
    {
        "id_pedido": "string",
        "data_pedido_dt": "date",
        "month_id": "string",
        "sgl_uf_entrega": "string",
        "vlr_total": "double",
        "vlr_unitario": "double",
        "qtd_produto": "bigint",
        "id_produto": "string",
        "nome_produto": "string",
        "categoria_produto": "string",
        "id_marca": "string",
        "nome_marca": "string",
        **AUDIT_DATES,
    },
    keys=("id_pedido", "id_produto", "id_marca"),
    partition_by="data_pedido_dt",
    cluster_by=("month_id", "sgl_uf_entrega", "categoria_produto", "nome_marca"),
    writers_per_partition=1,
)

RETAIL_TABLES = (
    *(entity.bronze for entity in ENTITIES),
    *(entity.silver for entity in ENTITIES),
    GOLD_ORDERS,
)
