"""Source schemas for each feed. Feeds have no key constraints, and all columns are nullable."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierhouse.functions.columns import ColumnTypes, build_schema

# The date a row was delivered, which is also the run date of the job that ingests it.
LOAD_DATE = "load_dt"

# Reads a feed's rows for one load date, e.g. `LandingZone.delivery` or `Archive.delivery`.
Deliveries = Callable[[str, date], DataFrame]

FEEDS: dict[str, ColumnTypes] = {
    "marca": {"id": "bigint", "nome": "string"},
    "produto": {
        "id": "bigint",
        "id_marca": "bigint",
        "nome": "string",
        "categoria": "string",
    },
    "meta": {
        "ano": "bigint",
        "mes": "bigint",
        "id_marca": "bigint",
        "vlr_meta": "double",
    },
    "pedido": {
        "id": "bigint",
        "data": "date",
        "sgl_uf_entrega": "string",
        "vlr_total": "double",
    },
    "pedido_item": {
        "id_pedido": "bigint",
        "id_produto": "bigint",
        "vlr_unitario": "double",
        "qtd_produto": "bigint",
        "flg_cancelado": "string",
    },
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "entity": "string",
        "line_text": "string",
    },
    "api_responses": {
        "request_id": "bigint",
        "endpoint": "string",
        "page_offset": "bigint",
        "attempt": "int",
        "requested_at": "timestamp",
        "http_status": "int",
        "elapsed_ms": "bigint",
        "body": "string",
    },
    "api_customers": {
        "id": "string",
        "name": "string",
        "email": "string",
        "phone": "string",
        "active": "boolean",
        "created_at": "string",
        "birth_date": "string",
        "last_login_time": "string",
        "updated_by": "string",
        "fax": "string",
    },
    "api_orders": {
        "id": "string",
        "customer_id": "string",
        "total": "string",
        "status": "string",
        "order_date": "string",
        "update_time": "string",
        "coupon": "string",
        "note": "string",
    },
}

# Feeds delivered as one CSV file per day.
RETAIL_FEEDS = ("marca", "produto", "meta", "pedido", "pedido_item")

# Maps each API endpoint to the feed containing its decoded records.
RECORD_FEEDS = {"customers": "api_customers", "orders": "api_orders"}

# Columns that identify a brand, product, target, order, order line or customer across deliveries.
BUSINESS_KEYS = {
    "marca": ("id",),
    "produto": ("id",),
    "meta": ("ano", "mes", "id_marca"),
    "pedido": ("id",),
    "pedido_item": ("id_pedido", "id_produto"),
    "api_customers": ("id",),
    "api_orders": ("id",),
}


def delivered_schema(feed: str) -> StructType:
    """Return the schema used in archives and inboxes: the feed's columns followed by `load_dt`."""
    return build_schema({**FEEDS[feed], LOAD_DATE: "date"})
