"""DuckDB reference queries for the `merges` jobs."""

from tierhouse.jobs.layers_sql import build_wide_rows_sql
from tierhouse.sources.feeds import FEEDS
from tierhouse.sql_parts import (
    CLOSING_DATE,
    current,
    descending,
    instant,
    number,
    union_all,
)


def _build_merge_sql(columns: list[str], condition: str, run_date: str) -> str:
    """Build a query merging `source s` into `target t`, with `stored_on` as both initial target audit dates."""
    source_columns, target_columns = (
        ", ".join(f"{alias}.{column}" for column in columns) for alias in "st"
    )
    return f"""
    SELECT {source_columns}, t.stored_on AS aud_insert_dt, {run_date} AS aud_update_dt, 'updated' AS action
    FROM target t JOIN source s ON {condition}
    UNION ALL
    SELECT {target_columns}, t.stored_on, t.stored_on, 'kept'
    FROM target t WHERE NOT EXISTS (FROM source s WHERE {condition})
    UNION ALL
    SELECT {source_columns}, {run_date}, {run_date}, 'inserted'
    FROM source s WHERE NOT EXISTS (FROM target t WHERE {condition})
    """


_IS_AFTER_FIRST_LOAD = "load_dt > (SELECT min(load_dt) FROM produto)"
_EXISTS_IN_TARGET = "EXISTS (FROM target WHERE target.id = produto.id)"

MERGE_UPSERT = f"""
WITH target AS (
    SELECT *, load_dt AS stored_on FROM produto WHERE NOT {_IS_AFTER_FIRST_LOAD}
), source AS (
    SELECT * EXCLUDE (aud_insert_dt, aud_update_dt) FROM {current("produto", f"{_IS_AFTER_FIRST_LOAD} AND {_EXISTS_IN_TARGET}")}
    UNION ALL
    FROM produto WHERE {_IS_AFTER_FIRST_LOAD} AND NOT {_EXISTS_IN_TARGET}
)
{_build_merge_sql(list(FEEDS["produto"]), "t.id = s.id", CLOSING_DATE)}
"""

_LAST_DAY = "(SELECT max(load_dt) FROM pedido)"

MERGE_GUARDED = f"""
WITH target AS (
    SELECT *, load_dt AS stored_on FROM {current("pedido", f"id IS NOT NULL AND load_dt < {_LAST_DAY}")}
), source AS (
    SELECT * EXCLUDE (aud_insert_dt, aud_update_dt)
    FROM {current("pedido", f"id IS NOT NULL AND load_dt = {_LAST_DAY}")}
    UNION ALL
    FROM pedido WHERE id IS NULL OR load_dt < {_LAST_DAY}
)
{_build_merge_sql(list(FEEDS["pedido"]), f"t.id = s.id AND s.load_dt = {_LAST_DAY}", _LAST_DAY)}
"""

_IDS = ["id_pedido", "id_produto", "id_marca"]
_NUMERIC_IDS = ", ".join(f"{name}::BIGINT AS {name}" for name in _IDS)
_ID_JOIN_CONDITION = " AND ".join(f"t.{name} = s.{name}" for name in _IDS)

MERGE_COMPOSITE = f"""
WITH target AS (
    SELECT * REPLACE ({_NUMERIC_IDS}), DATE '2024-03-10' AS stored_on
    FROM {build_wide_rows_sql("load_dt <= DATE '2024-03-10'")}
), source AS (
    SELECT * REPLACE ({_NUMERIC_IDS}) FROM {build_wide_rows_sql()}
)
{_build_merge_sql([*_IDS, "vlr_unitario", "qtd_produto"], _ID_JOIN_CONDITION, CLOSING_DATE)}
"""

_MERGE_KEYS = {
    "marca": "id",
    "produto": "id",
    "meta": "(ano || '-' || mes)",
    "pedido": "id",
    "pedido_item": "id_pedido",
}
_DELIVERED_KEYS = [
    f"SELECT '{feed}' AS table_name, load_dt, {key}::VARCHAR AS key_value FROM {feed}"
    for feed, key in _MERGE_KEYS.items()
]

MERGE_CONFLICTS = f"""
WITH delivered AS ({union_all(_DELIVERED_KEYS)})
SELECT table_name, load_dt, key_value, count(*) AS source_rows, first_load_dt
FROM delivered
JOIN (SELECT table_name, key_value, min(load_dt) AS first_load_dt FROM delivered GROUP BY ALL)
    USING (table_name, key_value)
WHERE load_dt > first_load_dt
GROUP BY ALL HAVING count(*) > 1
"""

ORDER_LINES_REPLACE = """
SELECT * EXCLUDE (load_dt), min(load_dt) OVER of_order AS aud_insert_dt, load_dt AS aud_update_dt
FROM pedido_item WHERE id_pedido IS NOT NULL
WINDOW of_order AS (PARTITION BY id_pedido)
QUALIFY load_dt = max(load_dt) OVER of_order
"""

_NEWEST_FIRST = descending(
    instant("o.update_time"), "load_dt", *[f"o.{name}" for name in FEEDS["api_orders"]]
)

API_ORDERS_TO_SILVER = f"""
SELECT id AS order_id, customer_id, {number("total")} AS order_amount, status,
       {instant("o.order_date")} AS order_date, {instant("o.update_time")} AS update_time,
       min(load_dt) OVER (PARTITION BY id) AS aud_insert_dt,
       max(load_dt) OVER (PARTITION BY id) AS aud_update_dt
FROM api_orders o WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}) = 1
"""
