"""DuckDB reference queries for the `runs` jobs."""

from tierhouse.jobs.layers_sql import build_wide_rows_sql
from tierhouse.sql_parts import CLOSING_DATE, current, month_id, union_all

# Maps each feed to (amount column, silver table name, silver key expressions).
_TABLES = {
    "marca": ("NULL", "lk_marca", ["id"]),
    "produto": ("NULL", "lk_produto", ["id"]),
    "meta": ("vlr_meta", "bt_meta", ["ano || '-' || mes", "id_marca"]),
    "pedido": ("vlr_total", "bt_pedido", ["id"]),
    "pedido_item": ("vlr_unitario", "bt_pedido_item", ["id_pedido", "id_produto"]),
}

BRONZE_LAYER_RUN = union_all([f"""
        SELECT '{feed}' AS table_name, 'dev_bronze' AS dataset, {CLOSING_DATE} AS run_date,
               'landing/{feed}.csv' AS aud_source, count(*) AS row_count, sum({amount_column}::DOUBLE) AS amount
        FROM {feed}
        """ for feed, (amount_column, _, _) in _TABLES.items()])

SILVER_LAYER_RUN = union_all([f"""
        SELECT '{table}' AS table_name, 'dev_silver' AS dataset, {CLOSING_DATE} AS run_date,
               count(*) AS row_count, count(DISTINCT {keys[0]}) AS distinct_keys,
               count(*) - count({keys[0]}) AS null_keys
        FROM {feed}
        """ for feed, (_, table, keys) in _TABLES.items()])

FULL_REFRESH_RUN = f"""
SELECT o.id::VARCHAR AS id_pedido, o.data AS data_pedido_dt, {month_id("o.data")} AS month_id,
       nullif(o.sgl_uf_entrega, '') AS sgl_uf_entrega, o.vlr_total, l.vlr_unitario, l.qtd_produto,
       p.id::VARCHAR AS id_produto, nullif(p.nome, '') AS nome_produto,
       nullif(p.categoria, '') AS categoria_produto, b.id::VARCHAR AS id_marca,
       nullif(b.nome, '') AS nome_marca, {CLOSING_DATE} AS aud_insert_dt, {CLOSING_DATE} AS aud_update_dt
FROM pedido o
LEFT JOIN pedido_item l ON l.id_pedido = o.id
LEFT JOIN produto p ON p.id = l.id_produto
LEFT JOIN marca b ON b.id = p.id_marca
"""

_UP_TO_RUN_DATE = "load_dt <= run_date"
_ROW_COUNT_QUERIES = [
    f"SELECT 'gold', 'orders', count(*) FROM {build_wide_rows_sql(_UP_TO_RUN_DATE)}"
] + [
    f"""
    SELECT 'bronze', '{feed}', count(*) FROM {feed} WHERE {_UP_TO_RUN_DATE}
    UNION ALL
    SELECT 'silver', '{table}', count(DISTINCT row({", ".join(keys)})) FROM {feed} WHERE {_UP_TO_RUN_DATE}
    """ for feed, (_, table, keys) in _TABLES.items()
]

DAILY_INCREMENTAL_RUN = f"""
WITH runs AS ({" UNION ".join(f"SELECT load_dt AS run_date FROM {feed}" for feed in _TABLES)})
SELECT *, row_count - lag(row_count, 1, 0) OVER (PARTITION BY layer, table_name ORDER BY run_date) AS growth
FROM runs, LATERAL ({union_all(_ROW_COUNT_QUERIES)}) sizes(layer, table_name, row_count)
"""

RESUME_AFTER_STOP = f"""
SELECT id::VARCHAR AS id, bronze_rows, vlr_total, aud_insert_dt, aud_update_dt, gold_rows, gold_units
FROM {current("pedido")}
JOIN (SELECT id, count(*) AS bronze_rows FROM pedido GROUP BY id) USING (id)
JOIN (
    SELECT id_pedido::BIGINT AS id, count(*) AS gold_rows, coalesce(sum(qtd_produto), 0)::BIGINT AS gold_units
    FROM {build_wide_rows_sql()} GROUP BY ALL
) USING (id)
"""

LATE_DELIVERY_BACKFILL = f"""
SELECT id_pedido, data_pedido_dt, wide.vlr_total, vlr_unitario, qtd_produto, id_produto, nome_marca,
       aud_insert_dt AS order_insert_dt, aud_update_dt AS order_update_dt,
       CASE WHEN aud_insert_dt = late AND aud_update_dt = late THEN 'inserted'
            WHEN aud_update_dt = late THEN 'updated'
            WHEN aud_insert_dt = late THEN 'backdated'
            ELSE 'kept' END AS order_outcome
FROM {build_wide_rows_sql()} wide JOIN {current("pedido")} ON id::VARCHAR IS NOT DISTINCT FROM id_pedido,
     (SELECT DATE '2024-03-11' AS late)
"""

SQL_TABLE_JOB = f"""
SELECT load_dt AS run_date, {month_id("data")} AS month_id, sgl_uf_entrega,
       count(*) AS order_rows, sum(vlr_total) AS vlr_total
FROM pedido GROUP BY ALL
"""
