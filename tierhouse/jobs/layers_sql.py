"""DuckDB reference queries for the `layers` jobs."""

from tierhouse.sql_parts import CLOSING_DATE, current, month_id

BRONZE_MARCA = """
SELECT id::VARCHAR AS id, nullif(nome, '') AS nome,
       load_dt AS aud_partition_dt, 'landing/marca.csv' AS aud_source
FROM marca
"""

BRONZE_PRODUTO = """
SELECT id::VARCHAR AS id, id_marca::VARCHAR AS id_marca, nullif(nome, '') AS nome,
       nullif(categoria, '') AS categoria, load_dt AS aud_partition_dt, 'landing/produto.csv' AS aud_source
FROM produto
"""

BRONZE_META = """
SELECT ano || '-' || mes AS month_id, id_marca::VARCHAR AS id_marca, vlr_meta,
       load_dt AS aud_partition_dt, 'landing/meta.csv' AS aud_source
FROM meta
"""

BRONZE_PEDIDO = f"""
SELECT id::VARCHAR AS id, data AS data_pedido_dt, {month_id("data")} AS month_id,
       nullif(sgl_uf_entrega, '') AS sgl_uf_entrega, vlr_total,
       load_dt AS aud_partition_dt, 'landing/pedido.csv' AS aud_source
FROM pedido
"""

BRONZE_PEDIDO_ITEM = """
SELECT id_pedido::VARCHAR AS id_pedido, id_produto::VARCHAR AS id_produto, vlr_unitario, qtd_produto,
       nullif(flg_cancelado, '') AS flg_cancelado,
       load_dt AS aud_partition_dt, 'landing/pedido_item.csv' AS aud_source
FROM pedido_item
"""

SILVER_LK_MARCA = f"SELECT id::VARCHAR AS id, nome, aud_insert_dt, aud_update_dt FROM {current('marca')}"

SILVER_LK_PRODUTO = f"""
SELECT id::VARCHAR AS id, id_marca::VARCHAR AS id_marca, nome, categoria, aud_insert_dt, aud_update_dt
FROM {current("produto")}
"""

SILVER_BT_META = """
SELECT month_id, id_marca::VARCHAR AS id_marca,
       first(vlr_meta ORDER BY load_dt DESC, vlr_meta DESC NULLS LAST) AS vlr_meta,
       min(load_dt) AS aud_insert_dt, max(load_dt) AS aud_update_dt
FROM (SELECT *, ano || '-' || mes AS month_id FROM meta)
GROUP BY ALL
"""

SILVER_BT_PEDIDO = f"""
SELECT id::VARCHAR AS id, data AS data_pedido_dt, {month_id("data")} AS month_id, sgl_uf_entrega, vlr_total,
       aud_insert_dt, aud_update_dt
FROM {current("pedido")}
"""

SILVER_BT_PEDIDO_ITEM = f"""
SELECT id_pedido::VARCHAR AS id_pedido, id_produto::VARCHAR AS id_produto, vlr_unitario, qtd_produto,
       flg_cancelado, aud_insert_dt, aud_update_dt
FROM {current("pedido_item")}
"""


def build_wide_rows_sql(predicate: str = "true") -> str:
    """Build a subquery that filters deliveries by `predicate` and joins the latest rows as in the gold layer."""
    return f"""(
        SELECT o.id::VARCHAR AS id_pedido, o.data AS data_pedido_dt, {month_id("o.data")} AS month_id,
               o.sgl_uf_entrega, o.vlr_total, l.vlr_unitario, l.qtd_produto,
               p.id::VARCHAR AS id_produto, p.nome AS nome_produto, p.categoria AS categoria_produto,
               b.id::VARCHAR AS id_marca, b.nome AS nome_marca
        FROM {current("pedido", predicate)} o
        LEFT JOIN {current("pedido_item", predicate)} l ON l.id_pedido = o.id
        LEFT JOIN {current("produto", predicate)} p ON p.id = l.id_produto
        LEFT JOIN {current("marca", predicate)} b ON b.id = p.id_marca
    )"""


GOLD_ORDERS = f"SELECT *, {CLOSING_DATE} AS aud_insert_dt, {CLOSING_DATE} AS aud_update_dt FROM {build_wide_rows_sql()}"

GOLD_ORDERS_INCREMENTAL = f"""
WITH runs AS (
    SELECT load_dt AS run_date, row_number() OVER (ORDER BY load_dt DESC) AS runs_ago
    FROM (SELECT load_dt FROM pedido UNION SELECT load_dt FROM pedido_item
          UNION SELECT load_dt FROM produto UNION SELECT load_dt FROM marca)
), held AS (
    SELECT DISTINCT run_date, runs_ago, [id_pedido, id_produto, id_marca] AS ids
    FROM runs, LATERAL {build_wide_rows_sql("load_dt <= run_date")}
), unbroken AS (
    SELECT ids, min(run_date) AS aud_insert_dt, max(run_date) AS aud_update_dt
    FROM (FROM held QUALIFY row_number() OVER (PARTITION BY ids ORDER BY runs_ago) = runs_ago)
    GROUP BY ids
)
SELECT * EXCLUDE (month_id, sgl_uf_entrega, nome_produto, ids)
FROM {build_wide_rows_sql()} JOIN unbroken ON ids IS NOT DISTINCT FROM [id_pedido, id_produto, id_marca]
"""
