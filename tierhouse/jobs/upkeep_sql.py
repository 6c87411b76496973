"""DuckDB SQL equivalents of the `upkeep` jobs."""

from tierhouse.sql_parts import current, month_id

LAYER_TABLE_SCAN = """
SELECT dataset, id::VARCHAR AS id, data AS data_pedido_dt, sgl_uf_entrega, vlr_total
FROM (
    SELECT 'prod_silver' AS dataset, * FROM pedido
    UNION ALL
    SELECT 'dev_silver', * FROM pedido WHERE load_dt = (SELECT min(load_dt) FROM pedido)
)
WHERE data BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""

APPEND_AND_RECLUSTER = f"""
SELECT id::VARCHAR AS id, data AS data_pedido_dt, {month_id("data")} AS month_id, sgl_uf_entrega, vlr_total,
       load_dt AS aud_partition_dt
FROM pedido
"""

DELIVERY_WITHDRAWAL = f"""
SELECT stored.id,
       CASE WHEN repaired.load_dt IS NULL THEN 'removed'
            WHEN stored.load_dt = DATE '2024-03-11' THEN 'restored'
            ELSE 'kept' END AS outcome,
       repaired.* EXCLUDE (id, load_dt)
FROM {current("pedido")} stored
LEFT JOIN {current("pedido", "load_dt <> DATE '2024-03-11'")} repaired
    ON repaired.id IS NOT DISTINCT FROM stored.id
"""
