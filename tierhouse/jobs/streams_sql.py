"""DuckDB SQL equivalents of the `streams` jobs."""

from tierhouse.jobs.store_files_sql import ORDER_LINE_IS_VALID, SPLIT_LINES
from tierhouse.jobs.validation_sql import FAILURES_PER_CHECK
from tierhouse.sql_parts import cents, current, instant, integer, number

STREAM_CSV_INGEST = f"""
WITH judged AS (
    SELECT *, len(f) IS NOT DISTINCT FROM 5 AND {ORDER_LINE_IS_VALID} AS accepted, if(accepted, f, NULL) AS good
    FROM {SPLIT_LINES} WHERE entity = 'pedido_item' AND line_no > 1
)
SELECT file_name AS aud_source, line_no, accepted, ({integer("good[1]")})::VARCHAR AS id_pedido,
       ({integer("good[2]")})::VARCHAR AS id_produto, {number("good[3]")} AS vlr_unitario,
       {integer("good[4]")} AS qtd_produto, good[5] AS flg_cancelado, load_dt AS aud_partition_dt
FROM judged
"""

STREAM_SILVER_UPSERT = f"""
SELECT l.id_pedido::VARCHAR AS id_pedido, l.id_produto::VARCHAR AS id_produto, vlr_unitario, qtd_produto,
       flg_cancelado, aud_insert_dt, aud_update_dt, deliveries
FROM {current("pedido_item")} l
JOIN (SELECT id_pedido, id_produto, count(*) AS deliveries FROM pedido_item GROUP BY ALL) counted
    ON counted.id_pedido IS NOT DISTINCT FROM l.id_pedido AND counted.id_produto IS NOT DISTINCT FROM l.id_produto
"""

STREAM_DAILY_TOTALS = f"""
SELECT data, sgl_uf_entrega, count(*) AS orders, coalesce(sum({cents("vlr_total")}), 0)::BIGINT AS total_cents
FROM {current("pedido", "id IS NOT NULL")} GROUP BY ALL
"""

STREAM_API_DEDUP = f"""
SELECT DISTINCT id, customer_id, total, status, {instant("order_date")} AS order_date,
       {instant("update_time")} AS update_time, coupon, note
FROM api_orders
"""

STREAM_QUALITY_MONITOR = f"""
SELECT load_dt, check_type || ':' || "column" AS rule, row_count, failed_rows, status
FROM ({FAILURES_PER_CHECK}) WHERE "table" = 'orders'
"""

STREAM_ORDER_LINES_JOIN = f"""
SELECT o.id AS id_pedido, o.load_dt AS order_load_dt, o.data, l.load_dt AS line_load_dt, l.id_produto,
       l.vlr_unitario, l.qtd_produto, p.categoria, b.nome AS nome_marca
FROM pedido o
LEFT JOIN pedido_item l ON l.id_pedido = o.id AND abs(l.load_dt - o.load_dt) <= 1
LEFT JOIN {current("produto")} p ON p.id = l.id_produto
LEFT JOIN {current("marca")} b ON b.id = p.id_marca
"""

STREAM_API_HEALTH = """
SELECT endpoint, time_bucket(INTERVAL 5 MINUTES, make_timestamp(epoch_us(requested_at))) - to_minutes(earlier)
           AS period_start,
       count(*) AS calls, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status >= 400) AS errors,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT *, unnest([0, 5]) AS earlier FROM api_responses)
GROUP BY ALL
"""
