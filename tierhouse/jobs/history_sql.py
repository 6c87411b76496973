"""DuckDB reference queries for the `history` jobs."""

from tierhouse.sql_parts import cents, current, month_id


def _latest_per_day(feed: str) -> str:
    return current(feed, "id IS NOT NULL", key="id, load_dt")


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN previous_load_dt IS NOT NULL AND {name} IS DISTINCT FROM lag({name}) OVER days THEN '{name}' END"
    for name in ("data", "sgl_uf_entrega", "vlr_total")
)

DELIVERY_CHANGE_FEED = f"""
SELECT id, load_dt,
       CASE WHEN previous_load_dt IS NULL THEN 'insert'
            WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS change,
       changed_columns, data, sgl_uf_entrega, vlr_total, previous_load_dt, previous_vlr_total
FROM (
    SELECT *, lag(load_dt) OVER days AS previous_load_dt, lag(vlr_total) OVER days AS previous_vlr_total,
           concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
    FROM {_latest_per_day("pedido")} WINDOW days AS (PARTITION BY id ORDER BY load_dt)
)
"""

PRODUCT_HISTORY = f"""
WITH openings AS (
    FROM {_latest_per_day("produto")}
    QUALIFY row(id_marca, nome, categoria)
        IS DISTINCT FROM lag(row(id_marca, nome, categoria)) OVER (PARTITION BY id ORDER BY load_dt)
)
SELECT id, (row_number() OVER days)::INT AS version_no, id_marca, nome, categoria, load_dt AS valid_from,
       lead(load_dt) OVER days AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW days AS (PARTITION BY id ORDER BY load_dt)
"""

LINES_AS_OF = f"""
SELECT l.id_pedido, l.id_produto, l.qtd_produto, l.load_dt, p.load_dt AS product_load_dt, p.categoria,
       p.id_marca, b.nome AS nome_marca
FROM pedido_item l
ASOF LEFT JOIN {_latest_per_day("produto")} p ON p.id = l.id_produto AND l.load_dt >= p.load_dt
ASOF LEFT JOIN {_latest_per_day("marca")} b ON b.id = p.id_marca AND l.load_dt >= b.load_dt
"""

LATE_ORDER_RESTATEMENT = f"""
WITH runs AS (
    SELECT load_dt AS run_date, lead(load_dt) OVER (ORDER BY load_dt) AS next_run
    FROM (SELECT DISTINCT load_dt FROM pedido)
), months AS (
    SELECT run_date, next_run, {month_id("data")} AS month_id, count(*) AS orders,
           coalesce(sum({cents("vlr_total")}), 0)::BIGINT AS total_cents
    FROM runs, LATERAL {current("pedido", "id IS NOT NULL AND load_dt <= run_date")}
    WHERE data IS NOT NULL GROUP BY ALL
)
SELECT run_date AS load_dt, month_id, coalesce(now.orders, 0) AS orders,
       coalesce(now.total_cents, 0) AS total_cents,
       coalesce(now.orders, 0) - coalesce(previous.orders, 0) AS orders_change,
       coalesce(now.total_cents, 0) - coalesce(previous.total_cents, 0) AS cents_change
FROM months now
FULL JOIN (SELECT * REPLACE (next_run AS run_date) FROM months WHERE next_run IS NOT NULL) previous
    USING (run_date, month_id)
"""
