"""DuckDB SQL reference queries for the `sales` reports."""

from tierhouse.sql_parts import IS_CANCELLED_SQL, cents, current, month_id, union_all

LINE_CENTS = f"coalesce({cents('vlr_unitario')} * qtd_produto, 0)"

# Current order lines, inner joined to their order and left joined to their product and brand.
ENRICHED_LINES = f"""(
    SELECT l.* EXCLUDE (load_dt, aud_insert_dt, aud_update_dt), o.data, {month_id("o.data")} AS month_id,
           o.sgl_uf_entrega, o.vlr_total, p.id IS NOT NULL AS is_known_product, p.nome AS nome_produto,
           p.categoria, p.id_marca, b.nome AS nome_marca
    FROM {current("pedido_item")} l
    JOIN {current("pedido")} o ON o.id = l.id_pedido
    LEFT JOIN {current("produto")} p ON p.id = l.id_produto
    LEFT JOIN {current("marca")} b ON b.id = p.id_marca
)"""

BRAND_SALES = f"(FROM {ENRICHED_LINES} WHERE NOT {IS_CANCELLED_SQL} AND data IS NOT NULL AND id_marca IS NOT NULL)"

_DIMENSIONS = ["month_id", "sgl_uf_entrega", "categoria", "nome_marca"]


def _rollup_level_query(depth: int) -> str:
    columns = [
        name if index < depth else f"NULL::VARCHAR AS {name}"
        for index, name in enumerate(_DIMENSIONS)
    ]
    partition_keys = ", ".join(["id_pedido", *_DIMENSIONS[:depth]])
    return f"""
    SELECT {depth} AS depth, {", ".join(columns)}, count(*) AS lines, count(DISTINCT id_pedido) AS orders,
           coalesce(sum(qtd_produto), 0)::BIGINT AS units,
           coalesce(sum(vlr_unitario * qtd_produto), 0) AS revenue,
           coalesce(sum(vlr_total) FILTER (place_in_order = 1), 0) AS order_total
    FROM (SELECT *, row_number() OVER (PARTITION BY {partition_keys}) AS place_in_order FROM sold)
    GROUP BY ALL HAVING count(*) > 0
    """


SALES_ROLLUP = f"""
WITH sold AS (FROM {ENRICHED_LINES} WHERE NOT {IS_CANCELLED_SQL})
{union_all([_rollup_level_query(depth) for depth in range(len(_DIMENSIONS) + 1)])}
"""

DAILY_ORDER_METRICS = f"""
SELECT *, (sum(orders) OVER week)::BIGINT AS orders_7d, sum(order_value) OVER week AS value_7d,
       sum(order_value) OVER four_weeks AS value_28d
FROM (
    SELECT sgl_uf_entrega, data, count(*) AS orders, coalesce(sum(vlr_total), 0) AS order_value,
           avg(vlr_total) AS average_ticket
    FROM {current("pedido", "id IS NOT NULL")} WHERE data IS NOT NULL GROUP BY ALL
)
WINDOW week AS (PARTITION BY sgl_uf_entrega ORDER BY data RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY sgl_uf_entrega ORDER BY data RANGE INTERVAL 27 DAYS PRECEDING)
"""

BRAND_GROWTH = f"""
WITH months AS (
    SELECT id_marca, date_trunc('month', data)::DATE AS month_start, sum({LINE_CENTS})::BIGINT AS cents
    FROM {BRAND_SALES} GROUP BY ALL
), positive AS (
    FROM months WHERE cents > 0
)
SELECT now.*, CASE WHEN sum(now.cents) OVER month > 0 THEN now.cents / sum(now.cents) OVER month END AS share,
       (rank() OVER (month ORDER BY now.cents DESC))::INT AS month_rank,
       now.cents / last_month.cents AS month_ratio, now.cents / last_year.cents AS year_ratio
FROM months now
LEFT JOIN positive last_month
    ON last_month.id_marca = now.id_marca AND last_month.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN positive last_year
    ON last_year.id_marca = now.id_marca AND last_year.month_start + INTERVAL 1 YEAR = now.month_start
WINDOW month AS (PARTITION BY now.month_start)
"""

TOP_PRODUCTS = f"""
SELECT month_id, categoria,
       (row_number() OVER (PARTITION BY month_id, categoria ORDER BY units DESC, id_produto))::INT AS place,
       id_produto, nome_produto, units, orders
FROM (
    SELECT month_id, categoria, id_produto, nome_produto, coalesce(sum(qtd_produto), 0)::BIGINT AS units,
           count(DISTINCT id_pedido) AS orders
    FROM {ENRICHED_LINES} WHERE NOT {IS_CANCELLED_SQL} AND is_known_product AND data IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""

PRODUCT_ABC = f"""
WITH revenues AS (
    SELECT id_produto, sum({LINE_CENTS})::BIGINT AS cents
    FROM {current("pedido_item", "id_pedido IS NOT NULL AND id_produto IS NOT NULL")}
    WHERE NOT {IS_CANCELLED_SQL} GROUP BY ALL HAVING cents > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(cents) OVER ranking AS so_far, sum(cents) OVER () AS total
    FROM revenues WINDOW ranking AS (ORDER BY cents DESC, id_produto)
)
SELECT id_produto, cents, place, so_far / total AS cumulative_share,
       CASE WHEN (so_far - cents) * 100 < total * 80 THEN 'A'
            WHEN (so_far - cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

CANCELLATION_RATES = f"""
SELECT ['category_state', 'category', 'state', 'all'][grouping(categoria, sgl_uf_entrega) + 1] AS grain,
       categoria, sgl_uf_entrega, count(*) AS lines, count(*) FILTER ({IS_CANCELLED_SQL}) AS cancelled_lines,
       cancelled_lines / count(*) AS cancel_rate,
       coalesce(sum(vlr_unitario * qtd_produto) FILTER ({IS_CANCELLED_SQL}), 0) AS cancelled_value
FROM {ENRICHED_LINES} GROUP BY CUBE (categoria, sgl_uf_entrega) HAVING count(*) > 0
"""
