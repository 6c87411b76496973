"""DuckDB SQL equivalents of the `audits` reports."""

from tierhouse.reports.sales_sql import LINE_CENTS
from tierhouse.sql_parts import cents, current, descending, union_all

LINE_FLOW_RECONCILIATION = f"""
SELECT load_dt, fate, count(*) AS lines, coalesce(sum(qtd_produto), 0)::BIGINT AS units,
       coalesce(sum(vlr_unitario * qtd_produto), 0) AS amount
FROM (
    SELECT *, CASE
        WHEN load_dt < max(load_dt) OVER line THEN 'superseded'
        WHEN row_number() OVER (line ORDER BY {descending("load_dt", "vlr_unitario", "qtd_produto")}) > 1
            THEN 'repeated'
        WHEN id_pedido IN (SELECT id FROM pedido) THEN 'in_gold'
        ELSE 'orphaned' END AS fate
    FROM pedido_item WINDOW line AS (PARTITION BY id_pedido, id_produto)
)
GROUP BY ALL
"""

REFERENTIAL_INTEGRITY = union_all(
    [
        f"""
        SELECT '{feed}.{column}' AS relation, {column} AS ref_id,
               CASE WHEN ref_id IS NULL THEN 'null' WHEN arrived IS NULL THEN 'missing' ELSE 'late' END AS problem,
               count(*) AS affected_rows, min(load_dt) AS first_load_dt, arrived AS parent_load_dt
        FROM {feed}
        LEFT JOIN (SELECT id AS parent_id, min(load_dt) AS arrived FROM {parent} GROUP BY id) ON parent_id = {column}
        WHERE arrived IS NULL OR load_dt < arrived GROUP BY {column}, arrived
        """
        for feed, column, parent in [
            ("pedido_item", "id_pedido", "pedido"),
            ("pedido_item", "id_produto", "produto"),
            ("produto", "id_marca", "marca"),
            ("meta", "id_marca", "marca"),
        ]
    ]
)

ORDER_TOTAL_RECONCILIATION = f"""
SELECT id, count(id_pedido) AS lines, sum({LINE_CENTS})::BIGINT AS line_cents,
       {cents("vlr_total")} AS total_cents, total_cents - line_cents AS difference_cents,
       CASE WHEN lines = 0 THEN 'no_lines'
            WHEN vlr_total IS NULL OR bool_or(vlr_unitario IS NULL OR qtd_produto IS NULL) THEN 'incomplete'
            WHEN difference_cents = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM {current("pedido", "id IS NOT NULL")} LEFT JOIN {current("pedido_item")} ON id_pedido = id
GROUP BY id, vlr_total
"""

PRICE_OUTLIERS = """
WITH priced AS (
    FROM pedido_item WHERE id_produto IS NOT NULL AND vlr_unitario > 0
), medians AS (
    SELECT id_produto, list(vlr_unitario ORDER BY vlr_unitario)[(count(*) + 1) // 2] AS median_price,
           count(*) AS priced_lines
    FROM priced GROUP BY id_produto HAVING count(*) >= 5
)
SELECT id_pedido, id_produto, load_dt, vlr_unitario, median_price, priced_lines,
       if(vlr_unitario > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (id_produto)
WHERE vlr_unitario >= 10 * median_price OR vlr_unitario * 10 <= median_price
"""

LOAD_DRIFT = union_all(
    [
        f"""
        WITH tallies AS (
            SELECT day, {column} AS value, count(*) FILTER (load_dt = day) AS today,
                   count(*) FILTER (load_dt < day) AS earlier
            FROM (SELECT DISTINCT load_dt AS day FROM {feed}) JOIN {feed} ON load_dt <= day GROUP BY ALL
        ), shares AS (
            SELECT *, (sum(today) OVER days)::BIGINT AS row_count, (sum(earlier) OVER days)::BIGINT AS baseline_rows
            FROM tallies WINDOW days AS (PARTITION BY day)
        )
        SELECT '{feed}.{column}' AS column_name, day AS load_dt, row_count, baseline_rows,
               count(*) FILTER (earlier = 0) AS new_values,
               coalesce(sum(today) FILTER (value IS NULL), 0) / row_count AS null_share,
               sum(abs(today / row_count - earlier / baseline_rows)) / 2 AS distance
        FROM shares WHERE baseline_rows > 0 GROUP BY day, row_count, baseline_rows
        """
        for feed, column in [
            ("pedido", "sgl_uf_entrega"),
            ("pedido_item", "id_produto"),
            ("pedido_item", "qtd_produto"),
            ("pedido_item", "flg_cancelado"),
        ]
    ]
)
