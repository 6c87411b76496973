"""DuckDB SQL equivalents of the `loads` reports."""

from tierhouse.reports.sales_sql import ENRICHED_LINES, LINE_CENTS
from tierhouse.sources.feeds import BUSINESS_KEYS, FEEDS, RETAIL_FEEDS
from tierhouse.sql_parts import current, descending, month_id, union_all


def _merge_outcomes_query(feed: str) -> str:
    key_sql = ", ".join(BUSINESS_KEYS[feed])
    row_sql = f"row({', '.join(FEEDS[feed])})"
    outcomes = ["keyless", "inserted", "changed", "unchanged", "repeated"]
    return f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY {key_sql}, load_dt ORDER BY {descending(*FEEDS[feed])}) AS place
        FROM {feed}
    ), judged AS (
        SELECT load_dt, CASE
            WHEN list_count([{key_sql}]) < len([{key_sql}]) THEN 'keyless'
            WHEN place > 1 THEN 'repeated'
            WHEN lag(load_dt) OVER days IS NULL THEN 'inserted'
            WHEN {row_sql} IS DISTINCT FROM lag({row_sql}) OVER days THEN 'changed'
            ELSE 'unchanged' END AS outcome
        FROM ranked WINDOW days AS (PARTITION BY {key_sql}, place ORDER BY load_dt)
    )
    SELECT '{feed}' AS table_name, load_dt, count(*) AS delivered,
           {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in outcomes)}
    FROM judged GROUP BY load_dt
    """


MERGE_OUTCOMES = union_all([_merge_outcomes_query(feed) for feed in RETAIL_FEEDS])

FULL_REFRESH_INFLATION = f"""
WITH gold_lines AS (
    SELECT false AS is_refreshed, month_id, {LINE_CENTS} AS line_cents FROM {ENRICHED_LINES}
    UNION ALL
    SELECT true, {month_id("data")}, {LINE_CENTS}
    FROM pedido o
    JOIN pedido_item l ON l.id_pedido = o.id
    LEFT JOIN produto p ON p.id = l.id_produto
    LEFT JOIN marca b ON b.id = p.id_marca
)
SELECT month_id, count(*) FILTER (NOT is_refreshed) AS lines, sum(if(is_refreshed, 0, line_cents))::BIGINT AS cents,
       count(*) FILTER (is_refreshed) AS refreshed_lines,
       sum(if(is_refreshed, line_cents, 0))::BIGINT AS refreshed_cents,
       CASE WHEN cents > 0 THEN refreshed_cents / cents END AS inflation
FROM gold_lines GROUP BY month_id
"""

SPELLING_VARIANTS = union_all(
    [
        f"""
        SELECT '{feed}.{column}' AS column_name, spelling,
               first(spelling) OVER (PARTITION BY lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling)
                   AS usual,
               row_count
        FROM (SELECT {column} AS spelling, count(*) AS row_count FROM {current(feed)} GROUP BY ALL)
        QUALIFY spelling <> usual
        """
        for feed, column in [
            ("pedido", "sgl_uf_entrega"),
            ("produto", "categoria"),
            ("marca", "nome"),
        ]
    ]
)
