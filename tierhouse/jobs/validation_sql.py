"""DuckDB SQL equivalents of the `validation` jobs."""

from tierhouse.sql_parts import number, union_all

_IS_DUPLICATE_ID = "id IS NOT NULL AND count(*) OVER (PARTITION BY load_dt, id) > 1"

# Predicates that match failing rows, keyed by table and then by (check type, column).
_CHECKS = {
    "customers": {
        ("not_null", "customer_id"): "id IS NULL",
        ("not_null", "customer_name"): "name IS NULL",
        ("unique", "customer_id"): _IS_DUPLICATE_ID,
        ("is_numeric", "customer_id"): f"id IS NOT NULL AND {number('id')} IS NULL",
    },
    "orders": {
        ("not_null", "order_id"): "id IS NULL",
        ("not_null", "customer_id"): "customer_id IS NULL",
        ("unique", "order_id"): _IS_DUPLICATE_ID,
        (
            "is_numeric",
            "order_amount",
        ): f"total IS NOT NULL AND coalesce({number('total')} < 0, true)",
    },
}

FAILURES_PER_CHECK = union_all(
    [
        f"""
        SELECT load_dt, '{table}' AS "table", '{check_type}' AS check_type, '{column}' AS "column",
               if(bool_or(fails), 'FAIL', 'PASS') AS status, count(*) FILTER (fails) AS failed_rows,
               count(*) AS row_count
        FROM (SELECT load_dt, {fail_condition} AS fails FROM api_{table}) GROUP BY load_dt
        """
        for table, checks in _CHECKS.items()
        for (check_type, column), fail_condition in checks.items()
    ]
)

QUALITY_GATE = f"""
WITH days AS (
    SELECT "table", load_dt, row_count, count(*) FILTER (status = 'FAIL') AS failed_checks,
           failed_checks = 0 AS passed
    FROM ({FAILURES_PER_CHECK}) GROUP BY "table", load_dt, row_count
)
SELECT days.*, published.load_dt AS published_load_dt, coalesce(published.row_count, 0) AS published_rows
FROM days ASOF LEFT JOIN (FROM days WHERE passed) published
    ON days."table" = published."table" AND days.load_dt >= published.load_dt
"""

_FAILED_ORDER_RULES = ", ".join(
    f"CASE WHEN {fail_condition} THEN '{check_type}:{column}' END"
    for (check_type, column), fail_condition in _CHECKS["orders"].items()
)

QUALITY_QUARANTINE = f"""
SELECT id AS order_id, customer_id, total AS order_amount, load_dt,
       concat_ws(',', {_FAILED_ORDER_RULES}) AS broken_rules,
       if(broken_rules = '', 'clean', 'quarantine') AS destination
FROM api_orders
"""

VALIDATED_SILVER_LOAD = f"""
WITH judged AS (
    SELECT *, NOT ({_IS_DUPLICATE_ID} OR coalesce(vlr_total < 0, false)) AS clean FROM pedido WHERE id IS NOT NULL
)
SELECT id::VARCHAR AS id, bool_or(clean) AS in_silver,
       last(data ORDER BY load_dt) FILTER (clean) AS data_pedido_dt,
       last(sgl_uf_entrega ORDER BY load_dt) FILTER (clean) AS sgl_uf_entrega,
       last(vlr_total ORDER BY load_dt) FILTER (clean) AS vlr_total,
       min(load_dt) FILTER (clean) AS aud_insert_dt, max(load_dt) FILTER (clean) AS aud_update_dt,
       count(*) FILTER (NOT clean) AS quarantined_rows
FROM judged GROUP BY id
"""
