"""DuckDB reference queries for the `extracts` jobs."""

from tierhouse.sources.feeds import FEEDS, RECORD_FEEDS
from tierhouse.sql_parts import instant, number, union_all

API_CUSTOMERS_LOAD = f"""
SELECT id AS customer_id, name AS customer_name, email, created_at, load_dt
FROM api_customers WHERE active AND {instant("created_at")} > TIMESTAMP '2024-01-01'
"""

API_ORDERS_APPEND = f"""
SELECT id AS order_id, customer_id, {number("total")} AS order_amount, coupon, load_dt
FROM api_orders WHERE status = 'completed'
"""

DROP_NULL_COLUMNS = union_all([f"""
        SELECT '{source}' AS _source_table, load_dt, '{column}' AS column_name, count(*) AS row_count,
               count({column}) AS filled, count({column}) > 0 AS kept
        FROM {feed} GROUP BY load_dt
        """ for source, feed in RECORD_FEEDS.items() for column in FEEDS[feed]])

_TIME_COLUMNS = {
    "api_customers": ["birth_date", "last_login_time", "updated_by"],
    "api_orders": ["order_date", "update_time"],
}


def _with_parsed_timestamps(feed: str) -> str:
    parsed_columns = ", ".join(
        f"{instant(column)} AS {column}" for column in _TIME_COLUMNS[feed]
    )
    return f"(SELECT * REPLACE ({parsed_columns}) FROM {feed})"


NORMALIZE_FRAME = f"""
SELECT * EXCLUDE (fax), 'customers' AS _source_table
FROM (SELECT DISTINCT * EXCLUDE (load_dt) FROM {_with_parsed_timestamps("api_customers")})
"""

LOAD_METRICS = union_all([f"""
        SELECT '{source}' AS _source_table, load_dt, count(*) AS rows_before,
               (SELECT count(DISTINCT parsed) FROM {_with_parsed_timestamps(feed)} parsed
                WHERE parsed.load_dt = delivered.load_dt) AS rows_after,
               {len(FEEDS[feed])}::BIGINT AS columns_before,
               {" + ".join(f"least(count({column}), 1)" for column in FEEDS[feed])} AS columns_after
        FROM {feed} delivered GROUP BY load_dt
        """ for source, feed in RECORD_FEEDS.items()])

UNION_BY_NAME = """
SELECT 'customers' AS _source_table, * FROM api_customers
UNION ALL BY NAME
SELECT 'orders' AS _source_table, * FROM api_orders
UNION ALL BY NAME
SELECT 'pedido' AS _source_table, * REPLACE (id::VARCHAR AS id) FROM pedido
"""
