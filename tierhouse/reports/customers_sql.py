"""DuckDB SQL equivalents of the `customers` reports."""

import string

from tierhouse.sql_parts import CLOSING_DATE, current, instant, number

_CUSTOMERS = current("api_customers", "id IS NOT NULL")

COMPLETED_ORDERS = f"""(
    SELECT customer_id, {number("total")} AS amount, {instant("order_date")} AS ordered_at
    FROM {current("api_orders", "id IS NOT NULL")} WHERE status = 'completed' AND customer_id IS NOT NULL
)"""

CUSTOMER_SUMMARY = f"""
SELECT c.id AS customer_id, c.name AS customer_name, count(o.customer_id) AS orders,
       coalesce(sum(amount), 0) AS spend, min(ordered_at) AS first_order, max(ordered_at) AS last_order,
       ({CLOSING_DATE} - last_order::DATE)::INT AS recency_days
FROM {_CUSTOMERS} c LEFT JOIN {COMPLETED_ORDERS} o ON o.customer_id = c.id
GROUP BY c.id, c.name
"""

CUSTOMER_COHORTS = f"""
WITH members AS (
    SELECT id AS customer_id, date_trunc('month', {instant("created_at")})::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM {_CUSTOMERS}
)
SELECT cohort, date_diff('month', cohort, ordered_at)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(*) AS orders, buyers / cohort_size AS retention
FROM members JOIN {COMPLETED_ORDERS} USING (customer_id)
WHERE ordered_at >= cohort GROUP BY cohort, months_since, cohort_size
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind,
           translate(trim(email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS value
    FROM api_customers
    UNION
    SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM api_customers
), personal AS (
    FROM contacts WHERE id IS NOT NULL AND value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT DISTINCT one.id, other.id AS linked FROM personal one JOIN personal other USING (kind, value)
), reachable AS (
    SELECT DISTINCT id AS customer_id, id FROM api_customers WHERE id IS NOT NULL
    UNION
    SELECT customer_id, linked FROM reachable JOIN links USING (id)
)
SELECT customer_id, min(id) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""
