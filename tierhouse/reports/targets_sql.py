"""DuckDB SQL reference queries for the `targets` reports."""

from tierhouse.reports.sales_sql import BRAND_SALES, LINE_CENTS
from tierhouse.sql_parts import cents, current

TARGET_ATTAINMENT = f"""
WITH months AS (
    SELECT ano, mes, id_marca, vlr_meta, coalesce(sold, 0) AS revenue
    FROM {current("meta", "ano IS NOT NULL AND mes IS NOT NULL AND id_marca IS NOT NULL")}
    FULL JOIN (
        SELECT year(data) AS ano, month(data) AS mes, id_marca, sum(vlr_unitario * qtd_produto) AS sold
        FROM {BRAND_SALES} GROUP BY ALL
    ) USING (ano, mes, id_marca)
)
SELECT ano, mes, id_marca, b.nome AS nome_marca, vlr_meta, revenue,
       CASE WHEN vlr_meta > 0 THEN revenue / vlr_meta END AS attainment
FROM months LEFT JOIN {current("marca")} b ON b.id = id_marca
"""

TARGET_PACING = f"""
SELECT days.*,
       (sum(day_cents) OVER (PARTITION BY days.id_marca, last_day(data) ORDER BY data))::BIGINT AS month_cents,
       {cents("vlr_meta")} AS target_cents,
       CASE WHEN target_cents > 0 THEN month_cents / (target_cents * day(data) / day(last_day(data))) END AS pace,
       CASE WHEN target_cents > 0 THEN month_cents >= target_cents END AS reached
FROM (SELECT id_marca, data, sum({LINE_CENTS})::BIGINT AS day_cents FROM {BRAND_SALES} GROUP BY ALL) days
LEFT JOIN {current("meta")} t ON t.id_marca = days.id_marca AND t.ano = year(data) AND t.mes = month(data)
"""
