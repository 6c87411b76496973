-- One day's order snapshot by month and delivery state.
SELECT month_id, sgl_uf_entrega, count(*) AS order_rows, sum(vlr_total) AS vlr_total
FROM {bronze.pedido}
WHERE aud_partition_dt = :run_date
GROUP BY month_id, sgl_uf_entrega
