-- The unit prices that the stores' files show, with the file that each came from.
SELECT CAST(id_produto AS STRING) AS id_produto, vlr_unitario, aud_source
FROM {landing.store_prices}
