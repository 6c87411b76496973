"""DuckDB SQL equivalents of the `store_files` jobs."""

from tierhouse.sql_parts import parse_iso_date_sql, integer, number

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Split each line into the field list `f`, which is null if the quoting is malformed.
SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)*') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS f
    FROM (
        SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
        FROM csv_lines
    )
)"""


def _all_fields_valid(*parsed_fields: tuple[int, str]) -> str:
    """Build a predicate that checks each field is null or parseable, given (position, parse expression) pairs."""
    return " AND ".join(
        f"(f[{position}] IS NULL OR {expr} IS NOT NULL)"
        for position, expr in parsed_fields
    )


_ORDER_IS_VALID = _all_fields_valid(
    (1, integer("f[1]")), (2, parse_iso_date_sql("f[2]")), (4, number("f[4]"))
)
_PRODUCT_IS_VALID = _all_fields_valid((1, integer("f[1]")), (2, integer("f[2]")))
ORDER_LINE_IS_VALID = _all_fields_valid(
    (1, integer("f[1]")),
    (2, integer("f[2]")),
    (3, number("f[3]")),
    (4, integer("f[4]")),
)

CSV_SCAN = f"""
WITH judged AS (
    SELECT *, CASE WHEN len(f) IS DISTINCT FROM 4 THEN 'shape'
                   WHEN NOT ({_ORDER_IS_VALID}) THEN 'type' END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS good
    FROM {SPLIT_LINES} WHERE entity = 'pedido' AND line_no > 1
)
SELECT file_name, line_no, ({integer("good[1]")})::VARCHAR AS id, {parse_iso_date_sql("good[2]")} AS data_pedido_dt,
       good[3] AS sgl_uf_entrega, {number("good[4]")} AS vlr_total, reject_reason
FROM judged
"""

CSV_STRICT_LOAD = f"""
SELECT file_name AS aud_source, line_no, ({integer("f[1]")})::VARCHAR AS id,
       ({integer("f[2]")})::VARCHAR AS id_marca, f[3] AS nome, f[4] AS categoria, load_dt AS aud_partition_dt
FROM {SPLIT_LINES} WHERE entity = 'produto' AND line_no > 1
QUALIFY bool_and(len(f) IS NOT DISTINCT FROM 4 AND {_PRODUCT_IS_VALID}) OVER (PARTITION BY file_name)
"""

CSV_FEED_ONBOARDING = f"""
WITH headers AS (
    SELECT file_name, [lower(name) FOR name IN f] AS names FROM {SPLIT_LINES}
    WHERE line_no = 1 AND list_sort([lower(name) FOR name IN f IF lower(name) IN ('id_produto', 'vlr_unitario')])
                          = ['id_produto', 'vlr_unitario']
), lines AS (
    SELECT file_name, f[list_position(names, 'id_produto')] AS id, f[list_position(names, 'vlr_unitario')] AS price,
           ({integer("id")})::VARCHAR AS id_produto, {number("price")} AS vlr_unitario,
           len(f) IS DISTINCT FROM len(names) OR (id IS NULL) <> (id_produto IS NULL)
               OR (price IS NULL) <> (vlr_unitario IS NULL) AS is_bad
    FROM {SPLIT_LINES} JOIN headers USING (file_name) WHERE line_no > 1
), files AS (
    SELECT file_name AS aud_source, max(load_dt) AS aud_partition_dt,
           CASE WHEN file_name NOT IN (SELECT file_name FROM headers) THEN 'missing_column'
                WHEN file_name NOT IN (SELECT file_name FROM lines) THEN 'empty'
                WHEN file_name IN (SELECT file_name FROM lines WHERE is_bad) THEN 'bad_line'
                ELSE 'loaded' END AS outcome
    FROM csv_lines GROUP BY file_name
)
SELECT files.*, id_produto, vlr_unitario FROM files LEFT JOIN lines ON file_name = aud_source AND outcome = 'loaded'
"""

STORE_FILE_HEALTH = f"""
WITH judged AS (
    SELECT *, line_no > 1 AND len(f) IS DISTINCT FROM if(entity = 'pedido_item', 5, 4) AS misshapen,
           line_no > 1 AND NOT misshapen AND NOT CASE entity WHEN 'pedido' THEN {_ORDER_IS_VALID}
                                                             WHEN 'produto' THEN {_PRODUCT_IS_VALID}
                                                             ELSE {ORDER_LINE_IS_VALID} END AS mistyped
    FROM {SPLIT_LINES} WHERE entity IN ('pedido', 'pedido_item', 'produto') AND line_no >= 1
)
SELECT file_name, entity, count(*) FILTER (line_no > 1) AS lines, count(*) FILTER (misshapen) AS misshapen_lines,
       count(*) FILTER (mistyped) AS mistyped_lines, min(line_no) FILTER (misshapen OR mistyped) AS first_bad_line
FROM judged GROUP BY ALL
"""

CSV_INFER_SCHEMA = f"""
WITH cells AS (
    SELECT file_name, line_no, len(f) AS width, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS text
    FROM {SPLIT_LINES}
)
SELECT file_name, column_no, header.text AS column_name,
       CASE count(cell.text)
           WHEN 0 THEN 'string'
           WHEN count({integer("cell.text")}) THEN 'bigint'
           WHEN count({number("cell.text")}) THEN 'double'
           WHEN count({parse_iso_date_sql("cell.text")}) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(cell.text) AS filled
FROM (FROM cells WHERE line_no = 1) header
LEFT JOIN (FROM cells WHERE line_no > 1) cell USING (file_name, width, column_no)
GROUP BY file_name, column_no, header.text
"""
