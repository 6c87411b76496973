"""DuckDB SQL equivalents of the `service` jobs."""

from collections.abc import Callable

from tierhouse.sql_parts import instant, number

_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
}


def _extract_field(path: str, column_type: str) -> str:
    type_matches = f"json_type(record, '$.{path}') IN ({_JSON_TYPES[column_type]})"
    return f"(CASE WHEN {type_matches} THEN TRY_CAST(record ->> '$.{path}' AS {column_type}) END)"


_IS_INTEGER = "json_type(value) IN ('BIGINT', 'UBIGINT')"

_IS_TIMESTAMP_FIELD = "regexp_matches(lower(field), 'date|time')"


def _distinct_records(
    is_timestamp: str = _IS_TIMESTAMP_FIELD,
    parse_timestamp: Callable[[str], str] = instant,
) -> str:
    """Build a subquery that deduplicates records on their sorted, non-null fields after parsing timestamps."""
    normalized_value = f"""
        CASE WHEN {is_timestamp} THEN ({parse_timestamp("(value ->> '$')")})::VARCHAR
             WHEN json_type(value) = 'OBJECT'
                 THEN list_sort([key || ':' || (value -> key) FOR key IN json_keys(value)])::VARCHAR
             WHEN json_type(value) = 'DOUBLE' THEN regexp_replace(value::VARCHAR, '[.]0$', '')
             WHEN json_type(value) <> 'NULL' THEN value::VARCHAR END
    """
    return f"""(
        SELECT DISTINCT ON (endpoint, load_dt, comparable) endpoint, load_dt, record
        FROM records LEFT JOIN (
            SELECT request_id, record_no, string_agg(field || '=' || {normalized_value} ORDER BY field) AS comparable
            FROM fields GROUP BY ALL
        ) USING (request_id, record_no)
    )"""


_BASE_CTES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END AS document
    FROM api_responses
), shaped AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN 'array'
                   WHEN list_contains(json_keys(document), 'data') THEN 'envelope'
                   ELSE 'single' END AS shape,
           if(shape = 'envelope', document -> '$.data', document) AS payload
    FROM parsed WHERE json_type(document) IN ('ARRAY', 'OBJECT')
), good AS (
    SELECT *, [item FOR item IN if(json_type(payload) = 'ARRAY', payload -> '$[*]', [payload])
               IF json_type(item) = 'OBJECT'] AS items
    FROM shaped
), answers AS (
    FROM good WHERE attempt <= 3
    QUALIFY row_number() OVER (PARTITION BY endpoint, load_dt, page_offset ORDER BY attempt, request_id) = 1
), scans AS (
    SELECT endpoint, load_dt, count(*) - count(request_id) AS unanswered_pages
    FROM (SELECT DISTINCT endpoint, load_dt, page_offset FROM api_responses)
    LEFT JOIN answers USING (endpoint, load_dt, page_offset)
    GROUP BY ALL
), all_records AS (
    SELECT request_id, endpoint, load_dt, shape, generate_subscripts(items, 1)::INT AS record_no,
           unnest(items) AS record
    FROM good
), records AS (
    FROM all_records SEMI JOIN answers USING (request_id)
), fields AS (
    SELECT *, record -> ('$."' || field || '"') AS value
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field FROM all_records)
), distinct_records AS {_distinct_records()}
"""

REST_SCAN_RETRY = f"""{_BASE_CTES}
SELECT endpoint, load_dt, page_offset, answer.request_id IS NOT NULL AS answered, answer.request_id, answer.body,
       count(*) FILTER (call.attempt <= coalesce(answer.attempt, 3)) AS attempts_used,
       sum(if(call.attempt <= coalesce(answer.attempt, 3), call.elapsed_ms, 0))::BIGINT AS elapsed_ms
FROM api_responses call LEFT JOIN answers answer USING (endpoint, load_dt, page_offset)
GROUP BY ALL
"""

REST_SCAN_PAGED = f"""{_BASE_CTES}
SELECT endpoint, load_dt, page_offset, len(items) AS records, lead(page_offset) OVER pages AS next_offset,
       next_offset - page_offset - len(items) AS gap,
       CASE sign(gap) WHEN 0 THEN 'exact' WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap' ELSE 'last' END AS coverage,
       (sum(len(items)) OVER pages)::BIGINT AS records_so_far
FROM answers WINDOW pages AS (PARTITION BY endpoint, load_dt ORDER BY page_offset)
"""

JSON_RECORDS = f"""{_BASE_CTES}
SELECT request_id, record_no, endpoint, shape, list_unique(json_keys(record))::INT AS field_count,
       {_extract_field("id", "BIGINT")} AS id, {_extract_field("address.uf", "VARCHAR")} AS address_uf,
       if(json_type(record, '$.tags') = 'ARRAY', json_array_length(record, '$.tags'), NULL)::INT AS tag_count
FROM all_records
"""

JSON_INFER_SCHEMA = f"""{_BASE_CTES}, described AS (
    SELECT endpoint, load_dt, field, count(*) AS present, count(*) FILTER (json_type(value) <> 'NULL') AS filled,
           CASE filled
               WHEN 0 THEN 'null'
               WHEN count(*) FILTER ({_IS_INTEGER}) THEN 'integer'
               WHEN count(*) FILTER ({_IS_INTEGER} OR json_type(value) = 'DOUBLE') THEN 'number'
               WHEN count(*) FILTER (json_type(value) = 'VARCHAR') THEN 'string'
               WHEN count(*) FILTER (json_type(value) = 'BOOLEAN') THEN 'boolean'
               WHEN count(*) FILTER (json_type(value) = 'ARRAY') THEN 'array'
               WHEN count(*) FILTER (json_type(value) = 'OBJECT') THEN 'object'
               ELSE 'mixed' END AS inferred_type
    FROM fields GROUP BY endpoint, load_dt, field
)
SELECT *, lag(inferred_type) OVER (PARTITION BY endpoint, field ORDER BY load_dt) AS previous_type,
       CASE WHEN previous_type IS NULL THEN 'new'
            WHEN previous_type = inferred_type THEN 'same' ELSE 'changed' END AS drift
FROM described
"""

API_EXTRACT = f"""{_BASE_CTES}
SELECT load_dt, endpoint AS _source_table, {_extract_field("id", "BIGINT")} AS id, {_extract_field("name", "VARCHAR")} AS name,
       {_extract_field("active", "BOOLEAN")} AS active, {_extract_field("created_at", "VARCHAR")} AS created_at,
       {instant(_extract_field("birth_date", "VARCHAR"))} AS birth_date,
       {_extract_field("customer_id", "BIGINT")} AS customer_id, {_extract_field("total", "DOUBLE")} AS total,
       {_extract_field("status", "VARCHAR")} AS status, {instant(_extract_field("order_date", "VARCHAR"))} AS order_date
FROM distinct_records
WHERE load_dt NOT IN (SELECT load_dt FROM scans WHERE unanswered_pages > 0)
"""

API_EXTRACT_AND_LOAD = f"""{_BASE_CTES}, runs AS (
    SELECT load_dt, if(unanswered_pages > 0, 'failed', 'loaded') AS status, unanswered_pages,
           if(unanswered_pages = 0, coalesce(found, 0), NULL) AS rows_extracted
    FROM (SELECT load_dt, sum(unanswered_pages)::BIGINT AS unanswered_pages FROM scans GROUP BY ALL)
    LEFT JOIN (SELECT load_dt, count(*) AS found FROM distinct_records GROUP BY ALL) USING (load_dt)
)
SELECT runs.*, loaded.load_dt AS table_load_dt, coalesce(loaded.rows_extracted, 0) AS table_rows
FROM runs ASOF LEFT JOIN (FROM runs WHERE status = 'loaded') loaded ON runs.load_dt >= loaded.load_dt
"""

API_ROUTE_TO_TABLES = f"""{_BASE_CTES}, loaded AS (
    FROM records JOIN scans USING (endpoint, load_dt) WHERE unanswered_pages = 0
)
SELECT endpoint AS target_table, load_dt, {_extract_field("id", "BIGINT")} AS customer_id,
       {_extract_field("name", "VARCHAR")} AS customer_name
FROM loaded WHERE endpoint = 'customers'
UNION ALL BY NAME
SELECT endpoint AS target_table, load_dt, {_extract_field("customer_id", "BIGINT")} AS customer_id,
       {_extract_field("id", "BIGINT")} AS order_id, {_extract_field("total", "DOUBLE")} AS order_amount
FROM loaded WHERE endpoint = 'orders'
"""

_ID = "(record ->> '$.id')"
_TOTAL = "(record ->> '$.total')"

API_INGEST_VALIDATED = f"""{_BASE_CTES}, checked AS (
    SELECT endpoint, load_dt,
           {_ID} IS NULL AS no_id,
           NOT no_id AND count(*) OVER (PARTITION BY endpoint, load_dt, {_ID}) > 1 AS repeated,
           (record ->> if(endpoint = 'customers', '$.name', '$.customer_id')) IS NULL AS incomplete,
           if(endpoint = 'customers',
              NOT no_id AND {number(_ID)} IS NULL,
              {_TOTAL} IS NOT NULL AND coalesce({number(_TOTAL)} < 0, true)) AS no_number
    FROM distinct_records
), tallies AS (
    SELECT endpoint, load_dt, count(no_id) AS records,
           count(*) FILTER (no_id OR repeated OR incomplete OR no_number) AS bad_records,
           coalesce(max(no_id::BIGINT) + max(repeated::INT) + max(incomplete::INT) + max(no_number::INT), 0)
               AS failed_checks
    FROM scans LEFT JOIN checked USING (endpoint, load_dt)
    WHERE unanswered_pages = 0 GROUP BY ALL
)
SELECT endpoint, load_dt, tallies.records, bad_records, failed_checks,
       CASE sign(failed_checks) WHEN 0 THEN 'PASS' WHEN 1 THEN 'FAIL' ELSE 'ERROR' END AS outcome
FROM scans LEFT JOIN tallies USING (endpoint, load_dt)
WHERE endpoint IN ('customers', 'orders')
"""


def _parse_day_first_or_iso(text: str) -> str:
    day_first = rf"if(regexp_full_match({text}, '\d\d/\d\d/\d\d\d\d'), try_strptime({text}, '%d/%m/%Y'), NULL)"
    return f"coalesce({instant(text)}, {day_first})"


_IS_CONFIGURED_TIMESTAMP_FIELD = (
    f"({_IS_TIMESTAMP_FIELD} OR field = 'created_at') AND field <> 'Delivery_Time'"
)

API_CONFIGURED_INTAKE = f"""{_BASE_CTES}
SELECT endpoint, load_dt, {_extract_field("id", "BIGINT")} AS id,
       {_parse_day_first_or_iso(_extract_field("created_at", "VARCHAR"))} AS created_at,
       {_parse_day_first_or_iso(_extract_field("birth_date", "VARCHAR"))} AS birth_date,
       {_parse_day_first_or_iso(_extract_field("order_date", "VARCHAR"))} AS order_date,
       {_extract_field("Delivery_Time", "VARCHAR")} AS delivery_text
FROM {_distinct_records(_IS_CONFIGURED_TIMESTAMP_FIELD, _parse_day_first_or_iso)} JOIN scans USING (endpoint, load_dt)
WHERE unanswered_pages = 0 AND endpoint IN ('customers', 'orders')
"""
