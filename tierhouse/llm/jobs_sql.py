"""DuckDB reference queries for the `jobs` that can be expressed in SQL. Not designed to scale."""

SUFFIX_ARRAY_DEDUP = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT row_no, unnest(generate_series(1, octet_length(data))) AS place,
           unnest([data[i:i + 199] FOR i IN generate_series(1, octet_length(data))]) AS ahead
    FROM texts
), starts AS (
    SELECT row_no, place, ahead[1:1] AS byte,
           octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 199 PRECEDING) AS removed FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (row_no) GROUP BY row_no, doc_id
"""

WARC_ROUND_TRIP = """
WITH records AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(row_number() OVER alike = 1, 'response', 'revisit') AS record_type,
       if(record_type = 'revisit', first(page_id) OVER alike, NULL) AS refers_to
FROM records WINDOW alike AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_DECONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), placed AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
           AS ahead
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
), stretches AS (
    SELECT row_no, place, ahead[:size] AS phrase FROM placed, (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS word
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
