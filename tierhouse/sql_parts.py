"""DuckDB SQL fragments shared by the `*_sql.py` modules.

The reference queries run against one view per feed and favor simplicity over scalability. They share
no logic with the Spark code, so the two implementations can be validated against each other.
"""

from __future__ import annotations

from tierhouse.sources.feeds import BUSINESS_KEYS, FEEDS

CLOSING_DATE = "DATE '2024-03-13'"
IS_CANCELLED_SQL = "coalesce(flg_cancelado IN ('S', 's'), false)"


def descending(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def current(feed: str, where: str = "true", key: str | None = None) -> str:
    """Build a subquery for the latest row per key, with the key's first and last load dates."""
    key = key or ", ".join(BUSINESS_KEYS[feed])
    return f"""(
        SELECT *, min(load_dt) OVER (PARTITION BY {key}) AS aud_insert_dt, load_dt AS aud_update_dt
        FROM {feed} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending("load_dt", *FEEDS[feed])}) = 1
    )"""


def month_id(date_expr: str) -> str:
    return f"(year({date_expr}) || '-' || month({date_expr}))"


def cents(amount: str) -> str:
    return f"round({amount} * 100)::BIGINT"


def number(text: str) -> str:
    pattern = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def parse_iso_date_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def instant(text: str) -> str:
    pattern = r"\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?"
    offset_minutes = f"60 * TRY_CAST({text}[20:22] AS INT) + TRY_CAST({text}[20] || {text}[24:25] AS INT)"
    utc_timestamp = f"TRY_CAST({text}[:19] AS TIMESTAMP) - to_minutes(coalesce({offset_minutes}, 0))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc_timestamp} END"


def union_all(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
