"""Run dates, month keys and calendar arithmetic in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def today_utc() -> date:
    """Return today's UTC date, the default run date. Call once per run so tables stay consistent across midnight."""
    return datetime.now(UTC).date()


def month_id_from_parts(year: Column, month: Column) -> Column:
    """Build a month key such as `2024-3`, or null if either part is null. Not zero-padded, so never sort by it."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def month_id(day: Column | str) -> Column:
    """Return the month key for a date."""
    return month_id_from_parts(F.year(day), F.month(day))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
