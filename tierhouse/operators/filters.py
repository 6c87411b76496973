"""Configuration-driven row filters."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import named
from tierhouse.functions.parsing import parse_instant


def apply_filters(
    frame: DataFrame,
    filters: Mapping[str, object],
    active_column: str = "active",
    created_column: str = "created_at",
) -> DataFrame:
    """Keep the rows that match every filter. Null and unparseable values never match.

    `active_only: true` keeps active rows, `created_after: <date or timestamp>` keeps rows created strictly
    after the cutoff, and any other `column: value` entry is an equality filter.
    """
    for name, value in filters.items():
        if name == "active_only":
            frame = frame.filter(named(active_column)) if value else frame
        elif name == "created_after":
            frame = _filter_created_after(
                frame, created_column, datetime.fromisoformat(str(value))
            )
        else:
            frame = frame.filter(named(name) == F.lit(value))
    return frame


def _filter_created_after(frame: DataFrame, column: str, cutoff: datetime) -> DataFrame:
    created_at = named(column)
    if dict(frame.dtypes).get(column) != "timestamp":
        created_at = parse_instant(created_at.cast("string"))
    return frame.filter(
        created_at > F.lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))
    )
