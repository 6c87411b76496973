"""Skew-tolerant equi-joins.

None of these joins forces a broadcast. Spark broadcasts the right side when it is under the session's
threshold; otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions.

AQE can only split a join whose inputs both come directly from a shuffle. A right side that was just
grouped by the join key, as most are, would keep its partitioning and silently disable skew handling.
These joins therefore always use null-safe equality (`<=>`), which hashes differently from a grouping and
forces a separate shuffle on each side. Where nulls must not match, they are filtered from the right side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_not_null, quoted


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join `other` to `rows` on the shared `keys` and the optional extra join condition `where`."""
    aliases = {key: f"_other_key_{index}" for index, key in enumerate(keys)}
    other = other.withColumnsRenamed(aliases)
    if not nulls_match:
        other = other.filter(all_not_null(*aliases.values()))
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return rows.join(other, condition, how).drop(*aliases.values())


def matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in `other` (left semi join)."""
    return lookup(
        rows, _distinct_keys(other, keys), keys, "left_semi", nulls_match=nulls_match
    )


def not_matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key doesn't exist in `other` (left anti join)."""
    return lookup(
        rows, _distinct_keys(other, keys), keys, "left_anti", nulls_match=nulls_match
    )


def skew_safe_left_join(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `parents LEFT JOIN children` when `children` may be skewed on the join key.

    AQE can't split the right side of a left join, so this unions an inner join with the unmatched parents.
    """
    unmatched_parents = not_matching(parents, children, keys)
    return lookup(parents, children, keys, "inner").unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(*map(quoted, keys)).distinct()
