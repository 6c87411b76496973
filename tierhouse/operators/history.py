"""Change tracking for keyed rows: change feeds, SCD Type 2 history and as-of joins.

Every window runs after deduplication to one row per key and day, so window partition size is bounded by
the number of days, regardless of how often a key was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_not_null
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import lookup, matching
from tierhouse.operators.merge import rewrite_keys
from tierhouse.session import materialize
from tierhouse.tables import Table

VERSION_COLUMNS = {
    "version_no": "int",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}


def daily_states(df: DataFrame, keys: Sequence[str], date_column: str) -> DataFrame:
    """Return the latest row per non-null key and day, with the key's prior state in the `previous` struct."""
    states = latest_per_key(df.filter(all_not_null(*keys)), [*keys, date_column])
    state = F.struct(*[name for name in states.columns if name not in keys])
    return states.withColumn(
        "previous", F.lag(state).over(Window.partitionBy(*keys).orderBy(date_column))
    )


def change_feed(df: DataFrame, keys: Sequence[str], date_column: str) -> DataFrame:
    """Return `daily_states` with each row's `change` type (insert, update or unchanged) and `changed_columns`."""
    is_new = F.col("previous").isNull()
    changed_columns = [
        F.when(~is_new & ~F.col(name).eqNullSafe(F.col("previous")[name]), name)
        for name in df.columns
        if name not in (*keys, date_column)
    ]
    change_type = (
        F.when(is_new, "insert")
        .when(F.col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    states = daily_states(df, keys, date_column)
    return states.withColumn(
        "changed_columns", F.concat_ws(",", *changed_columns)
    ).withColumn("change", change_type)


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of_column: str,
    valid_from_column: str,
) -> DataFrame:
    """Join each row to its key's latest `history` record where `valid_from_column` <= `as_of_column`.

    Only `history` is windowed, to derive the end of each validity interval. `df` may have hot keys, so
    it only goes through an equi-join.
    """
    superseded_on = F.lead(valid_from_column).over(
        Window.partitionBy(*keys).orderBy(valid_from_column)
    )
    states = latest_per_key(history, [*keys, valid_from_column]).withColumn(
        "_until", superseded_on
    )
    as_of_date = F.col(as_of_column)
    valid_to = F.col("_until")
    is_valid = (F.col(valid_from_column) <= as_of_date) & (
        valid_to.isNull() | (as_of_date < valid_to)
    )
    return lookup(df, states, keys, where=is_valid).drop("_until")


def record_versions(
    history_table: Table, batch: DataFrame, effective_date: date
) -> None:
    """Apply a daily batch to an SCD Type 2 table that has the columns in `VERSION_COLUMNS`.

    New and changed keys get a new version, and their current version, if any, is closed.
    Unchanged keys cause no rewrite, so rerunning the latest day is idempotent.
    """
    keys = history_table.spec.keys
    states = latest_per_key(batch.filter(all_not_null(*keys)), keys)
    values = F.struct(*[name for name in states.columns if name not in keys])
    current_versions = matching(
        history_table.read_or_empty().filter("is_current"), states, keys
    ).select(*keys, "version_no", values.alias("_stored"))
    new_versions = materialize(
        lookup(states, current_versions, keys)
        .filter(~values.eqNullSafe(F.col("_stored")))
        .select(
            *states.columns,
            (F.zeroifnull("version_no") + 1).alias("version_no"),
            F.lit(effective_date).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    )
    expiry_columns = {
        "valid_to": F.coalesce("valid_to", F.lit(effective_date)),
        "is_current": F.lit(False),
    }
    rewrite_keys(
        history_table,
        new_versions,
        lambda versions: versions.withColumns(expiry_columns).unionByName(new_versions),
    )
