"""Key-based upserts and merges into stored tables.

Parquet has no `MERGE`, so each change is a join followed by a write. Most go through `rewrite_keys`, which
rewrites only the partitions containing an affected key. It uses semi and anti joins rather than a full
outer join, because Spark can broadcast a small change set into them and split their skewed partitions.
The single-shuffle outer join is used only when the source is comparable in size to the table and has no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_not_null, named, quoted, build_schema
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import lookup, matching, not_matching
from tierhouse.operators.key_filter import WORD_BYTES, KeyBloomFilter
from tierhouse.session import materialize, release_materialized, transient_steps
from tierhouse.tables import Table
from tierhouse.tables.spec import align_to_schema

INSERTED_ON = "aud_insert_dt"
UPDATED_ON = "aud_update_dt"
AUDIT_DATES = {INSERTED_ON: "date", UPDATED_ON: "date"}

CONFLICTS_SHOWN = 5
# Broadcast size limit for the Bloom filter of affected keys, regardless of key count. 0 disables the filter.
MAX_BROADCAST_KEY_BYTES = 64 << 20
# A source with more rows than this for one key skips the outer join, which would send them all to one task.
HOT_KEY_ROWS = 1000


class MergeConflict(ValueError):
    """Raised when multiple source rows match one target row, making the merge nondeterministic."""


def with_audit_dates(df: DataFrame, day: date | Column) -> DataFrame:
    """Set the insert and update audit dates to `day`."""
    return df.withColumns(dict.fromkeys(AUDIT_DATES, F.lit(day)))


def preserve_insert_dates(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each row's insert date with the earliest one for its key in `stored`, if there is one."""
    first_seen = stored.groupBy(*keys).agg(F.min(INSERTED_ON).alias("_first_seen"))
    joined = lookup(df, first_seen, keys, nulls_match=True)
    return joined.withColumn(INSERTED_ON, F.coalesce("_first_seen", INSERTED_ON)).drop(
        "_first_seen"
    )


def rewrite_keys(
    table: Table,
    affected_keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *,
    nulls_match: bool = True,
) -> None:
    """Replace the stored rows whose key is in `affected_keys` with the result of applying `transform` to them.

    `transform` may also return new keys. Rows for a partition with no affected key are appended to it,
    and a row whose partition date changes is removed from its old partition.

    Only rows that pass a `KeyBloomFilter` of the affected keys are shuffled for an exact key comparison.
    This runs once, in two joins that share their shuffles, regardless of how often `transform` reads its input.
    """
    keys = table.spec.keys
    partition_by = table.spec.partition_by
    if not keys:
        raise ValueError(f"table {table.spec.name} declares no keys")
    if not table.partitions():
        table.replace(transform(table.read_or_empty()))
        return

    with transient_steps():
        affected_keys = affected_keys.select(*map(named, keys))
        select_candidates, select_non_candidates = _build_key_filters(
            table, affected_keys
        )
        candidates = materialize(select_candidates(table.read()), compact=True)
        matched = matching(
            candidates, affected_keys, keys, nulls_match=nulls_match
        ).withColumn("_hit", F.lit(True))
        unmatched = not_matching(
            candidates, affected_keys, keys, nulls_match=nulls_match
        ).withColumn("_hit", F.lit(False))
        partition = named(partition_by) if partition_by else F.lit(None).cast("date")
        # Wrap the date in a struct so that collect_set keeps the null partition.
        matched_partitions = F.collect_set(F.when(F.col("_hit"), F.struct(partition)))
        observation = Observation()
        flagged = materialize(
            matched.union(unmatched).observe(
                observation, matched_partitions.alias("days")
            ),
            compact=True,
        )
        release_materialized(candidates)
        affected_partitions = {day for (day,) in observation.get["days"]}

        in_affected_partition = F.coalesce(
            partition.isin(affected_partitions - {None}), F.lit(False)
        )
        in_affected_partition |= partition.isNull() & F.lit(None in affected_partitions)
        unchanged = flagged.filter(~F.col("_hit") & in_affected_partition).drop("_hit")
        transformed = transform(flagged.filter("_hit").drop("_hit"))
        if table.spec.columns is not None:
            transformed = align_to_schema(transformed, build_schema(table.spec.columns))
        output = transformed.unionByName(unchanged, allowMissingColumns=True)
        table.replace_partitions(
            output,
            affected_partitions,
            select_non_candidates(table.read(affected_partitions)),
        )


def _build_key_filters(
    table: Table, affected_keys: DataFrame
) -> tuple[Callable[[DataFrame], DataFrame], ...]:
    """Return two filter functions: one for stored rows that may have an affected key, and one for the rest."""
    keys = table.spec.keys
    stored_types = dict(table.read(()).dtypes)
    max_words = MAX_BROADCAST_KEY_BYTES // WORD_BYTES
    # Equal values of different types hash differently, so skip the Bloom filter on a type mismatch.
    if not max_words or any(
        stored_types.get(name) != dtype for name, dtype in affected_keys.dtypes
    ):
        return (lambda df: df), (lambda df: df.limit(0))
    bloom_filter = KeyBloomFilter.of(affected_keys, max_words)
    return partial(bloom_filter.candidates, keys=keys), partial(
        bloom_filter.others, keys=keys
    )


def upsert(
    table: Table, source: DataFrame, run_date: date, *, whole_groups: bool = False
) -> None:
    """Upsert `source` into the table with null-safe key matching, preserving original insert dates.

    There must be one row per key unless `whole_groups` is set. In that case the key identifies a group,
    such as the lines of one order, and stored rows of that group that are missing from `source` are deleted.
    """
    keys = table.spec.keys
    audited = with_audit_dates(source, run_date)
    if not table.partitions():
        table.replace(audited, few_dates=table.spec.partition_by in AUDIT_DATES)
        return
    rewrite_keys(
        table, source, lambda stored: preserve_insert_dates(audited, stored, keys)
    )


def latest_with_audit_dates(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column | str],
    **aggregations: Column,
) -> DataFrame:
    """Deduplicate with `latest_per_key`, keeping each key's earliest insert date and latest update date.

    If the aggregations are associative and commutative (min, max, sum), row order and batching don't matter.
    """
    audit_dates = {INSERTED_ON: F.min(INSERTED_ON), UPDATED_ON: F.max(UPDATED_ON)}
    return latest_per_key(df, keys, precedence, **aggregations, **audit_dates)


def upsert_if_newer(
    table: Table, source: DataFrame, precedence: Sequence[Column | str]
) -> None:
    """Upsert `source`, keeping the latest row per key by `precedence` so stale rows never overwrite newer ones."""
    with transient_steps():
        source = materialize(source, compact=True)
        rewrite_keys(
            table,
            source,
            lambda stored: latest_with_audit_dates(
                stored.unionByName(source), table.spec.keys, precedence
            ),
        )


def find_conflicting_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the target keys matched by multiple source rows, with the match count in `source_rows`."""
    duplicate_keys = (
        source.groupBy(*keys)
        .agg(F.count("*").alias("source_rows"))
        .filter("source_rows > 1")
    )
    matched_target_keys = matching(
        target.select(*keys), duplicate_keys, keys, nulls_match=nulls_match
    )
    return matching(duplicate_keys, matched_target_keys, keys, nulls_match=nulls_match)


def merge_into(
    table: Table,
    source: DataFrame,
    run_date: date,
    *,
    guard: Column | None = None,
    nulls_match: bool = False,
    action_column: str | None = None,
) -> None:
    """Run a SQL-style `MERGE` on the table's keys: update matched rows, insert the rest and delete nothing.

    A matched row takes all source values, including nulls, and keeps its insert date. Unmatched source rows
    are inserted as is, including duplicates.

    Args:
        table: the target table, which declares its columns, keys and audit dates.
        source: rows with the target's remaining columns. Extra columns may be referenced by `guard`.
        run_date: the audit date for updated and inserted rows.
        guard: an extra match condition on the source. Rows that fail it are inserted, not skipped.
        nulls_match: whether null keys match each other.
        action_column: a column of the target that records 'updated' or 'inserted'.

    Raises:
        MergeConflict: if multiple source rows match one target row. The table is left unchanged.
    """
    keys = table.spec.keys
    data_columns = [
        name for name in table.spec.columns if name not in (*AUDIT_DATES, action_column)
    ]
    passes_guard = F.lit(True) if guard is None else guard.eqNullSafe(True)
    eligible = source.filter(passes_guard).select(data_columns)
    insert_only = source.filter(~passes_guard).select(data_columns)

    def raise_on_conflicts() -> None:
        conflicts = find_conflicting_keys(
            table.read(), eligible, keys, nulls_match=nulls_match
        )
        if examples := conflicts.take(CONFLICTS_SHOWN):
            raise MergeConflict(
                f"several source rows match one row of {table.spec.name}, as in {examples}"
            )

    if guard is None and not nulls_match and _is_bulk_merge(table, eligible):
        try:
            table.replace(
                _merged_whole(table.read(), eligible, keys, run_date, action_column)
            )
        except SparkRuntimeException:
            raise_on_conflicts()
            raise
        return

    if table.exists():
        raise_on_conflicts()

    def with_action(df: DataFrame, action: str) -> DataFrame:
        return df.withColumn(action_column, F.lit(action)) if action_column else df

    def build_changes(matched: DataFrame) -> DataFrame:
        # Only unmatched keys can have duplicates here; deduplicate to keep the extra rows out of the join.
        new_values = latest_per_key(eligible, keys).withColumn(
            UPDATED_ON, F.lit(run_date)
        )
        updated = lookup(
            matched.select(*keys, INSERTED_ON),
            new_values,
            keys,
            nulls_match=nulls_match,
        )
        unmatched = not_matching(
            eligible, matched, keys, nulls_match=nulls_match
        ).unionByName(insert_only)
        inserted = with_audit_dates(unmatched, run_date)
        return with_action(updated, "updated").unionByName(
            with_action(inserted, "inserted")
        )

    rewrite_keys(table, eligible, build_changes, nulls_match=nulls_match)


def _is_bulk_merge(table: Table, source: DataFrame) -> bool:
    """Return whether the merge should use a single full outer join.

    The table must be unpartitioned and non-empty. The source must have matching types, at least half as many
    rows, and no hot key. Hot keys are detected with a fixed-size sketch, which affects only the join strategy.
    """
    if (
        table.spec.partition_by
        or not table.exists()
        or set(source.dtypes) - set(table.read(()).dtypes)
    ):
        return False
    keys = table.spec.keys
    key_hashes = source.select(
        F.when(all_not_null(*keys), F.xxhash64(*map(named, keys))).alias("key")
    )
    source_row_count, most_frequent = key_hashes.selectExpr(
        "count(*)", "approx_top_k(key, 2, 1000)"
    ).first()
    has_hot_key = any(
        key is not None and count > HOT_KEY_ROWS for key, count in most_frequent
    )
    return not has_hot_key and 0 < table.row_count() <= 2 * source_row_count


def _merged_whole(
    stored: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run_date: date,
    action_column: str | None,
) -> DataFrame:
    """Build the `merge_into` result with a full outer join. Rows with a null key column can't match and bypass it.

    Evaluation fails if multiple source rows match a stored row. The duplicate count reuses the join's shuffle
    and sort. Columns that are constant across source rows (audit dates and action) are added after the join.
    """
    has_key = all_not_null(*keys)
    incoming = with_audit_dates(source, run_date)
    audit_columns = dict.fromkeys(AUDIT_DATES, F.lit(run_date))
    if action_column:
        audit_columns[action_column] = F.lit("inserted")
        incoming = incoming.withColumn(action_column, audit_columns[action_column])
    incoming = align_to_schema(incoming, stored.schema)
    source_with_counts = incoming.filter(has_key).withColumn(
        "_copies", F.count("*").over(Window.partitionBy(*map(named, keys)))
    )
    join_conditions = [F.expr(f"old.{quoted(key)} = new.{quoted(key)}") for key in keys]
    joined = (
        stored.filter(has_key)
        .alias("old")
        .join(source_with_counts.alias("new"), join_conditions, "full")
    )
    is_target_only = F.isnull("new._copies")
    is_source_only = F.isnull(f"old.{quoted(keys[0])}")
    conflict_check = F.when(
        F.col("new._copies") > 1,
        F.raise_error("several source rows match one stored row"),
    )
    on_match = {
        INSERTED_ON: conflict_check.otherwise(F.col(f"old.{INSERTED_ON}")),
        action_column: F.lit("updated"),
    }

    def merge_column(name: str) -> Column:
        old_value = F.col(f"old.{quoted(name)}")
        new_value = audit_columns.get(name, F.col(f"new.{quoted(name)}"))
        return (
            F.when(is_target_only, old_value)
            .when(is_source_only, new_value)
            .otherwise(on_match.get(name, new_value))
        )

    merged = joined.select([merge_column(name).alias(name) for name in stored.columns])
    return merged.union(stored.filter(~has_key)).union(incoming.filter(~has_key))
