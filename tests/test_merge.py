"""Tests for merges and upserts."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.archives import D1, D2, D3, D4
from tests.comparison import assert_rows, collect_row_counts
from tierhouse.operators.history import VERSION_COLUMNS, record_versions
from tierhouse.operators.merge import (
    AUDIT_DATES,
    MergeConflict,
    merge_into,
    upsert,
    upsert_if_newer,
    with_audit_dates,
)
from tierhouse.plans import bronze, silver
from tierhouse.plans.model import LINES
from tierhouse.sources.feeds import delivered_schema
from tierhouse.tables import TableSpec, Warehouse

NAMES_SPEC = TableSpec(
    "silver", "names", {"id": "bigint", "name": "string", **AUDIT_DATES}, keys=("id",)
)
PARTITIONED_SPEC = TableSpec(
    "silver",
    "dated",
    {"id": "bigint", "day": "date", **AUDIT_DATES},
    keys=("id",),
    partition_by="day",
)


def names(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, name string")


IDS = st.sampled_from([None, 1, 2, 3, 4])
TEXTS = st.sampled_from([None, "", "a", "b"])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    target=st.lists(st.tuples(IDS, TEXTS), min_size=2, max_size=5),
    source=st.lists(
        st.tuples(IDS, TEXTS, st.sampled_from([True, False, None])),
        min_size=3,
        max_size=7,
    ),
)
def test_merge_into_matches_sql_merge(spark, target, source):
    table = Warehouse.temporary(spark).table(NAMES_SPEC)
    table.replace(with_audit_dates(names(spark, *target), D1))
    source_df = spark.createDataFrame(source, "id bigint, name string, passes boolean")
    eligible_key_counts = Counter(
        key for key, _, passes in source if passes and key is not None
    )
    if any(eligible_key_counts[key] > 1 for key, _ in target):
        with pytest.raises(MergeConflict):
            merge_into(table, source_df, D2, guard=F.col("passes"))
        return

    merge_into(table, source_df, D2, guard=F.col("passes"))
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE t (id BIGINT, name TEXT, inserted DATE, updated DATE)"
        )
        connection.execute("CREATE TABLE s (id BIGINT, name TEXT, passes BOOLEAN)")
        connection.executemany(f"INSERT INTO t VALUES (?, ?, '{D1}', '{D1}')", target)
        connection.executemany("INSERT INTO s VALUES (?, ?, ?)", source)
        connection.execute(f"""
            MERGE INTO t USING s ON t.id = s.id AND s.passes
            WHEN MATCHED THEN UPDATE SET name = s.name, updated = '{D2}'
            WHEN NOT MATCHED THEN INSERT VALUES (s.id, s.name, '{D2}', '{D2}')
        """)
        assert_rows(table.read(), connection.sql("FROM t").fetchall())


def test_merge_inserts_duplicate_new_keys_and_leaves_target_unchanged_on_conflict(
    spark, warehouse
):
    table = warehouse.table(NAMES_SPEC)
    merge_into(table, names(spark, (1, "a"), (1, "b")), D1)
    with pytest.raises(MergeConflict, match="id=1"):
        merge_into(table, names(spark, (1, "c"), (1, "c")), D2)
    assert_rows(table.read(), [(1, "a", D1, D1), (1, "b", D1, D1)])


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_merge_handles_nulls_and_duplicate_new_keys_when_source_is_as_large_as_target(
    spark, warehouse, key_type
):
    table = warehouse.table(
        replace(NAMES_SPEC, columns=NAMES_SPEC.columns | {"action": "string"})
    )
    target_df = with_audit_dates(
        names(spark, (1, "a"), (1, "b"), (2, None), (None, "c")), D1
    )
    table.replace(target_df.withColumn("action", F.lit("kept")))
    source_df = names(
        spark, (1, None), (3, ""), (3, ""), (3, "d"), (None, "e"), (None, "e")
    )
    for batch_df in (
        source_df.withColumn("id", F.col("id").cast(key_type)),
        names(spark),
    ):
        merge_into(table, batch_df, D2, action_column="action")
    unchanged = [(2, None, D1, D1, "kept"), (None, "c", D1, D1, "kept")]
    inserted = [
        (*row, D2, D2, "inserted") for row in source_df.collect() if row.id != 1
    ]
    assert_rows(
        table.read(), [*[(1, None, D1, D2, "updated")] * 2, *unchanged, *inserted]
    )


def test_merge_raises_on_single_conflict_among_many_keys(spark, warehouse):
    table = warehouse.table(NAMES_SPEC)
    source_df = spark.range(20_000).selectExpr("id", "'a' AS name")
    merge_into(table, source_df, D1)
    with pytest.raises(MergeConflict, match="id=777, source_rows=2"):
        merge_into(table, source_df.union(names(spark, (777, "b"))), D2)
    assert_rows(
        table.read().groupBy("name", *AUDIT_DATES).count(), [("a", D1, D1, 20_000)]
    )


@pytest.mark.parametrize(
    ("nulls_match", "expected"),
    [
        (False, [(None, "a", D1, D1), (None, None, D2, D2)]),
        (True, [(None, None, D1, D2)]),
    ],
)
def test_null_safe_key_matching_is_opt_in(spark, warehouse, nulls_match, expected):
    table = warehouse.table(NAMES_SPEC)
    merge_into(table, names(spark, (None, "a")), D1)
    merge_into(table, names(spark, (None, None)), D2, nulls_match=nulls_match)
    assert_rows(table.read(), expected)


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    upsert(
        table,
        spark.createDataFrame([(1, D1), (2, D2), (3, None)], "id bigint, day date"),
        D3,
    )
    (unchanged_file,) = table.read({D1}).inputFiles()
    for _ in range(2):
        upsert(
            table, spark.createDataFrame([(2, D3), (3, D3)], "id bigint, day date"), D4
        )
    upsert(table, spark.createDataFrame([(4, D1)], "id bigint, day date"), D4)
    assert_rows(
        table.read(),
        [(1, D1, D3, D3), (2, D3, D3, D4), (3, D3, D3, D4), (4, D1, D4, D4)],
    )
    assert table.partitions() == {D1, D3}
    assert unchanged_file in table.read().inputFiles()


def test_merge_day_counts_duplicates_with_null_keys_and_empty_snapshots(
    spark, warehouse
):
    initial_rows = [
        (None, None, 1.0, 1, "N", D2),
        (None, None, 2.0, None, None, D2),
        *[(1, None, 3.0, 1, "S", D2)] * 3,
    ]
    later_rows = [*[(None, None, None, None, None, D4)] * 2, (2, 2, 4.0, 1, "", D4)]
    bronze.backfill(
        warehouse,
        LINES,
        spark.createDataFrame(initial_rows + later_rows, delivered_schema(LINES.feed)),
    )
    assert [
        silver.merge_day(warehouse, LINES, day) for day in (D1, D2, D3, D4, D4)
    ] == [0, 3, 0, 1, 1]
    assert_rows(
        warehouse.read(LINES.silver),
        [
            (None, None, None, None, None, D2, D4),
            ("1", None, 3.0, 1, "S", D2, D2),
            ("2", "2", 4.0, 1, "", D4, D4),
        ],
    )


def test_upserting_stale_row_only_backdates_insert_date(spark, warehouse):
    table = warehouse.table(NAMES_SPEC)
    upsert_if_newer(
        table, with_audit_dates(names(spark, (1, "a")), D3), ["aud_update_dt"]
    )
    upsert_if_newer(
        table, with_audit_dates(names(spark, (1, "z")), D1), ["aud_update_dt"]
    )
    assert_rows(table.read(), [(1, "a", D1, D3)])


def test_record_versions_is_idempotent_for_latest_day(spark, warehouse):
    columns = {"id": "bigint", "name": "string", **VERSION_COLUMNS}
    history = warehouse.table(TableSpec("silver", "history", columns, keys=("id",)))
    record_versions(history, names(spark, (1, "a"), (2, None)), D1)
    record_versions(history, names(spark, (1, None), (2, None)), D2)
    versions = collect_row_counts(history.read())
    record_versions(history, names(spark, (1, None), (2, None)), D2)
    assert collect_row_counts(history.read()) == versions
    assert set(versions) == {
        (1, "a", 1, D1, D2, False),
        (1, None, 2, D2, None, True),
        (2, None, 1, D1, None, True),
    }
