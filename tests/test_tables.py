"""Tests for table storage: atomic writes, partitioning and file layout."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.archives import D1, D2, D3
from tests.comparison import assert_rows, collect_row_counts
from tierhouse.tables import SchemaConflict, TableNotFound, TableSpec, Warehouse

SALES = TableSpec(
    "silver",
    "sales",
    {"id": "bigint", "day": "date", "state": "string"},
    partition_by="day",
    cluster_by=("state",),
)
SCHEMA = "id bigint, day date, state string"
ROWS = [(1, D1, "SP"), (2, D2, "RJ"), (3, None, "MG")]


@pytest.fixture
def table(spark, warehouse):
    sales_table = warehouse.table(SALES)
    sales_table.replace(spark.createDataFrame(ROWS, SCHEMA))
    return sales_table


def read_states_by_file(table) -> list[list[str]]:
    return [
        pq.ParquetFile(urlsplit(file).path).read()["state"].to_pylist()
        for file in table.read().inputFiles()
    ]


def test_missing_table_raises_and_empty_table_has_schema(warehouse):
    with pytest.raises(TableNotFound, match="sales"):
        warehouse.read(SALES)
    warehouse.table(SALES).create()
    empty_df = warehouse.find("silver", "sales").read()
    assert (empty_df.dtypes, empty_df.count()) == (list(SALES.columns.items()), 0)


def test_environments_are_isolated(spark, warehouse, table):
    warehouse.environment("prod").table(SALES).replace(
        spark.createDataFrame([(9, D3, "BA")], SCHEMA)
    )
    assert table.path.endswith("/dev_silver/sales")
    assert_rows(Warehouse(spark, warehouse.root).read(SALES), ROWS)


@pytest.mark.parametrize("name", ["", "../other", "a/b"])
def test_rejects_unsafe_table_and_environment_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.find("silver", name)
    with pytest.raises(ValueError):
        warehouse.environment(name)


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "state", F.when(F.col("id") == 2, F.raise_error("boom")).otherwise("XX")
    )
    with pytest.raises(Exception, match="boom"):
        table.marking(step=1).replace(failing_df)
    assert_rows(table.read(), ROWS)
    assert table.marks() == {}


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert_rows(table.read(), ROWS[:1])
    assert_rows(snapshot_df, ROWS)


def test_append_matches_columns_by_name(spark, table):
    table.append(spark.createDataFrame([(D1, 4)], "day date, id bigint"))
    assert_rows(table.read(), [*ROWS, (4, D1, None)])


@pytest.mark.parametrize("schema", ["id string, day date", "other string, day date"])
def test_append_rejects_schema_conflicts(spark, table, schema):
    with pytest.raises(SchemaConflict):
        table.append(spark.createDataFrame([("4", D1)], schema))
    assert_rows(table.read(), ROWS)


def test_append_rejects_partitioning_mismatch(warehouse, table):
    with pytest.raises(SchemaConflict, match="partitioned by day"):
        warehouse.find("silver", "sales").append(table.read())


def test_undeclared_schema_allows_new_columns_but_rejects_type_changes(
    spark, warehouse
):
    table = warehouse.find("bronze", "loose")
    table.append(spark.sql("SELECT 1L AS id"))
    table.append(spark.sql("SELECT 'x' AS `a.b`, 2L AS id"))
    with pytest.raises(SchemaConflict, match="id is string"):
        table.append(spark.sql("SELECT '3' AS id"))
    assert_rows(table.read(), [(1, None), (2, "x")])


def test_replace_day_does_not_rewrite_other_partitions(spark, table):
    original_files = table.read({D1}).inputFiles()
    table.replace_day(spark.sql("SELECT 5L AS id, 'PR' AS state"), D2)
    assert_rows(table.read(), [ROWS[0], (5, D2, "PR"), ROWS[2]])
    table.replace_day(table.read().limit(0), D2)
    assert_rows(table.read(), [ROWS[0], ROWS[2]])
    assert table.read({D1}).inputFiles() == original_files


def test_deleted_partition_is_listed_as_unused_but_stays_on_disk(table):
    table.delete_day(D2)
    assert table.partitions() == {D1, None}
    unused_paths = list(map(Path, table.unused_paths()))
    assert [path.name for path in unused_paths] == ["00000001.json", f"day={D2}"]
    assert all(path.exists() for path in unused_paths)


def test_date_range_read_prunes_partitions(table):
    in_range_df = table.read_between(D2, D3)
    assert_rows(in_range_df, [ROWS[1]])
    assert all(f"day={D2}" in file for file in in_range_df.inputFiles())


def test_commit_metadata_persists_across_writes(table):
    table.marking(batch=3).delete_day(D1)
    table.marking(run="a").replace(table.read())
    assert table.marks() == {"batch": 3, "run": "a"}


@pytest.mark.parametrize(
    "day", ["DATE '2024-03-10'", "date_add(DATE '2024-03-10', int(id % 3))"]
)
def test_single_writer_produces_one_sorted_file_per_partition(spark, warehouse, day):
    table = warehouse.table(replace(SALES, writers_per_partition=1))
    table.replace(
        spark.range(3000).selectExpr(
            "id", f"{day} AS day", "string(hash(id) % 20) AS state"
        )
    )
    states_by_file = read_states_by_file(table)
    assert len(states_by_file) == len(table.partitions())
    assert all(states == sorted(states) for states in states_by_file)


def test_recluster_compacts_rows_into_non_overlapping_files(spark, warehouse):
    table = warehouse.table(SALES)
    for _ in range(3):
        table.append(
            spark.range(9000).select(
                "id", F.lit(D1).alias("day"), F.expr("string(id % 9) AS state")
            )
        )
    row_counts = collect_row_counts(table.read())
    file_count = len(table.read().inputFiles())
    table.recluster()
    states_by_file = sorted(
        read_states_by_file(table), key=lambda states: (states[0], states[-1])
    )
    assert collect_row_counts(table.read()) == row_counts
    assert 1 < len(states_by_file) < file_count
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(states_by_file)
    )
