"""Data skew tests: with broadcast joins disabled, no single task gets all of a hot key (a third of the rows)."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.archives import D1
from tests.comparison import assert_rows, collect_row_counts
from tierhouse.operators.dedup import latest_per_key
from tierhouse.operators.joins import (
    lookup,
    matching,
    not_matching,
    skew_safe_left_join,
)
from tierhouse.operators.ordered import scan_in_order, top_n_per_group
from tierhouse.tables import TableSpec


@pytest.fixture(autouse=True)
def as_if_huge(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def facts(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.fixture
def dimension(spark):
    return latest_per_key(
        spark.range(100_000).selectExpr("id % 50000 - 5 AS key", "-id AS label"),
        ["key"],
    )


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("join", [lookup, matching, not_matching])
def test_joins_to_aggregated_side_split_skewed_partition(
    facts, dimension, capsys, join
):
    assert "skew=true" in get_executed_plan(join(facts, dimension, ["key"]), capsys)


def test_plain_join_does_not_split_skewed_partition(facts, dimension, capsys):
    assert "skew=true" not in get_executed_plan(
        facts.join(dimension, "key", "left"), capsys
    )


def test_skew_safe_left_join_splits_skewed_right_side(facts, dimension, capsys):
    joined_df = skew_safe_left_join(dimension, facts, ["key"])
    assert "skew=true" in get_executed_plan(joined_df, capsys)
    assert collect_row_counts(joined_df) == collect_row_counts(
        dimension.join(facts, "key", "left")
    )


def test_dedup_and_top_n_reduce_rows_before_shuffle(facts, capsys):
    assert "partial_max" in get_executed_plan(latest_per_key(facts, ["key"]), capsys)
    assert "3, Partial" in get_executed_plan(
        top_n_per_group(facts, ["key"], [F.desc("value")], 3), capsys
    )


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, facts):
    table = warehouse.table(
        TableSpec("silver", "facts", partition_by="day", writers_per_partition=1)
    )
    table.replace(
        facts.withColumn("day", F.date_add(F.lit(D1), (F.col("key") % 20).cast("int")))
    )
    assert len(table.read({D1}).inputFiles()) > 3


def test_running_totals_carry_across_blocks(facts):
    df = facts.selectExpr("nullif(key % 2, 0) AS key", "value", "value % 7 AS amount")
    expected = []
    for key in (None, 1):
        values, amounts = zip(
            *sorted(row[1:] for row in df.collect() if row.key == key)
        )
        total = sum(amounts)
        for value, amount, running_total, next_value in zip(
            values, amounts, accumulate(amounts), [*values[1:], None]
        ):
            expected.append((key, value, amount, running_total, total, next_value))
    assert_rows(scan_in_order(df, ["key"], ["value"], ["amount"], ["value"]), expected)
