"""Tests for normalizing, filtering and unioning extracts."""

from __future__ import annotations

import pytest

from tests.comparison import assert_rows
from tierhouse.operators.dedup import distinct_rows
from tierhouse.operators.filters import apply_filters
from tierhouse.operators.normalize import (
    coerce_datetimes,
    drop_empty_columns,
    extract_shapes,
    map_columns,
    normalize,
    stack,
    tag_source,
)


def test_deduplicates_rows_differing_only_in_unparseable_timestamps(spark):
    rows = [(1, "2024-01-02", "x", None)] * 2 + [
        (2, "junk", "y", None),
        (2, "other junk", "y", None),
    ]
    normalized_df = normalize(
        spark.createDataFrame(
            rows, "id int, Signup_Date string, created_at string, note string"
        )
    )
    assert normalized_df.dtypes == [
        ("id", "int"),
        ("Signup_Date", "timestamp"),
        ("created_at", "string"),
    ]
    assert_rows(
        normalized_df.selectExpr("id", "unix_seconds(Signup_Date)"),
        [(1, 1_704_153_600), (2, None)],
    )


def test_drop_empty_columns_treats_only_null_and_nan_as_missing(spark):
    df = spark.sql(
        "SELECT '' AS text, false AS flag, double('NaN') AS number, string(NULL) AS `a.b`"
    )
    assert drop_empty_columns(df).columns == ["text", "flag"]
    assert drop_empty_columns(df.limit(0)).columns == df.columns


def test_coerce_datetimes_respects_include_and_exclude(spark):
    df = spark.sql(
        "SELECT 'app' AS updated_by, '2024-01-02' AS created_at, DATE '2024-01-02' AS due_date"
    )
    coerced_df = coerce_datetimes(df, include=["created_at"], exclude=["updated_by"])
    assert [dtype for _, dtype in coerced_df.dtypes] == ["string", "timestamp", "date"]


def test_distinct_rows_compares_variants_and_maps_by_value(spark):
    df = spark.sql("""
        SELECT parse_json(text) AS value, entries FROM VALUES
            ('{"a":1,"b":2}', map('x', 1, 'y', 2)), ('{"b":2, "a":1}', map('y', 2, 'x', 1)),
            ('1', NULL), ('"1"', NULL), (NULL, NULL), (NULL, NULL) AS rows(text, entries)
    """)
    assert distinct_rows(df).count() == 4


def test_stack_widens_numeric_types_and_falls_back_to_string(spark):
    first_df = spark.sql("SELECT 1 AS id, 1 AS amount, array(1) AS tags")
    second_df = spark.sql(
        "SELECT true AS extra, 'a' AS tags, 2.5D AS amount, 'x' AS id"
    )
    assert_rows(
        stack([first_df, second_df]), [("1", 1.0, "[1]", None), ("x", 2.5, "a", True)]
    )
    with pytest.raises(ValueError, match="no frame"):
        stack([])


def test_extract_shapes_reports_row_and_column_counts_per_source(spark):
    extracts = [
        tag_source(spark.range(3), "a"),
        tag_source(spark.sql("SELECT 1 AS x, 2 AS y"), "b"),
    ]
    assert_rows(extract_shapes(stack(extracts)), [("a", 3, 2), ("b", 1, 3)])


def test_map_columns_handles_name_swaps_and_collisions(spark):
    df = spark.sql("SELECT 1 AS id, 2 AS order_id")
    assert map_columns(
        df, {"order_id": "id", "id": "order_id", "x": "absent"}
    ).columns == ["order_id", "id"]
    assert map_columns(df, {"order_id": "id"}).first().asDict() == {
        "order_id": 1,
        "order_id_": 2,
    }


def test_filters_combine_and_drop_nulls(spark):
    rows = [
        (1, True, "2024-01-01T00:00:01Z", "open"),
        (2, True, "2024-01-01", "open"),
        (3, None, "2024-02-01", "open"),
        (4, True, "junk", "open"),
        (5, True, "2024-02-01", "Open"),
    ]
    df = spark.createDataFrame(
        rows, "id int, active boolean, created_at string, status string"
    )
    filters = {"active_only": True, "created_after": "2024-01-01", "status": "open"}
    assert_rows(apply_filters(df, filters).select("id"), [(1,)])
    assert_rows(
        apply_filters(df, filters | {"active_only": False}).select("id"), [(1,), (3,)]
    )
