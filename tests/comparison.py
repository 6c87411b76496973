"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles use a tolerance as summation order can vary."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.to_string() == expected.schema.to_string()
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        actual.to_pandas(integer_object_nulls=True),
        expected.to_pandas(integer_object_nulls=True),
        check_exact=False,
        rtol=1e-11,
        atol=1e-7,
    )
    for field in actual.schema:
        if pa.types.is_integer(field.type):
            assert actual[field.name].equals(expected[field.name]), field.name


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)
