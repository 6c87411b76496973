"""Deduplicate rows, either on all columns or by key.

Both operators are aggregations, so map-side partial aggregation reduces duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tierhouse.functions.columns import named, quoted


def latest_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key, treating null keys as equal.

    Keeps the row with the highest `order_by` values. Ties resolve to the highest values of the remaining columns in
    schema order (strings by code point, nulls lowest), so the result is independent of input row order.
    `aggregates` are computed over all rows for a key and replace any input column with the same name.
    """
    value_columns = [
        name for name in frame.columns if name not in keys and name not in aggregates
    ]
    sort_columns = [
        named(column) if isinstance(column, str) else column for column in order_by
    ]
    sortable_row = F.struct(
        *[column.alias(f"_rank_{index}") for index, column in enumerate(sort_columns)],
        *map(named, value_columns),
    )
    latest_rows = frame.groupBy(*map(named, keys)).agg(
        F.max(sortable_row).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    output_columns = dict.fromkeys([*frame.columns, *aggregates])
    return latest_rows.selectExpr(
        *[
            f"_winner.{quoted(name)}" if name in value_columns else quoted(name)
            for name in output_columns
        ]
    )


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Drop duplicate rows. Spark can't compare variants and maps directly, so they are compared as JSON strings."""
    non_comparable_fields = [
        field for field in frame.schema if not _is_comparable(field.dataType)
    ]
    if not non_comparable_fields:
        return frame.distinct()
    comparable_columns = [
        named(field.name)
        for field in frame.schema
        if field not in non_comparable_fields
    ]
    json_columns = [
        _canonical_json(named(field.name), field.dataType)
        for field in non_comparable_fields
    ]
    first_values = [
        F.first(named(field.name)).alias(field.name) for field in non_comparable_fields
    ]
    return (
        frame.groupBy(*comparable_columns, *json_columns)
        .agg(*first_values)
        .select(*map(named, frame.columns))
    )


def _canonical_json(value: Column, data_type: DataType) -> Column:
    """Serialise `value` to JSON with sorted keys, relying on the key ordering of variants."""
    return F.to_json(
        value if isinstance(data_type, VariantType) else F.to_variant_object(value)
    )


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
