"""Normalize and union extracts whose schemas aren't known in advance."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tierhouse.functions.columns import (
    ColumnTypes,
    create_empty_df,
    resolve_name_collisions,
    named,
    build_schema,
)
from tierhouse.functions.parsing import parse_instant
from tierhouse.functions.variants import to_variant
from tierhouse.operators.dedup import distinct_rows

log = logging.getLogger(__name__)

SOURCE_TABLE = "_source_table"

# A column is treated as a timestamp if its lowercased name contains one of these keywords.
TIME_NAME_KEYWORDS = ("date", "time")


def tag_source(frame: DataFrame, name: str) -> DataFrame:
    """Add a column with the name of the source extract."""
    return frame.withColumn(SOURCE_TABLE, F.lit(name))


def map_columns(frame: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using a `{canonical name: source name}` mapping, ignoring missing source columns.

    Unmapped columns are kept. If one collides with a renamed column, an underscore is added to its name.
    """
    mapped_names = {
        source: name for name, source in mapping.items() if source in frame.columns
    }
    unmapped_names = resolve_name_collisions(
        [name for name in frame.columns if name not in mapped_names],
        reserved=mapped_names.values(),
    )
    return frame.toDF(*map((mapped_names | unmapped_names).get, frame.columns))


def add_missing_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing `names` as null string columns, renaming existing columns that differ only in case."""
    missing_columns = [name for name in names if name not in frame.columns]
    renamed = frame.toDF(
        *resolve_name_collisions(frame.columns, reserved=missing_columns).values()
    )
    return renamed.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )


def column_completeness(frame: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count total (`row_count`) and populated (`filled`) rows per group and `column_name` in a single pass.

    Nulls and floating-point NaNs count as missing; empty strings count as populated.
    """
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(_is_populated(field)).alias("filled"),
        )
        for field in frame.schema
        if field.name not in group_by
    ]
    totals = frame.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.array(counts).alias("_counts")
    )
    return totals.select(*group_by, "row_count", F.inline("_counts"))


def _is_populated(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def drop_empty_columns(frame: DataFrame) -> DataFrame:
    """Drop columns that are null or NaN in every row. An empty DataFrame keeps all its columns."""
    completeness = column_completeness(frame).collect()
    empty_columns = [
        stats.column_name
        for stats in completeness
        if stats.row_count and not stats.filled
    ]
    log.info(
        "received %d rows and %d columns; dropping as empty: %s",
        completeness[0].row_count,
        len(completeness),
        empty_columns,
    )
    return frame.drop(*empty_columns)


def is_time_column_name(name: str) -> bool:
    return any(keyword in name.lower() for keyword in TIME_NAME_KEYWORDS)


def coerce_datetimes(
    frame: DataFrame,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    parse: Callable[[Column], Column] = parse_instant,
) -> DataFrame:
    """Parse columns with date- or time-like names as timestamps. Unparseable values become null.

    The name heuristic matches `updated_by` and misses `created_at`; use `exclude` and `include` to override it.
    Existing date and timestamp columns are left unchanged.
    """
    columns_to_parse = [
        field.name
        for field in frame.schema
        if (is_time_column_name(field.name) or field.name in include)
        and field.name not in exclude
        and not isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
    ]
    return frame.withColumns(
        {name: parse(named(name).cast("string")) for name in columns_to_parse}
    )


def normalize(frame: DataFrame) -> DataFrame:
    """Drop empty columns, parse timestamps and deduplicate rows.

    Deduplication runs last, so rows that differ only in an unparseable timestamp count as duplicates.
    """
    return (
        frame.transform(drop_empty_columns)
        .transform(coerce_datetimes)
        .transform(distinct_rows)
    )


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, in first-seen column order, filling missing columns with null.

    Conflicting types are widened if all are numeric, cast to variant if any is a variant, or else cast to string.
    Names that differ only in case are separate columns; all but the lowercase one get underscores added.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("there is no frame to stack")
    column_names = dict.fromkeys(name for frame in frames for name in frame.columns)
    resolved_names = resolve_name_collisions(
        sorted(column_names, key=lambda name: not name.islower())
    )
    frames = [frame.toDF(*map(resolved_names.get, frame.columns)) for frame in frames]
    types_by_column: dict[str, dict[str, DataType]] = {}
    for frame in frames:
        for field in frame.schema:
            types_by_column.setdefault(field.name.lower(), {})[
                field.dataType.simpleString()
            ] = field.dataType
    common_types = {
        name: _common_type(types.values()) for name, types in types_by_column.items()
    }

    def align_types(frame: DataFrame) -> DataFrame:
        casts = {
            field.name: _cast_field(field, target_type)
            for field in frame.schema
            if (target_type := common_types[field.name.lower()])
        }
        return frame.withColumns(casts) if casts else frame

    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True),
        map(align_types, frames),
    )


def union_with_schema(
    spark: SparkSession, columns: ColumnTypes, frames: Iterable[DataFrame]
) -> DataFrame:
    """Union zero or more DataFrames into the schema `columns`. Missing or type-mismatched columns become null."""
    projected = [
        frame.select([name for name, _ in columns.items() & set(frame.dtypes)])
        for frame in frames
    ]
    return stack([create_empty_df(spark, build_schema(columns)), *projected])


def _common_type(types: Iterable[DataType]) -> str | None:
    """Return the type to cast a column to, or None if Spark's implicit union coercion is sufficient."""
    types = [dtype for dtype in types if not isinstance(dtype, NullType)]
    if len(types) < 2 or all(isinstance(dtype, NumericType) for dtype in types):
        return None
    return "variant" if VariantType() in types else "string"


def _cast_field(field: StructField, target_type: str) -> Column:
    """Cast a field to `target_type`. Nested values go through variant so that casting to string yields JSON."""
    value = named(field.name)
    return (
        value
        if isinstance(field.dataType, AtomicType)
        else to_variant(value, field.dataType)
    ).cast(target_type)


def extract_shapes(extracts: DataFrame) -> DataFrame:
    """Return each tagged extract's `row_count` and `column_count`, counting only populated columns."""
    return (
        column_completeness(
            extracts.withColumn("_extract", F.col(SOURCE_TABLE)), ["_extract"]
        )
        .groupBy(F.col("_extract").alias(SOURCE_TABLE), "row_count")
        .agg(F.count_if(F.col("filled") > 0).alias("column_count"))
    )
