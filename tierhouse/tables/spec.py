"""Table definitions: name, schema and file layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.columns import (
    ColumnTypes,
    create_empty_df,
    named,
    build_schema,
)

LAYERS = ("bronze", "silver", "gold")

# For tables partitioned by insert date, which are heavily skewed toward the initial load's partition.
MANY_WRITERS = 32

# Up to this many dates, writing one file per task and date is cheaper than repartitioning by date.
FEW_DATES = 8


class SchemaConflict(ValueError):
    """Raised when the data being written is incompatible with the table schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's definition.

    Attributes:
        layer: bronze, silver or gold.
        name: the table's name within its layer.
        columns: ordered column names and types, or None to infer the schema from the loaded data.
        keys: the columns that identify a row in an upsert.
        partition_by: the date column to partition by, with one directory per value.
        cluster_by: the columns that files are sorted by, to enable data skipping with Parquet statistics.
        writers_per_partition: if set, a write first shuffles each partition's rows to this many tasks,
            which Spark splits further by size. This limits the file count when the input mixes many dates.
            Data partitioned by load date doesn't need this shuffle.
    """

    layer: str
    name: str
    columns: ColumnTypes | None = None
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    writers_per_partition: int | None = None

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(f"unknown layer {self.layer!r}; choose from {LAYERS}")
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a valid table name")

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def layout(self) -> tuple[str, ...]:
        """The sort columns for stored rows: the partition column, if any, then the clustering columns."""
        return (
            (self.partition_by, *self.cluster_by)
            if self.partition_by
            else self.cluster_by
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        if self.columns is None:
            raise SchemaConflict(f"table {self.name} declares no columns")
        return create_empty_df(spark, build_schema(self.columns))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema`, filling missing columns with null. Raise on extra columns or type mismatches."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = dict(df.dtypes)
    conflicts = [
        f"{name} is {dtype}, but the table has {expected_types.get(name, 'no such column')}"
        for name, dtype in actual_types.items()
        if dtype != expected_types.get(name)
    ]
    if conflicts:
        raise SchemaConflict("; ".join(conflicts))
    return df.select(
        [
            (
                named(field.name)
                if field.name in actual_types
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )
