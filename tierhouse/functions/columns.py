"""Helpers for column names and schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ColumnTypes = Mapping[str, str]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that API field names may contain."""
    return F.col(quoted(name))


def resolve_name_collisions(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map names to aliases, appending underscores on case-insensitive collisions with reserved or earlier names."""
    aliases = {}
    used_names = {name.lower() for name in reserved}
    for name in names:
        aliases[name] = name
        while aliases[name].lower() in used_names:
            aliases[name] += "_"
        used_names.add(aliases[name].lower())
    return aliases


def all_not_null(*names: str) -> Column:
    """Whether none of the columns is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` without recomputing or copying it per reference, even when iterating over an array."""
    return F.transform(F.array(value), func)[0]


def build_schema(columns: ColumnTypes) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)
