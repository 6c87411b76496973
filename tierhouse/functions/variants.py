"""Strict parsing, type detection and typed access for JSON values stored as Spark variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tierhouse.functions.columns import evaluate_once

# The JSON types that can be cast to each column type.
COMPATIBLE_JSON_TYPES = {
    "bigint": ("integer",),
    "double": ("integer", "number"),
    "string": ("string",),
    "boolean": ("boolean",),
}


def parse_json_strict(text: Column) -> Column:
    """Parse `text` as exactly one JSON value, returning null if it is malformed or has trailing content.

    Spark's parser stops after the first value and ignores what follows. To detect trailing content, the text
    is wrapped in an array with its own checksum appended. The checksum is the second element only if the
    text contains exactly one value.
    """
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "bigint") == checksum
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return evaluate_once(wrapped, unwrap_if_valid)


def shorten_json_numbers(text: Column) -> Column:
    """Truncate digit sequences in JSON numbers to 18 digits. This alters values, so use it only to detect types."""
    string_or_long_digits = r'("(?:[^"\\]++|\\.)*+")|([0-9]{18})[0-9]+'
    return F.when(
        text.rlike("[0-9]{19}"), F.regexp_replace(text, string_or_long_digits, "$1$2")
    ).otherwise(text)


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, integer, number, string, array or object.

    Variants don't preserve the notation of numbers beyond 64 bits. Where that matters, see `shorten_json_numbers`.
    """
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    overflows_bigint = (
        spark_type.rlike(r"DECIMAL\([0-9]+,0\)") & value.try_cast("bigint").isNull()
    )
    return (
        F.when(
            spark_type.isin("STRING", "OBJECT", "ARRAY", "BOOLEAN"), F.lower(spark_type)
        )
        .when(spark_type == "VOID", "null")
        .when((spark_type == "BIGINT") | overflows_bigint, "integer")
        .when(spark_type.isNotNull(), "number")
    )


def cast_variant_strict(value: Column, column_type: str) -> Column:
    """Cast a variant, returning null on a JSON type mismatch such as `"7"` to a number or `7` to a string."""
    return F.when(
        get_json_type(value).isin(*COMPATIBLE_JSON_TYPES[column_type]),
        value.try_cast(column_type),
    )


def to_variant(value: Column, data_type: DataType) -> Column:
    """Convert a column of type `data_type` to a variant."""
    is_nested = isinstance(data_type, (StructType, ArrayType, MapType))
    return F.to_variant_object(value) if is_nested else value.cast("variant")


def is_object(value: Column) -> Column:
    """Return whether a variant is an object. Much cheaper than `get_json_type`, as it doesn't inspect the fields."""
    return value.try_cast("struct<_:variant>").isNotNull()


def get_object_fields(value: Column) -> Column:
    """Return a JSON object's fields as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def get_array_elements(value: Column) -> Column:
    """Return a JSON array's elements, or null for any other value."""
    return value.try_cast("array<variant>")
