"""Extract records from JSON bodies, infer their schema and decode them to typed columns. All parsing runs in the JVM.

A response body has one of three shapes: an `array` of records, an `envelope` with the record or records under
`data`, or a `single` top-level record. Only JSON objects are treated as records.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from tierhouse.functions.columns import resolve_name_collisions, named
from tierhouse.functions.variants import (
    get_array_elements,
    get_object_fields,
    is_object,
    get_json_type,
)

ENVELOPE_PATH = "$.data"


def extract_records(document: Column) -> Column:
    """Return the records in a parsed body as an array of variants. A null document has no records."""
    payload = F.coalesce(_envelope_payload(document), document)
    return F.filter(
        F.coalesce(get_array_elements(payload), F.array(payload)), is_object
    )


def document_shape(document: Column) -> Column:
    return (
        F.when(_envelope_payload(document).isNotNull(), "envelope")
        .when(is_object(document), "single")
        .otherwise("array")
    )


def _envelope_payload(document: Column) -> Column:
    return F.try_variant_get(document, ENVELOPE_PATH, "variant")


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode `document` into one row per `record`, with its 1-based position in `record_no`."""
    records = responses.select(
        "*", F.posexplode(extract_records(F.col("document"))).alias("_place", "record")
    )
    return records.withColumn("record_no", F.col("_place") + 1).drop(
        "document", "_place"
    )


def describe_fields(records: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Profile each top-level `field` per group: occurrences (`present`), non-nulls (`filled`) and `inferred_type`."""
    json_type = F.nullif(F.col("kind"), F.lit("null"))
    field_stats = (
        records.select(
            *group_keys,
            F.explode(get_object_fields(F.col("record"))).alias("field", "value"),
        )
        .groupBy(*group_keys, "field", get_json_type(F.col("value")).alias("kind"))
        .count()
        .groupBy(*group_keys, "field")
        .agg(
            F.sum("count").alias("present"),
            F.sum(F.when(json_type.isNotNull(), F.col("count")).otherwise(0)).alias(
                "filled"
            ),
            F.array_sort(F.collect_set(json_type)).alias("kinds"),
        )
    )
    json_types = F.col("kinds")
    inferred_type = (
        F.when(F.size(json_types) == 0, "null")
        .when(F.size(json_types) == 1, json_types[0])
        .when(json_types == F.lit(["integer", "number"]), "number")
        .otherwise("mixed")
    )
    return field_stats.withColumn("inferred_type", inferred_type).drop("kinds")


def with_type_drift(
    field_stats: DataFrame, source_column: str, date_column: str
) -> DataFrame:
    """Detect schema drift by comparing each field's type with its last observed type in the same source."""
    previous_type = F.lag("inferred_type").over(
        Window.partitionBy(source_column, "field").orderBy(date_column)
    )
    drift = F.when(previous_type.isNull(), "new").when(
        previous_type == F.col("inferred_type"), "same"
    )
    return field_stats.withColumns(
        {"previous_type": previous_type, "drift": drift.otherwise("changed")}
    )


def record_schema(variant_schema: str) -> StructType:
    """Convert the schema string returned by `schema_of_variant_agg` to a StructType.

    All-null fields are dropped, and mixed-type fields remain variants. Fractional numbers are typed as
    exact decimals, unless any of them uses exponent notation or they need more than 38 digits.
    """
    # Match quoted field names first so that only type names are replaced.
    struct_ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _to_storable_type(DataType.fromDDL(struct_ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        non_null_fields = [
            field for field in data_type if not isinstance(field.dataType, NullType)
        ]
        fields = [
            StructField(field.name, _to_storable_type(field.dataType))
            for field in non_null_fields
        ]
        return StructType(fields) if fields else VariantType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    return VariantType() if isinstance(data_type, NullType) else data_type


def decode_records(
    records: DataFrame,
    schema: StructType,
    reserved: Sequence[str] = (),
    declared: Collection[str] = (),
) -> DataFrame:
    """Decode records into one column per `schema` field. Missing fields and JSON nulls both become SQL nulls.

    JSON keys are case-sensitive but column names aren't, so if `id` and `ID` collide, `ID` is renamed to `ID_`
    unless it is the only one of the two in `declared`. Fields with a `reserved` name are renamed the same way.
    """
    if not schema.fields:
        return records.select()
    names = resolve_name_collisions(
        sorted(
            schema.names, key=lambda name: (name not in declared, not name.islower())
        ),
        reserved,
    )
    decoded = records.select(F.inline(F.array(F.col("record").cast(schema)))).toDF(
        *map(names.get, schema.names)
    )
    variants = {
        name: named(name)
        for name, data_type in decoded.dtypes
        if data_type == "variant"
    }
    return decoded.withColumns(
        {
            name: F.when(~F.is_variant_null(value), value)
            for name, value in variants.items()
        }
    )
