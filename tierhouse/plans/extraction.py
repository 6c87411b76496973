"""Build typed extracts from a live or recorded REST call log."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tierhouse.functions.columns import ColumnTypes, named
from tierhouse.functions.parsing import parse_formatted_instant
from tierhouse.functions.variants import to_variant, cast_variant_strict
from tierhouse.operators.dedup import distinct_rows
from tierhouse.operators.normalize import (
    SOURCE_TABLE,
    coerce_datetimes,
    stack,
    tag_source,
)
from tierhouse.session import materialize
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.sources.json_records import (
    decode_records,
    record_schema,
    extract_records,
)
from tierhouse.sources.pages import MAX_ATTEMPTS, resolve_pages


class ExtractionFailed(RuntimeError):
    """Raised when a page could not be fetched, which would leave the extract incomplete."""


@dataclass(frozen=True)
class TimeFields:
    """Overrides for name-based timestamp detection, plus any formats to accept in addition to ISO."""

    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    formats: Sequence[str] = ()

    def parse(self, records: DataFrame) -> DataFrame:
        parser = partial(parse_formatted_instant, formats=self.formats)
        return coerce_datetimes(records, self.include, self.exclude, parser)


@dataclass(frozen=True)
class Scan:
    """The records returned by one endpoint on one load date.

    Attributes:
        schema: the inferred schema of the fields that are populated in at least one record.
        records: one variant `record` per row.
    """

    endpoint: str
    day: date
    unanswered_pages: int
    schema: StructType
    records: DataFrame

    def normalized(
        self, field_types: ColumnTypes | None = None, times: TimeFields = TimeFields()
    ) -> DataFrame:
        """Return deduplicated, typed records with a source tag, parsing timestamps and omitting empty fields."""
        decoded_df = tag_source(
            self._decoded(self.schema, field_types or {}), self.endpoint
        )
        return _cast_fields(distinct_rows(times.parse(decoded_df)), field_types or {})

    def verbatim(self, field_types: ColumnTypes) -> DataFrame:
        """Return all records. Fields without a declared type stay variants to keep daily schemas compatible."""
        variant_schema = StructType(
            [StructField(name, VariantType()) for name in self.schema.names]
        )
        return _cast_fields(self._decoded(variant_schema, field_types), field_types)

    def _decoded(self, schema: StructType, field_types: ColumnTypes) -> DataFrame:
        """Decode the records. Fields that don't match their declared type stay variants, to be cast per value."""
        if self.unanswered_pages:
            raise ExtractionFailed(
                f"endpoint {self.endpoint} left {self.unanswered_pages} pages unanswered on {self.day}"
            )
        types = {field.name: field.dataType for field in schema}
        for name, dtype in field_types.items():
            inferred = types.get(name, VariantType())
            is_compatible = (
                isinstance(inferred, NumericType)
                if dtype == "double"
                else inferred.simpleString() == dtype
            )
            types[name] = inferred if is_compatible else VariantType()
        target_schema = StructType(
            [StructField(name, dtype) for name, dtype in types.items()]
        )
        return decode_records(
            self.records,
            target_schema,
            reserved=(LOAD_DATE, SOURCE_TABLE),
            declared=field_types,
        )


def _cast_fields(df: DataFrame, field_types: ColumnTypes) -> DataFrame:
    """Cast fields to their declared types. Numbers are rounded to doubles only here, after any deduplication."""
    casts = {
        name: (
            cast_variant_strict(named(name), field_types[name])
            if dtype == "variant"
            else named(name).cast(field_types[name])
        )
        for name, dtype in df.dtypes
        if name in field_types and dtype != "timestamp"
    }
    return df.withColumns(casts)


def with_stable_types(records: DataFrame, field_types: ColumnTypes) -> DataFrame:
    """Convert columns with inferred types, except timestamps, to variants to keep daily schemas compatible."""
    inferred = [
        field
        for field in records.schema
        if field.name not in (*field_types, SOURCE_TABLE)
        and field.dataType != TimestampType()
    ]
    return records.withColumns(
        {
            field.name: to_variant(named(field.name), field.dataType)
            for field in inferred
        }
    )


def find_scans(calls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> list[Scan]:
    """Return the scans in a call log, sorted by load date and endpoint.

    Response bodies are parsed once and materialized by scan, so reading one scan can skip the others.
    A single aggregation then infers all schemas; only one row per scan is collected to the driver.
    """
    pages = resolve_pages(calls, "document", max_attempts=max_attempts)
    record = F.explode_outer(extract_records(F.col("document"))).alias("record")
    keys = [LOAD_DATE, "endpoint"]
    records = materialize(
        pages.select(*keys, "answered", record).sortWithinPartitions(keys),
        partition_by=LOAD_DATE,
    )
    summaries = records.groupBy(keys).agg(
        F.count_if(~F.col("answered")), F.schema_of_variant_agg("record")
    )

    def get_scan_records(endpoint: str, day: date) -> DataFrame:
        in_scan = (F.col("endpoint") == endpoint) & (F.col(LOAD_DATE) == day)
        return records.filter(in_scan & F.col("record").isNotNull()).select("record")

    return [
        Scan(
            endpoint,
            day,
            unanswered_pages,
            record_schema(inferred_schema),
            get_scan_records(endpoint, day),
        )
        for day, endpoint, unanswered_pages, inferred_schema in sorted(
            summaries.collect()
        )
    ]


def group_scans_by_day(scans: Iterable[Scan]) -> dict[date, list[Scan]]:
    """Group scans by load date, oldest first."""
    sorted_scans = sorted(scans, key=lambda scan: scan.day)
    return {
        day: list(day_scans)
        for day, day_scans in groupby(sorted_scans, key=lambda scan: scan.day)
    }


def extract(scans: Sequence[Scan], field_types: ColumnTypes | None = None) -> DataFrame:
    """Normalize one run's scans and union them by column name. The run fails if any endpoint failed."""
    return stack(scan.normalized(field_types) for scan in scans)
