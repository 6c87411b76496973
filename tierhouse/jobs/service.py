"""REST API extraction jobs. They replay recorded responses and make no network calls."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.variants import (
    get_array_elements,
    get_object_fields,
    cast_variant_strict,
    shorten_json_numbers,
)
from tierhouse.operators.normalize import SOURCE_TABLE, union_with_schema
from tierhouse.plans import intake
from tierhouse.plans.extraction import (
    ExtractionFailed,
    group_scans_by_day,
    extract,
    find_scans,
)
from tierhouse.plans.run_log import record_run
from tierhouse.plans.service_config import Endpoint, ServiceConfig
from tierhouse.quality.rules import BROKEN_RULES, flag_violations
from tierhouse.session import run_concurrently
from tierhouse.sources.archive import Source, open_archive
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.sources.json_records import (
    describe_fields,
    explode_records,
    extract_records,
    document_shape,
    with_type_drift,
)
from tierhouse.sources.pages import (
    PAGE_KEYS,
    SCAN_KEYS,
    paging_coverage,
    resolve_pages,
    with_documents,
)
from tierhouse.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

EXTRACT_COLUMNS = {
    LOAD_DATE: "date",
    SOURCE_TABLE: "string",
    "id": "bigint",
    "name": "string",
    "active": "boolean",
    "created_at": "string",
    "birth_date": "timestamp",
    "customer_id": "bigint",
    "total": "double",
    "status": "string",
    "order_date": "timestamp",
}

ROUTED_COLUMNS = {
    "target_table": "string",
    LOAD_DATE: "date",
    "customer_id": "bigint",
    "customer_name": "string",
    "order_id": "bigint",
    "order_amount": "double",
}

INTAKE_COLUMNS = {
    "endpoint": "string",
    LOAD_DATE: "date",
    "records": "bigint",
    "bad_records": "bigint",
    "failed_checks": "bigint",
}

CONFIGURED_COLUMNS = {
    SOURCE_TABLE: "string",
    LOAD_DATE: "date",
    "id": "bigint",
    "created_at": "timestamp",
    "birth_date": "timestamp",
    "order_date": "timestamp",
    "Delivery_Time": "string",
}

EXTRACTS = TableSpec(
    "bronze", "daily_extracts", EXTRACT_COLUMNS, partition_by=LOAD_DATE
)
INTAKE_RUNS = TableSpec("bronze", "intake_runs", INTAKE_COLUMNS, partition_by=LOAD_DATE)
EXTRACT_RUNS = TableSpec(
    "bronze",
    "extract_runs",
    {
        LOAD_DATE: "date",
        "status": "string",
        "unanswered_pages": "bigint",
        "rows_extracted": "bigint",
        "table_load_dt": "date",
        "table_rows": "bigint",
    },
    partition_by=LOAD_DATE,
)


def rest_live_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the first successful response for each recorded page, within the configured attempt limit.

    Returns one row per record, as JSON. A page that is empty, or not `answered` within three attempts, yields one
    row with a null record. Attempts missing from the log count as failed attempts.
    """
    max_attempts = ServiceConfig.default().service.attempts
    pages = resolve_pages(
        _read_api_responses(spark, source),
        "document",
        "attempt",
        max_attempts=max_attempts,
    )
    pages = pages.withColumn(
        "attempts_used", F.coalesce("attempt", F.lit(max_attempts)).cast("long")
    )
    records = pages.select(
        "*",
        F.posexplode_outer(extract_records(F.col("document"))).alias("place", "record"),
    )
    return records.selectExpr(
        *PAGE_KEYS,
        "answered",
        "attempts_used",
        "place + 1 AS record_no",
        "to_json(record) AS record",
    )


def rest_scan_retry(spark: SparkSession, source: Source) -> DataFrame:
    """Persist each page's first successful response within three attempts, along with retry metrics.

    Returns one row per page, including failed pages. Downstream jobs read this table instead of calling the API again.
    """
    pages_table = Warehouse.temporary(spark).table(
        TableSpec("bronze", "service_pages", partition_by=LOAD_DATE)
    )
    pages_table.replace(
        resolve_pages(_read_api_responses(spark, source), "request_id", "body")
    )
    return pages_table.read()


def rest_scan_paged(spark: SparkSession, source: Source) -> DataFrame:
    """Report gaps and overlaps in offset pagination.

    Returns one row per successful page. `gap` is the number of records skipped between this page and the next; it is
    negative if the pages overlap.
    """
    return paging_coverage(_read_api_responses(spark, source))


def json_records(spark: SparkSession, source: Source) -> DataFrame:
    """Explode successful responses into one row per record, with the body's shape and selected nested fields.

    Includes every successful call, even repeated attempts. Values of the wrong JSON type become null.
    """
    responses = with_documents(_read_api_responses(spark, source)).withColumn(
        "shape", document_shape(F.col("document"))
    )

    def get_field(path: str) -> Column:
        return F.try_variant_get("record", path, "variant")

    return explode_records(responses).select(
        "request_id",
        "record_no",
        "endpoint",
        "shape",
        F.size(get_object_fields(F.col("record"))).alias("field_count"),
        cast_variant_strict(get_field("$.id"), "bigint").alias("id"),
        cast_variant_strict(get_field("$.address.uf"), "string").alias("address_uf"),
        F.array_size(get_array_elements(get_field("$.tags"))).alias("tag_count"),
    )


def json_infer_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each endpoint's schema per day and flag schema drift (new fields and type changes).

    The inferred type is integer, number, string, boolean, array or object. It is mixed if a field's values have
    conflicting types, and null if they are all null.
    """
    responses = _read_api_responses(spark, source).withColumn(
        "body", shorten_json_numbers(F.col("body"))
    )
    records = explode_records(with_documents(responses))
    return with_type_drift(describe_fields(records, SCAN_KEYS), "endpoint", LOAD_DATE)


def api_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each day's deduplicated records from all endpoints into one DataFrame, skipping days with a failed page.

    Records are compared after timestamp parsing, ignoring field order and treating null and missing fields as
    equal. Deduplication uses all fields, although only `EXTRACT_COLUMNS` are returned.
    """
    endpoints = ServiceConfig.default().endpoints.values()
    field_types = {
        name: dtype
        for endpoint in endpoints
        for name, dtype in endpoint.field_types.items()
    }
    extracts_table = Warehouse.temporary(spark).table(EXTRACTS)
    extracts_table.create()
    scans_by_day = group_scans_by_day(find_scans(_read_api_responses(spark, source)))

    def load_day(day: date) -> None:
        try:
            extracts_table.replace_day(
                union_with_schema(
                    spark, EXTRACT_COLUMNS, [extract(scans_by_day[day], field_types)]
                ),
                day,
            )
        except ExtractionFailed as exc:
            log.error("%s; the run yields no rows", exc)

    run_concurrently(spark, load_day, scans_by_day)
    return extracts_table.read()


def api_extract_and_load(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the target table with each day's extract and log its state after every run, including failed runs."""
    warehouse = Warehouse.temporary(spark)
    target_table = warehouse.find("bronze", "service_extract")
    runs_table = warehouse.table(EXTRACT_RUNS)
    runs_table.create()
    for day, scans in group_scans_by_day(
        find_scans(_read_api_responses(spark, source))
    ).items():
        try:
            rows_extracted = intake.extract_and_load(
                partial(extract, scans), target_table.marking(load_dt=str(day))
            )
        except ExtractionFailed as exc:
            log.error("%s; table %s stays as it was", exc, target_table.spec.name)
            rows_extracted = None
        record_run(
            runs_table,
            day,
            status="failed" if rows_extracted is None else "loaded",
            unanswered_pages=sum(scan.unanswered_pages for scan in scans),
            rows_extracted=rows_extracted,
            table_load_dt=target_table.marks().get(LOAD_DATE),
            table_rows=target_table.row_count(),
        )
    return runs_table.read()


def api_route_to_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Append each endpoint's records to its target table with canonical column names. Failed loads append nothing."""
    warehouse = Warehouse.temporary(spark)
    endpoints = ServiceConfig.default().endpoints
    scans = find_scans(
        _read_api_responses(spark, source).filter(F.col("endpoint").isin(*endpoints))
    )

    def load_endpoint(endpoint: Endpoint) -> None:
        for scan in (scan for scan in scans if scan.endpoint == endpoint.name):
            try:
                intake.append_scan(warehouse, endpoint, scan)
            except ExtractionFailed as exc:
                log.error("%s; nothing is appended", exc)

    run_concurrently(spark, load_endpoint, endpoints.values())
    tables = [
        warehouse.find("bronze", endpoint.target_table)
        for endpoint in endpoints.values()
    ]
    loaded_dfs = [
        table.read().withColumn("target_table", F.lit(table.spec.name))
        for table in tables
        if table.exists()
    ]
    return union_with_schema(spark, ROUTED_COLUMNS, loaded_dfs)


def api_ingest_validated(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest and validate each day's records, and summarize the validation results per endpoint.

    Returns one row per endpoint and day. The outcome is ERROR if a page had no successful response, FAIL if any
    check failed, and PASS otherwise.
    """
    warehouse = Warehouse.temporary(spark)
    config = ServiceConfig.default()
    responses = _read_api_responses(spark, source).filter(
        F.col("endpoint").isin(*config.endpoints)
    )
    runs_table = warehouse.table(INTAKE_RUNS)
    runs_table.create()
    for day, scans in group_scans_by_day(find_scans(responses)).items():
        records_by_endpoint = intake.ingest_and_validate(warehouse, config, scans, day)
        summaries = [
            _summarize_ingestion(
                spark,
                config.endpoints[scan.endpoint],
                day,
                records_by_endpoint.get(scan.endpoint),
            )
            for scan in scans
        ]
        runs_table.replace_day(union_with_schema(spark, INTAKE_COLUMNS, summaries), day)
    failed_checks = F.col("failed_checks")
    outcome = (
        F.when(failed_checks > 0, "FAIL")
        .when(failed_checks == 0, "PASS")
        .otherwise("ERROR")
    )
    return runs_table.read().withColumn("outcome", outcome)


def api_configured_intake(
    spark: SparkSession, source: Source, settings_file: str | None = None
) -> DataFrame:
    """Run ingestion with a custom settings file and return the time fields of the ingested records.

    The default file, `own_intake.toml`, also parses `created_at` as a timestamp, keeps `Delivery_Time` as a string,
    accepts day-first dates and reports to `intake_quality`. A load with a failed page appends nothing.
    """
    settings_path = (
        Path(settings_file)
        if settings_file
        else resources.files(__package__) / "own_intake.toml"
    )
    warehouse = Warehouse.temporary(spark)
    config = ServiceConfig.from_toml(settings_path.read_text())
    try:
        intake.ingest_call_log(warehouse, config, _read_api_responses(spark, source))
    except* ExtractionFailed as exc_group:
        for exc in exc_group.exceptions:
            log.error("%s; nothing is appended", exc)
    tables = [
        warehouse.find("bronze", endpoint.target_table)
        for endpoint in config.endpoints.values()
    ]
    ingested_df = union_with_schema(
        spark, CONFIGURED_COLUMNS, [table.read() for table in tables if table.exists()]
    )
    return ingested_df.withColumnsRenamed(
        {SOURCE_TABLE: "endpoint", "Delivery_Time": "delivery_text"}
    )


def _summarize_ingestion(
    spark: SparkSession, endpoint: Endpoint, day: date, ingested_df: DataFrame | None
) -> DataFrame:
    key_columns = [F.lit(endpoint.name).alias("endpoint"), F.lit(day).alias(LOAD_DATE)]
    if ingested_df is None:
        return spark.range(1, numPartitions=1).select(key_columns)
    failed_rules = F.split(BROKEN_RULES, ",")
    failure_flags = [
        (F.count_if(F.array_contains(failed_rules, rule.name)) > 0).cast("bigint")
        for rule in endpoint.rules
    ]
    return flag_violations(ingested_df, endpoint.rules).agg(
        *key_columns,
        F.count("*").alias("records"),
        F.count_if(F.col(BROKEN_RULES) != "").alias("bad_records"),
        sum(failure_flags).alias("failed_checks"),
    )


def _read_api_responses(spark: SparkSession, source: Source) -> DataFrame:
    return open_archive(spark, source).rows("api_responses")
