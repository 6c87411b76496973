"""Load extracts into bronze by overwriting or appending, with optional validation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import resolve_name_collisions
from tierhouse.operators.normalize import (
    SOURCE_TABLE,
    extract_shapes,
    stack,
    tag_source,
    add_missing_columns,
)
from tierhouse.plans.extraction import (
    ExtractionFailed,
    Scan,
    find_scans,
    with_stable_types,
)
from tierhouse.plans.service_config import Endpoint, ServiceConfig
from tierhouse.quality.actions import (
    QualityGate,
    QualityGateFailed,
    quarantine_table,
    split_by_rules,
)
from tierhouse.quality.report import ReportSettings, check_table, store_report
from tierhouse.session import run_concurrently, materialize, transient_steps
from tierhouse.sources import rest
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.tables import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

Extractor = Callable[[], DataFrame]


def extract_and_load(
    extractor: Extractor, table: Table, *, append: bool = False
) -> int:
    """Overwrite or append to a table with an extractor's output, and return the table's total row count.

    If the extractor or the write fails, the table is left unchanged.
    """
    extracted_df = extractor()
    if append:
        table.append(extracted_df)
    else:
        table.replace(extracted_df)
    stored_df = table.read()
    tagged_df = (
        stored_df
        if SOURCE_TABLE in stored_df.columns
        else tag_source(stored_df, table.spec.name)
    )
    shapes = extract_shapes(tagged_df).collect()
    for source, row_count, column_count in shapes:
        log.info(
            "%s holds %d rows and %d columns of %s",
            table.spec.name,
            row_count,
            column_count,
            source,
        )
    return sum(shape.row_count for shape in shapes)


def append_scan(warehouse: Warehouse, endpoint: Endpoint, scan: Scan) -> None:
    """Append all of a scan's records to the endpoint's table. A rerun overwrites that day's partition."""
    _append_day(
        warehouse,
        endpoint.target_table,
        endpoint.canonical(scan.verbatim(endpoint.field_types)),
        scan.day,
    )


def ingest_and_validate(
    warehouse: Warehouse, config: ServiceConfig, scans: Sequence[Scan], run_date: date
) -> dict[str, DataFrame]:
    """Overwrite each endpoint's table with its extract, then validate the stored data and log failed checks.

    A failed extraction is logged and leaves its table unchanged. Returns the successfully loaded
    tables, keyed by endpoint name.
    """

    def load_scan(scan: Scan) -> DataFrame | None:
        endpoint = config.endpoints[scan.endpoint]
        table = warehouse.find("bronze", endpoint.target_table)
        try:
            records = add_missing_columns(
                scan.normalized(times=endpoint.times), endpoint.column_mapping.values()
            )
        except ExtractionFailed as error:
            log.error("%s; table %s stays as it was", error, endpoint.target_table)
            return None
        table.replace(_prepare_for_validation(endpoint, records))
        return table.read()

    results = zip(scans, run_concurrently(warehouse.spark, load_scan, scans))
    loaded = {scan.endpoint: df for scan, df in results if df is not None}
    endpoints_with_rules = [
        config.endpoints[name] for name in loaded if config.endpoints[name].rules
    ]
    if endpoints_with_rules:
        reports = [
            check_table(ep.target_table, loaded[ep.name], ep.rules)
            for ep in endpoints_with_rules
        ]
        QualityGate("log").enforce(
            store_report(warehouse, stack(reports), run_date, config.report)
        )
    return loaded


def validate_and_publish(
    warehouse: Warehouse,
    endpoint: Endpoint,
    records: DataFrame,
    run_date: date,
    gate: QualityGate,
    report_settings: ReportSettings = ReportSettings(),
) -> bool:
    """Validate `records`, store the report, then write the endpoint's table. Return whether the gate passed.

    If the quality gate fails, action 'fail' raises without writing any rows, 'log' publishes anyway, and
    'quarantine' publishes the valid rows and quarantines the rest.
    """
    df = _prepare_for_validation(endpoint, records)
    passed = True
    if endpoint.rules:
        report = check_table(endpoint.target_table, df, endpoint.rules)
        passed = gate.enforce(
            store_report(warehouse, report, run_date, report_settings)
        )
    if gate.action == "quarantine":
        df, rejected_df = split_by_rules(df, () if passed else endpoint.rules)
        quarantine_table(warehouse, endpoint.target_table).replace_day(
            rejected_df, run_date
        )
    marked_warehouse = warehouse.marking(load_dt=str(run_date))
    if endpoint.append:
        _append_day(marked_warehouse, endpoint.target_table, df, run_date)
    else:
        marked_warehouse.find("bronze", endpoint.target_table).replace(df)
    return passed


def run_ingestion(warehouse: Warehouse, config: ServiceConfig, run_date: date) -> None:
    """Call the live service, then store and ingest the call log."""
    calls = rest.scan(warehouse.spark, config.service, config.routes, run_date)
    _append_day(warehouse, "service_calls", calls, run_date)
    ingest_call_log(warehouse, config, calls)


def ingest_call_log(
    warehouse: Warehouse, config: ServiceConfig, calls: DataFrame
) -> None:
    """Publish the filtered records of each configured endpoint from a call log, oldest day first.

    An extraction or quality gate failure doesn't block the other loads; all failures are raised at the end
    as an `ExceptionGroup`.
    """
    errors = []
    for scan in find_scans(
        calls.filter(F.col("endpoint").isin(*config.endpoints)), config.service.attempts
    ):
        endpoint = config.endpoints[scan.endpoint]
        try:
            records = endpoint.filtered(
                scan.normalized(endpoint.field_types, endpoint.times)
            )
            if endpoint.append or config.gate.action == "quarantine":
                rule_fields = [
                    endpoint.column_mapping.get(rule.column, rule.column)
                    for rule in endpoint.rules
                ]
                records = with_stable_types(
                    add_missing_columns(records, rule_fields), endpoint.field_types
                )
            with transient_steps():
                validate_and_publish(
                    warehouse,
                    endpoint,
                    materialize(records),
                    scan.day,
                    config.gate,
                    config.report,
                )
        except (ExtractionFailed, QualityGateFailed) as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup("some endpoints weren't published", errors)


def _prepare_for_validation(endpoint: Endpoint, records: DataFrame) -> DataFrame:
    """Apply the column mapping and restore rule columns dropped as empty, so they can still fail validation."""
    return add_missing_columns(
        endpoint.canonical(records), [rule.column for rule in endpoint.rules]
    )


def _append_day(
    warehouse: Warehouse, table_name: str, df: DataFrame, day: date
) -> None:
    """Write one day's partition. Names that collide by case with a stored column get a stable underscore suffix."""
    table = warehouse.table(TableSpec("bronze", table_name, partition_by=LOAD_DATE))
    existing_cols = table.read(()).columns if table.exists() else []
    new_cols = [col for col in df.columns if col not in existing_cols]
    renames = resolve_name_collisions(
        new_cols,
        [
            col
            for col in existing_cols
            if col in df.columns or col.rstrip("_") not in new_cols
        ],
    )
    table.replace_day(df.toDF(*map(renames.get, df.columns, df.columns)), day)
