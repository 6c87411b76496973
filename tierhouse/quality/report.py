"""Build and store the data quality report, with one row per table and rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import not_matching
from tierhouse.quality.rules import Rule, count_failures
from tierhouse.session import materialize
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.tables import TableSpec, Warehouse

QUALITY_REPORT = TableSpec(
    "bronze",
    "data_quality_report",
    {
        LOAD_DATE: "date",
        "table": "string",
        "check_type": "string",
        "column": "string",
        "description": "string",
        "status": "string",
        "details": "string",
        "failed_rows": "bigint",
        "row_count": "bigint",
    },
    partition_by=LOAD_DATE,
)


@dataclass(frozen=True)
class ReportSettings:
    """Whether reports are stored, and in which bronze table. Checks are run and enforced either way."""

    enabled: bool = True
    output_table: str = QUALITY_REPORT.name


def check_status(failed_rows: Column) -> Column:
    return F.when(failed_rows > 0, "FAIL").otherwise("PASS")


def check_table(
    table_name: str, df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `rules` on `df` and return one report row per rule and `group_by` group."""

    def get_rule_value(values: list[str]) -> Column:
        return F.lit(values)[F.col("rule_no")]

    return count_failures(df, rules, group_by).select(
        *group_by,
        F.lit(table_name).alias("table"),
        get_rule_value([rule.check_type for rule in rules]).alias("check_type"),
        get_rule_value([rule.column for rule in rules]).alias("column"),
        get_rule_value([rule.description or rule.name for rule in rules]).alias(
            "description"
        ),
        check_status(F.col("failed_rows")).alias("status"),
        F.format_string("%d of %d rows fail", "failed_rows", "row_count").alias(
            "details"
        ),
        "failed_rows",
        "row_count",
    )


def store_report(
    warehouse: Warehouse,
    report: DataFrame,
    run_date: date,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write a report to the run date's partition and return the materialized report.

    Replaces that day's existing results for the same tables and preserves those for other tables.
    """
    report = partition_df = materialize(report)
    if not settings.enabled:
        return report
    table = warehouse.table(replace(QUALITY_REPORT, name=settings.output_table))
    if run_date in table.partitions():
        partition_df = report.unionByName(
            not_matching(table.read({run_date}).drop(LOAD_DATE), report, ["table"])
        )
    table.replace_day(partition_df, run_date)
    return report
