"""Actions for failed quality checks: log the failures, abort the load, or quarantine the invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.quality.rules import BROKEN_RULES, Rule, flag_violations
from tierhouse.session import materialize
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.tables import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

ACTIONS = ("log", "fail", "quarantine")


class QualityGateFailed(RuntimeError):
    """Raised when more checks fail than the quality gate allows."""


@dataclass(frozen=True)
class QualityGate:
    """A threshold on the number of failed checks, and the `action` to take when it is exceeded."""

    action: str = "log"
    max_failures_allowed: int = 0

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; choose from {ACTIONS}")

    def enforce(self, report: DataFrame) -> bool:
        """Log failed checks and return whether the report passes. With action 'fail', raise if it doesn't."""
        failed_checks = report.filter("status = 'FAIL'").collect()
        for check in failed_checks:
            log.warning(
                "%s breaks %s on %s: %s",
                check.table,
                check.check_type,
                check.column,
                check.details,
            )
        passed = len(failed_checks) <= self.max_failures_allowed
        if not passed and self.action == "fail":
            raise QualityGateFailed(
                f"{len(failed_checks)} checks failed, but only {self.max_failures_allowed} may"
            )
        return passed


def split_by_rules(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and invalid rows with `broken_rules`. Each row is in exactly one output."""
    flagged_df = materialize(flag_violations(df, rules, group_by))
    is_valid = F.col(BROKEN_RULES) == ""
    return flagged_df.filter(is_valid).drop(BROKEN_RULES), flagged_df.filter(~is_valid)


def quarantine_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the quarantine table for rows rejected from `table_name`, partitioned by load date."""
    return warehouse.table(
        TableSpec("bronze", f"{table_name}_quarantine", partition_by=LOAD_DATE)
    )
