"""Check that reports return the same results on a warehouse as on its source archive."""

from __future__ import annotations

import pytest

from tests.archives import D4
from tests.comparison import assert_same_table, run_sql
from tierhouse import cli
from tierhouse.plans import silver
from tierhouse.plans.model import PRODUCTS
from tierhouse.plans.stored_archive import StoredArchive
from tierhouse.reports import audits, audits_sql, targets_sql
from tierhouse.tables import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, odd_archive):
    """Backfill a warehouse from the archive, then run a full refresh that leaves duplicate products in silver."""
    warehouse = Warehouse.temporary(spark)
    cli.main(["backfill", odd_archive, "--root", warehouse.root])
    silver.full_refresh(warehouse, PRODUCTS, D4)
    return warehouse


def test_audit_reads_from_bronze(spark, loaded, odd_archive):
    violations_df = audits.referential_integrity(spark, StoredArchive(loaded))
    assert_same_table(
        violations_df, run_sql(odd_archive, audits_sql.REFERENTIAL_INTEGRITY)
    )


def test_report_runs_from_cli(spark, loaded, odd_archive, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["job", "target_attainment", output_path, "--root", loaded.root])
    assert_same_table(
        spark.read.parquet(output_path),
        run_sql(odd_archive, targets_sql.TARGET_ATTAINMENT),
    )
