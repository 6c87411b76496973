"""Check that jobs exactly match their reference SQL on realistic, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparison import assert_same_table, run_sql
from tierhouse.catalog import discover_jobs

ARCHIVES = ("small_archive", "odd_archive", "empty_archive")


def discover_jobs_with_sql() -> dict:
    """Map job names to `(job, sql)` for jobs with a matching uppercase constant in a sibling `*_sql` module."""
    jobs_with_sql = {}
    for name, job in discover_jobs().items():
        if find_spec(sql_module := f"{job.__module__}_sql"):
            if sql := getattr(import_module(sql_module), name.upper(), None):
                jobs_with_sql[name] = job, sql
    return jobs_with_sql


JOBS = discover_jobs_with_sql()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Cases run concurrently because they mostly wait on tiny Spark jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["archive"]): pool.submit(
                lambda job, archive_path: job(spark, archive_path).toArrow(),
                JOBS[case["job"]][0],
                request.getfixturevalue(case["archive"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ARCHIVES)
@pytest.mark.parametrize("job", JOBS)
def test_result(request, results, job, archive):
    expected = run_sql(request.getfixturevalue(archive), JOBS[job][1])
    assert expected.num_rows or archive != "odd_archive"
    assert_same_table(results[job, archive].result(), expected)


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    jobs_without_sql = {
        name: job.__module__
        for name, job in discover_jobs().items()
        if name not in JOBS
    }
    other_jobs = {
        name
        for name, module in jobs_without_sql.items()
        if "models" not in module and "estimates" not in module
    }
    assert other_jobs == {
        "dev_environment_sample",
        "product_copurchase_rank",
        "quality_report",
        "rest_live_scan",
    }
