"""Test that corpus jobs with a reference SQL query return the same result as that query."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_table, run_sql
from tierhouse.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.suffix_array_dedup: jobs_sql.SUFFIX_ARRAY_DEDUP,
    jobs.warc_round_trip: jobs_sql.WARC_ROUND_TRIP,
    jobs.benchmark_decontamination: jobs_sql.BENCHMARK_DECONTAMINATION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus, job):
    assert_same_table(job(spark, corpus), run_sql(corpus, SQL_BY_JOB[job]))
