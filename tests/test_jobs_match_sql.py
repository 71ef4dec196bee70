"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from signalstate.plans.registry import get_all_jobs, get_reference_sql
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS_WITH_SQL[name]
    expected = run_sql(get_reference_sql(job), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)
