"""Tests that every batch job with a reference SQL query returns the same result as that query."""

import pytest

from chainring.jobs import get_all_jobs
from chainring.sql import get_query_names
from tests.comparing import assert_tables_equal, run_named_query

JOBS = get_all_jobs()
JOBS_WITH_SQL_RESULTS = sorted(JOBS.keys() & get_query_names())


@pytest.mark.parametrize("name", JOBS_WITH_SQL_RESULTS)
def test_job_matches_sql_on_realistic_data(spark, data_dir, name):
    assert_tables_equal(JOBS[name](spark, data_dir), run_named_query(name, data_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_RESULTS)
def test_job_matches_sql_on_edge_case_data(spark, odd_dir, name):
    expected = run_named_query(name, odd_dir)
    assert expected.num_rows
    assert_tables_equal(JOBS[name](spark, odd_dir), expected)
