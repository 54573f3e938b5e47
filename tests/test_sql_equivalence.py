"""Tests that each job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from tablewright.jobs import get_all_jobs, load_reference_sql
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, settings

JOBS = {name: job for name, job in get_all_jobs().items() if load_reference_sql(job)}
# Plan nodes that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data_with_scalable_plan(spark, data, name, capsys):
    result_df = JOBS[name](spark, data)
    assert_same_rows(result_df.toArrow(), run_sql(load_reference_sql(JOBS[name]), data))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_data_without_broadcasts(spark, odd_data, name):
    with settings(spark, LARGE_DATA_CONF):
        actual = JOBS[name](spark, odd_data).toArrow()
    assert_same_rows(actual, run_sql(load_reference_sql(JOBS[name]), odd_data))
