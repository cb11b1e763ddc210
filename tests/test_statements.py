"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

from contextlib import nullcontext

import pytest

from claimgate.plans import discover_jobs
from claimgate.plans.statements import has_statement
from tests.compare import assert_same_rows, sql_rows
from tests.running import run_selected_jobs, tiny_limits


@pytest.fixture(scope="module", params=["sample", "awkward_files", "empty"])
def extract_and_runs(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with tiny_limits() if request.param == "awkward_files" else nullcontext():
        return data_dir, run_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize("name", sorted(filter(has_statement, discover_jobs())))
def test_job_matches_reference_sql(extract_and_runs, name):
    data_dir, runs = extract_and_runs
    assert_same_rows(runs[name].result().rows, sql_rows(data_dir, name))
