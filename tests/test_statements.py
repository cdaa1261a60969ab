"""Tests that each job with a reference SQL statement returns the same rows and uses a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridprep.cli import discover_jobs
from gridprep.statements import load_statement, statement_names
from tests.support import assert_same_rows, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if name in statement_names()}

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
)


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward):
    """Yield futures for each selected job's rows and executed plan. The jobs are small, so they run concurrently."""

    def run_job(name, folder):
        result_df = JOBS[name](spark, folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_tests = (
        test
        for test in request.session.items
        if test.originalname == "test_job_matches_its_statement"
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {
        name: {
            folder: pool.submit(run_job, name, folder) for folder in (sample, awkward)
        }
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_statement(results, name):
    for folder, future in results[name].items():
        rows, plan = future.result()
        assert rows.num_rows > 0
        assert_same_rows(rows, run_sql(load_statement(name), folder))
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)
