"""Tests that every job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from halfstar.jobs import JOBS
from tests.support import assert_same_rows, compute_expected_rows, load_expected_sql

MAX_CONCURRENT_JOBS = 5
JOBS_WITH_EXPECTED_SQL = [job for job in JOBS if load_expected_sql(job)]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected jobs, keyed by job name and data directory.

    Jobs run concurrently because a single job leaves most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)

    def run_job(job: str, data_dir: str) -> pa.Table:
        return JOBS[job](spark, data_dir).toArrow()

    job_args = [(case["job"], request.getfixturevalue(case["data"])) for case in cases]
    yield {case: pool.submit(run_job, *case) for case in job_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "barren_dir"])
def test_job_matches_reference_sql(request, results, data, job):
    data_dir = request.getfixturevalue(data)
    expected = compute_expected_rows(job, data_dir)
    assert len(expected) or data == "barren_dir"
    assert_same_rows(results[job, data_dir].result(), expected)


@pytest.mark.parametrize("job", ["sweep_all_effects", "cross_validate_penalty"])
def test_job_matches_reference_sql_without_user_skew(spark, medium_dir, job):
    assert_same_rows(
        JOBS[job](spark, medium_dir), compute_expected_rows(job, medium_dir)
    )
