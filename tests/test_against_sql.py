"""Test that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.jobs import get_all_jobs, get_sql_statement
from martwright.operators.windows import MIN_SLICE_ROWS_SETTING
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, empty_dir):
    """Return a future for each selected test. Query planning dominates small jobs, so they run concurrently."""
    small_slice_spark = spark.newSession()
    small_slice_spark.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    setups = {
        "sample": (spark, data_dir),
        "awkward": (small_slice_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(job, tables):
        session, input_dir = setups[tables]
        assert_matches_sql(job, job(session, input_dir), input_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }


@pytest.mark.parametrize(
    "job", [job for job in get_all_jobs().values() if get_sql_statement(job)]
)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, request, tables, job):
    comparisons[request.node.name].result()
