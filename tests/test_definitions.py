"""Compare each job with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mentionrank.definitions import has_definition
from mentionrank.jobs import JOBS, needs_only_input
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    run_reference_sql,
    new_isolated_session,
)

OFFLINE = [name for name in JOBS if needs_only_input(name)]

# Maps each test case to its input directory fixture and Spark settings.
CASES = {
    "realistic": ("small_dir", {}),
    "awkward": ("awkward_dir", {}),
    "as_if_large": ("awkward_dir", LARGE_INPUT_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since running them serially leaves most cores idle."""

    def run_job(name, input_dir, settings):
        return JOBS[name](new_isolated_session(spark, settings), input_dir).toArrow()

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            name, case = item.callspec.params["name"], item.callspec.params["case"]
            fixture, settings = CASES[case]
            futures[name, case] = pool.submit(
                run_job, name, request.getfixturevalue(fixture), settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", [name for name in OFFLINE if has_definition(name)])
def test_job_matches_reference_sql(request, results, name, case):
    actual = results[name, case].result()
    expected = run_reference_sql(name, request.getfixturevalue(CASES[case][0]))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert len(actual) > 0 or case == "empty"


@pytest.mark.parametrize("case", ["as_if_large", "empty"])
@pytest.mark.parametrize("name", [name for name in OFFLINE if not has_definition(name)])
def test_job_without_reference_sql_handles_edge_cases(results, name, case):
    assert (len(results[name, case].result()) == 0) == (case == "empty")
