"""Every job with a reference SQL query returns the same rows as that query."""

import pytest

from riskloom.definitions import has_sql_definition
from riskloom.registry import all_jobs
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    run_reference_query,
    run_cases_concurrently,
    collect_rows,
)

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in all_jobs().items() if has_sql_definition(name)
}

SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", CLUSTER_LIKE_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Run the selected jobs and return the scenario's data directory and a future per job."""
    data_dir_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["scenario"] == request.param
    ]

    def run_job(name):
        return collect_rows(JOBS_WITH_REFERENCE_SQL[name](spark, data_dir))

    with configured(spark, settings):
        return data_dir, run_cases_concurrently(run_job, selected_jobs)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    assert_same_rows(futures[name].result(), run_reference_query(data_dir, name))
