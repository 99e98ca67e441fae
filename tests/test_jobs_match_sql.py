"""Test that every job with a plain SQL equivalent returns exactly the same result as that query."""

import inspect

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_matches_sql, get_sample_folder, started, write_shop
from tillworks.jobs import discover_jobs
from tillworks.operators.joins import HOT_KEY_ROWS
from tillworks.plain_sql import load_plain_sql


def requires_only_source(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source",
    ]


JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_plain_sql(job)]
JOBS_WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in JOBS_WITH_SQL and requires_only_source(job)
]


@pytest.fixture(scope="module")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), lookup_codes=[])


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_shop):
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_ROWS, 5)
    with started(request, JOBS, skew_session, awkward_shop) as futures:
        yield futures


@pytest.fixture(scope="module")
def sample_runs(request, spark):
    with started(request, JOBS, spark, get_sample_folder("sf0.001")) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_shop):
    with started(request, JOBS, spark, empty_shop) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    awkward_runs, awkward_shop, name
):
    assert assert_matches_sql(awkward_runs[name].result(), JOBS[name], awkward_shop) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(sample_runs, name):
    assert_matches_sql(
        sample_runs[name].result(), JOBS[name], get_sample_folder("sf0.001")
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(empty_runs, empty_shop, name):
    assert_matches_sql(empty_runs[name].result(), JOBS[name], empty_shop)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_handle_empty_tables(empty_runs, name):
    metadata_row_counts = {"backup_database": 8, "profile_legacy_columns": 25}
    assert empty_runs[name].result().num_rows == metadata_row_counts.get(name, 0)
