"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from dormer.catalog import QUERIES
from dormer.statements import load_sql_statements
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    write_export,
)

STATEMENTS = load_sql_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]

# These queries return one row per column even for empty input, which their reference SQL cannot.
PER_COLUMN_QUERY_COUNTS = {
    "dq_missing_profile": 16,
    "imputation_audit": 13,
    "imputation_backtest": 13,
    "warehouse_catalog": 47,
}


@contextmanager
def running_ahead(request, spark, folder, settings):
    """Run the queries for all tests using the calling fixture concurrently in a new session.

    Yields the export folder and a future per query name. Concurrency helps because each query
    uses only one core on tables this small.
    """
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name):
        return QUERIES[name](session, folder).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield folder, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_runs(request, spark, data_dir):
    with running_ahead(request, spark, data_dir, {}) as runs:
        yield runs


@pytest.fixture(scope="module")
def awkward_runs(request, spark, tmp_path_factory):
    folder = write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
    settings = {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    with running_ahead(request, spark, folder, settings) as runs:
        yield runs


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    folder = write_export(tmp_path_factory.mktemp("empty"), {})
    with running_ahead(request, spark, folder, {}) as runs:
        yield runs


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_export(sample_runs, name):
    folder, futures = sample_runs
    assert_same_table(futures[name].result(), run_sql(STATEMENTS[name], folder))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_data_conf_and_non_utc_timezone(
    awkward_runs, name
):
    folder, futures = awkward_runs
    assert_same_table(futures[name].result(), run_sql(STATEMENTS[name], folder))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_runs, name):
    folder, futures = empty_runs
    result = futures[name].result()
    if name in PER_COLUMN_QUERY_COUNTS:
        assert result.num_rows == PER_COLUMN_QUERY_COUNTS[name]
    elif name in STATEMENTS:
        assert_same_table(result, run_sql(STATEMENTS[name], folder))
    else:
        assert [row[0] for row in collect_sorted_rows(result)] in ([], ["all"])
