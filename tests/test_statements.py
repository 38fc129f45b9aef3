"""Tests that every job with a reference SQL statement returns the same schema and rows as that statement in DuckDB."""

import pytest

from branchlens.catalog import JOBS
from branchlens.statements import has_statement, statement
from tests.support import to_multiset, connect_duckdb, started

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


@pytest.fixture(scope="module", params=["sample_tables", "messy"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, tables, messy):
    session = spark.newSession()
    if tables == messy:
        # Lower the broadcast threshold so that only fixed-size tables qualify and jobs run as they would on a cluster.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")

    def run_job(name):
        result_df = JOBS[name](session, tables)
        return result_df.dtypes, to_multiset(result_df)

    selected_jobs = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with started(run_job, selected_jobs) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(tables, runs, name):
    expected = connect_duckdb(tables).sql(statement(name))
    expected_rows = to_multiset(expected)
    dtypes, actual_rows = runs[name].result()

    assert [column for column, _ in dtypes] == expected.columns
    assert [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert expected_rows, "the tables give this job nothing to find"
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
