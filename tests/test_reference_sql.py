"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from conftest import data_dir
from fleetlens.plans.reference_sql import reference_sql
from jobs import job
from reference_check import compare, duckdb_connection

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    root = data_dir(request.param)
    return root, duckdb_connection(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    got = [tuple(r) for r in job(name)(spark, root).collect()]
    expected = con.execute(SQL[name]).fetchall()
    ok, message = compare(got, expected)
    assert ok, message
