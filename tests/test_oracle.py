"""Every job that has a DuckDB statement returns exactly what the statement returns."""

import os

import pytest

from sitecost.plans import jobs, maintenance, streams
from sitecost.plans import sql as statements
from sitecost.testing import diff, duckdb_connection, duckdb_rows, spark_rows

from conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = os.path.join(data_root(), request.param)
    return root, duckdb_connection(root)


@pytest.mark.parametrize("name", statements.names())
def test_job_matches_statement(spark, folder, name):
    root, con = folder
    job = next(getattr(m, name) for m in (jobs, maintenance, streams) if hasattr(m, name))
    got_schema, got = spark_rows(job(spark, root))
    want_schema, want = duckdb_rows(con, statements.statement(name))
    assert got_schema == want_schema
    assert sum(want.values()) > 0, "the statement returns no rows on this data"
    assert got == want, diff(got, want)
