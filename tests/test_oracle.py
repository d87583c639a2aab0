"""Each job against its DuckDB statement, as multisets of rows."""

import collections
import os

import duckdb
import pytest

from registrar.plans import oracle
from registrar.plans import queries as jobs
from registrar.sources.exports import SCHEMAS


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle.QUERIES))
def test_job_matches_sql(spark, folder, duck, name):
    got = collections.Counter(tuple(_norm(x) for x in r)
                              for r in getattr(jobs, name)(spark, folder).collect())
    expected = collections.Counter(tuple(_norm(x) for x in r)
                                   for r in duck.execute(oracle.statement(name)).fetchall())
    assert got == expected
