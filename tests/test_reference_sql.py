"""Every job that has reference SQL returns exactly the rows that the SQL returns.

The comparison runs on the regular tables and on the odd copy (nulls, repeated
rows, repeated keys), with DuckDB in a non-UTC session zone.
"""

import pytest

import compare
from conftest import data_root
from sensorium.jobs import sql
from sensorium.jobs.catalog import JOBS

NAMES = sql.names()


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, folder, name):
    data_dir = f"{data_root()}/{folder}"
    con = connections.setdefault(folder, compare.duck(data_dir))
    df = JOBS[name](spark, data_dir)
    cols, expected = compare.duck_rows(con, sql.load(name))
    assert list(df.columns) == cols
    got = compare.spark_rows(df)
    assert got == expected, compare.diff(expected, got)


def test_every_reference_statement_names_a_job():
    assert set(NAMES) <= set(JOBS)
