"""Compare job output with the equivalent SQL queries run in DuckDB."""

import duckdb
import pytest

from tests.helpers import assert_same_rows
from velocensus import schemas
from velocensus.catalog import equivalent_sql

SQL_STATEMENTS = equivalent_sql()


@pytest.mark.parametrize("data", ["medium_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_equivalent_sql(result, name, data):
    job_run = result(name, data)
    connection = duckdb.connect()
    for table in schemas.TABLES:
        connection.read_parquet(f"{job_run.folder}/{table}.parquet").create_view(table)
    expected = connection.sql(SQL_STATEMENTS[name])
    assert job_run.columns == expected.columns
    assert_same_rows(job_run.rows, expected.fetchall())
