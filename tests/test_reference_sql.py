"""Every job with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the small tables with nulls and repeats."""

import os

import pytest

from drivesense import jobs, reference_sql
from tests.frames import assert_same_rows, duckdb_result

SQL = reference_sql.all_queries()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    expected = duckdb_result(folder, SQL[name])
    actual = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(actual, expected)
