"""Every job that has a SQL statement of its result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from logweave import jobs
from logweave.plans import check_sql
from tests.helpers import assert_same_rows, duckdb_rows

CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(check_sql)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    expected = duckdb_rows(tables_dir, getattr(check_sql, name.upper() + "_SQL"))
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), expected)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    """The small table with nulls, repeated rows and repeated keys."""
    tables_dir = f"{data_dir}/odd"
    expected = duckdb_rows(tables_dir, getattr(check_sql, name.upper() + "_SQL"))
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), expected)
