"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_rows(tables_dir: str, sql: str, names=("log_lines", "interval_count_lines", "report_requests")) -> pd.DataFrame:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def as_multiset(rows, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame):
    columns = list(expected.columns)
    assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    got = as_multiset([r.asDict() for r in spark_df.collect()], columns)
    want = as_multiset(expected.to_dict("records"), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"row {a} != expected {b}"
