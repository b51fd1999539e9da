"""Compare a Spark DataFrame with a DuckDB query over the same tables, as sorted rows."""

from __future__ import annotations

import datetime as dt

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ontime_rows", "airports", "code_tables"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same(spark_df, con, sql):
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns
    got, want = sorted_rows(spark_df.collect()), sorted_rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
