"""Compare a Spark result with the same report stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from cartwheel.sources.tables import SCHEMAS, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def duckdb_rows(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(root, name)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9):
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)


def assert_matches_sql(df, root: str, sql: str, **tol):
    assert_same_rows(spark_rows(df), duckdb_rows(root, sql, df.columns), **tol)
