"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits=10):
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def spark_rows(df, digits=10):
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql, columns, digits=10):
    res = con.execute(f"SELECT {', '.join(_q(c) for c in columns)} FROM ({sql}) t").fetchall()
    return rows_of(res, digits)


def _q(c):
    return f'"{c}"'


def assert_same(df, con, sql, digits=10):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, df.columns, digits)
    if got != want:
        extra = got - want
        missing = want - got
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {list(extra.items())[:5]}; missing {list(missing.items())[:5]}")
