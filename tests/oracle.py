"""Run expected-result SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

from motorlot.plans.sql import load_sql

TABLES = [
    "listing_snapshots", "body_observations", "search_pages", "price_requests", "city_governorates", "facet_codes",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, name: str):
    con = duck(root)
    cur = con.execute(load_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def assert_same(spark_df, root: str, name: str, ordered: bool = False, digits: int = 6):
    cols, expected = run_sql(root, name)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of(spark_df, digits)
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5], len(got), len(exp))
