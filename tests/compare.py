"""Comparing Spark results with DuckDB reference SQL over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("councils", "searches", "page_snapshots", "comment_requests", "comment_store",
          "url_lists", "addresses", "coordinate_pairs")


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Relative precision: engines' sin/cos may differ in the last bit,
        # which near-antipodal distances amplify to about 1e-8 relative.
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns, digits=8):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.collect())


def duck_rows(con, sql, columns, digits=8):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in res.fetchall())


def assert_same(df, con, sql, digits=8):
    cols = df.columns
    got = rows_of(df, cols, digits)
    want = duck_rows(con, sql, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
