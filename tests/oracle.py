"""Compare a Spark result with DuckDB running SQL that states the expected result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLE_NAMES = [
    "locations", "forecast_responses", "landing_files", "observations", "candidatures", "count_history",
    "shop_orders", "run_log", "persons", "person_roles",
]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path) and re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.4g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return repr(v)


def same(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, float):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(same(x, y) for x, y in zip(a, e))
    return a == e


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=lambda r: repr(_sort_key(r)))


def assert_matches(df, root: str, sql: str):
    names, expected = duck_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    actual = rows_of(df.collect())
    expected = rows_of(expected)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert same(a, e), (a, e)
