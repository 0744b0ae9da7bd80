"""Compare a Spark result with DuckDB reference SQL as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "tier_levels", "detail_map", "exclusions", "treatment_rules", "saved_scores", "rec_requests"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, sql: str, folder: str) -> int:
    cols, expected = duck_rows(sql, folder)
    got = spark_df.select(*cols).collect()
    exp_n = sorted((tuple(norm(x) for x in r) for r in expected), key=key)
    got_n = sorted((tuple(norm(x) for x in r) for r in got), key=key)
    assert len(got_n) == len(exp_n), f"row counts differ: spark {len(got_n)} vs sql {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert g == e, f"first difference:\n spark {g}\n sql   {e}"
    return len(got_n)
