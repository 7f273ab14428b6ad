"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "tracking_orders",
    "billing_customer",
    "subscription_history",
    "subscription_item",
    "invoice",
    "dim_products",
    "point_rules",
    "credit_tiers",
    "build_runs",
    "run_nodes",
]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, folder: str):
    names, expected = duckdb_rows(sql, folder)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalize(spark_df.collect())
    want = normalize(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return sum(want.values())
