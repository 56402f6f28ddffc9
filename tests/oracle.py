"""Compare a job's DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["complaint_records", "feed_files", "load_runs", "field_contracts", "search_requests", "embeddings"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect()), cols


def duck_rows(con, sql: str, cols) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    assert [c.lower() for c in names] == [c.lower() for c in cols], (names, cols)
    return Counter(tuple(norm(x) for x in row) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5):
    got, cols = spark_rows(spark_df)
    want = duck_rows(con, sql, cols)
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return sum(got.values()), sum(want.values()), extra, missing
