"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    """(only in Spark, only in DuckDB) rows, after normalising values."""
    cols = spark_df.columns
    ours = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()])
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    theirs_raw = res.fetchall()
    order = [names.index(c) for c in cols]
    theirs = rows_of([tuple(r[i] for i in order) for r in theirs_raw])
    from collections import Counter
    a, b = Counter(ours), Counter(theirs)
    return list((a - b).elements()), list((b - a).elements())
