"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [norm(r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [norm(r) for r in df.collect()]


def same_multiset(a, b):
    return sorted(a, key=repr) == sorted(b, key=repr)
