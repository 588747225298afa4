"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDING_TABLES = ("crm_customers", "billing_subscriptions", "feedback_entries", "extract_files")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00")
    if isinstance(v, str):
        return v
    if hasattr(v, "__len__"):
        return tuple(v)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.astype(object).values.tolist():
        out.append(tuple(_value(None if (not hasattr(x, "__len__") and pd.isna(x)) else x) for x in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str) -> int:
    a = spark_df.toPandas()
    b = con.execute(sql).fetchdf()
    assert list(a.columns) == list(b.columns)
    ra, rb = rows(a), rows(b)
    if ra != rb:
        sa, sb = set(ra), set(rb)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark {sorted(sa - sb, key=str)[:3]}; "
                             f"only sql {sorted(sb - sa, key=str)[:3]}")
    return len(a)
