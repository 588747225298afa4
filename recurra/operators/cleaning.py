"""Row-level cleaning steps as DataFrame -> DataFrame operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions import ntz_lit, strip_ws


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of cols is null."""
    return df.dropna(subset=list(cols))


def fill_and_upper(df: DataFrame, col: str, default: str) -> DataFrame:
    """Null becomes `default`, then Unicode-trimmed and upper-cased (blank gives '')."""
    return df.withColumn(col, F.upper(strip_ws(F.coalesce(F.col(col), F.lit(default)))))


def keep_valid_amounts(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose amount is non-null and not negative."""
    return df.where(F.col(col).isNotNull() & (F.col(col) >= 0))


def null_out_of_range(df: DataFrame, col: str, lo: float, hi: float, scope: Column) -> DataFrame:
    """Null values outside [lo, hi], only on rows where scope is true."""
    c = F.col(col)
    return df.withColumn(col, F.when(scope & ~c.between(lo, hi), F.lit(None).cast(df.schema[col].dataType)).otherwise(c))


def flag_active(df: DataFrame, as_of: dt.date | Column, status: str = "status", end: str = "end_date",
                out: str = "is_active") -> DataFrame:
    """Non-null flag: status is 'active' and the end is null or strictly after as_of midnight."""
    midnight = as_of if isinstance(as_of, Column) else ntz_lit(as_of)
    e = F.col(end)
    return df.withColumn(out, F.col(status).eqNullSafe("active") & F.coalesce(e.isNull() | (e > midnight), F.lit(False)))


def stamp_layer(df: DataFrame, cols: Sequence[str], now: dt.datetime, drop: Sequence[str] = ()) -> DataFrame:
    """Add the layer's run-time columns and drop columns the layer does not keep."""
    stamped = df.drop(*drop)
    for c in cols:
        stamped = stamped.withColumn(c, ntz_lit(now))
    return stamped


def preview_source(df: DataFrame, n: int = 5, order: Sequence[str] = ("src_file", "line_no")) -> DataFrame:
    """The first n rows in source order (a map-side top-n, not a sort of the whole input)."""
    return df.orderBy(*order).limit(n)
