"""Small frame operators used by reports: value counts, keyed counts, stacking, distinct
values, slicing a long KPI table to one dimension and ordering by a measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.operators.reshape import share_of_total


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-null value with its unrounded share of those rows, largest first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").cast("long").alias(name))
    return share_of_total(counts, name, []).orderBy(F.col(name).desc(), F.col(col).asc())


def count_by(df: DataFrame, keys: Sequence[str], where: Column | None = None, name: str = "total") -> DataFrame:
    """COUNT(*) per key combination, optionally over filtered rows; null keys form groups."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.count("*").cast("long").alias(name))


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column (null included once)."""
    return df.select(col).distinct()


def slice_dimension(kpis: DataFrame, dimension: str, cols: Sequence[str], not_null: Sequence[str] = (),
                    value_name: str | None = None) -> DataFrame:
    """One dimension of a long KPI table, projected; rows with a null in `not_null` dropped."""
    out = kpis.where(F.col("dimension") == dimension)
    if not_null:
        out = out.dropna(subset=list(not_null))
    value = F.col("dimension_value").alias(value_name) if value_name else F.col("dimension_value")
    return out.select(value, *cols)


def sort_by_measure(df: DataFrame, measure: str, ascending: bool = False, tie: str = "dimension_value") -> DataFrame:
    """Order by one measure, nulls last either way, ties by `tie` ascending."""
    m = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(m, F.col(tie).asc_nulls_last())
