"""The same measures computed for several dimensions in one pass, stacked in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_dimensions(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                  label: str = "dimension", value: str = "dimension_value", keys: Sequence[str] = ()) -> DataFrame:
    """One row per (dimension, value) for each dimension in turn, with the given aggregate
    measures; with keys, one for each combination of them as well. Null values form their own group; a dimension that is not a column of df is
    skipped. Uses grouping sets, so the input is scanned once and partially aggregated
    before the shuffle; the label comes from grouping(), not from which value is null."""
    dims = [d for d in dims if d in df.columns]
    if not dims:
        raise ValueError("none of the dimensions is a column of the input")
    flags = [F.grouping(d).alias(f"__g_{d}") for d in dims]
    agg = df.groupingSets([[*keys, d] for d in dims], *keys, *dims).agg(*measures, *flags)
    is_set = {d: F.col(f"__g_{d}") == 0 for d in dims}
    dim_label = F.coalesce(*[F.when(is_set[d], F.lit(d)) for d in dims])
    dim_value = F.coalesce(*[F.when(is_set[d], F.col(d).cast("string")) for d in dims])
    names = [m for m in agg.columns if m not in (*keys, *dims) and not m.startswith("__g_")]
    return agg.select(*keys, dim_label.alias(label), dim_value.alias(value), *names)
