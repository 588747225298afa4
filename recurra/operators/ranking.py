"""Positions within groups, for rankings and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "position", top: int | None = None) -> DataFrame:
    """Add a 1-based distinct position within each partition by `order` (which should end
    in a unique tie-breaker). With top, keep positions 1..top; Spark then limits each
    group on the map side before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("long"))
    if top is not None:
        out = out.where(F.col(name) <= top)
    return out
