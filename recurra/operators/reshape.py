"""Long counts to matrices, and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, index: str, column: str, values: Sequence[str],
                 measure: str = "total") -> DataFrame:
    """One row per index value, one long column per listed value of `column` (missing
    cells 0). Rows with other values only count as present. Values are passed explicitly: the schema is
    stable and no discovery job runs."""
    return df.groupBy(index).agg(*[F.coalesce(F.sum(F.when(F.col(column) == v, F.col(measure))), F.lit(0)).cast("long").alias(v) for v in values])


def share_of_total(df: DataFrame, measure: str, partition: Sequence[str], name: str = "share_pct") -> DataFrame:
    """measure as an unrounded percentage of its partition's total. Meant for aggregated
    rows: the window gathers each partition in one task."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    total = F.sum(measure).over(w)
    return df.withColumn(name, F.col(measure).cast("double") / total.cast("double") * F.lit(100.0))
