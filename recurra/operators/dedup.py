"""Keep the latest version of each key, by source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bronze source order: file name (files sort by landing date), then data-line number.
SOURCE_ORDER = ("_source_file", "_line_no")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """One row per key: the last in `order`. Null keys form one group. Rows tied on the
    order columns are redelivered copies, identical in every column, so any one may win.

    Written as row_number() == 1 so Spark plans a WindowGroupLimit on each side of the
    shuffle: every map task drops superseded rows before anything is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
