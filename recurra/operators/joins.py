"""Joins whose memory does not grow with either table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_join(rows: DataFrame, keyed: DataFrame, key: str, how: str) -> DataFrame:
    """Join rows to a table with few rows for each key, both shuffled and sorted by that key.

    Spark judges a table's size by its compressed files, so it may broadcast millions of keys through
    the driver; the hint rules that out. Where one key holds a large share of the rows, adaptive
    execution splits its partition. how: inner, left, left_semi or left_anti."""
    return rows.join(keyed.hint("merge"), key, how)
