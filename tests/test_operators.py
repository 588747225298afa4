from pyspark.sql import functions as F

from recurra.operators import (
    by_dimensions, count_by, distinct_values, pivot_counts, rank_within, share_of_total, slice_dimension,
    sort_by_measure, stack, value_counts,
)


def test_frame_operators(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3), (None, "x", 4), ("a", None, 5)],
                               "k string, s string, v int")
    vc = value_counts(df, "k").collect()
    assert [(r.k, r["count"]) for r in vc] == [("a", 3), ("b", 1)] and abs(vc[0].share_pct - 75.0) < 1e-9
    assert sorted(count_by(df, ["k"], F.col("v") > 1).collect(), key=str) == sorted(
        [("a", 2), ("b", 1), (None, 1)], key=str)
    assert stack([df, df]).count() == 10
    assert distinct_values(df, "k").count() == 3
    m = pivot_counts(count_by(df, ["k", "s"]), "k", "s", ["x", "y"]).orderBy(F.col("k").asc_nulls_last()).collect()
    assert [tuple(r) for r in m] == [("a", 1, 1), ("b", 1, 0), (None, 1, 0)]
    shares = share_of_total(count_by(df, ["k"]), "total", []).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100) < 1e-9


def test_dimension_operators(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("b", None, 2.0), ("b", "x", None)], "p string, q string, v double")
    long = by_dimensions(df, ["p", "q", "missing"], [F.count("*").alias("n"), F.avg("v").alias("m")])
    got = sorted(((r.dimension, r.dimension_value, r.n) for r in long.collect()), key=str)
    assert got == sorted([("p", "a", 1), ("p", "b", 2), ("q", "x", 2), ("q", None, 1)], key=str)
    sl = slice_dimension(long, "q", ["m"], not_null=["m"], value_name="q").collect()
    assert sorted(((r.q, r.m) for r in sl), key=str) == sorted([("x", 1.0), (None, 2.0)], key=str)
    ordered = sort_by_measure(long.where(F.col("dimension") == "q"), "m").collect()
    assert [r.dimension_value for r in ordered] == [None, "x"]
    ranked = rank_within(long, ["dimension"], [F.col("n").desc(), F.col("dimension_value").asc_nulls_last()], top=1)
    assert sorted((r.dimension, r.dimension_value) for r in ranked.collect()) == [("p", "b"), ("q", "x")]
