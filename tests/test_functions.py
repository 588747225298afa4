import datetime as dt

from pyspark.sql import functions as F

from recurra.functions import (
    canonical_subscription_id, normalize_category, null_if_token, pct, r2, read_number, read_timestamp,
    read_truthy, repair_customer_id, strip_ws, whole_days_between,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact_only(spark):
    vals = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>", " NA", "na", "x", None]
    out = one_col(spark, vals, null_if_token)
    assert out[:11] == [None] * 11
    assert out[11:] == [" NA", "na", "x", None]


def test_strip_unicode_whitespace(spark):
    assert one_col(spark, ["  Growth\t", "　x ", " ", None], strip_ws) == ["Growth", "x", "", None]
    assert one_col(spark, [" Growth ", "SMB "], normalize_category) == ["growth", "smb"]


def test_read_number(spark):
    vals = ["349", " 89.10 ", "1e3", "-49.00", "5.", ".5", "+7", "NaN", "inf", "1.299,00", "R$ 349", "tbd", "", None, "1e999"]
    assert one_col(spark, vals, read_number) == [349.0, 89.1, 1000.0, -49.0, 5.0, 0.5, 7.0, None, None, None, None,
                                                 None, None, None, None]


def test_read_timestamp(spark):
    vals = ["2023-02-28", "2023-02-28 10:11:12", "2023-02-28T10:11:12", " 2023-02-28 ", "2023-02-30",
            "30/04/2023", "ontem", "2023-02-28 10:11", "2023-02-28 25:00:00", None]
    out = one_col(spark, vals, read_timestamp)
    assert out[:4] == [dt.datetime(2023, 2, 28), dt.datetime(2023, 2, 28, 10, 11, 12),
                       dt.datetime(2023, 2, 28, 10, 11, 12), dt.datetime(2023, 2, 28)]
    assert out[4:] == [None] * 6


def test_truthy(spark):
    vals = ["True", "true", "1", "1.0", "yes", " YES", "False", "0", "0.0", "no", "", None]
    assert one_col(spark, vals, read_truthy) == [True] * 6 + [False] * 6


def test_canonical_subscription_ids(spark):
    vals = ["sub_7", "SUB7", "SUB-7", " Sub_7", "SUB", "subx", "xsub_1", "sub-12", "SUB_SUB_3", None]
    out = one_col(spark, vals, canonical_subscription_id)
    assert out == ["SUB-7", "SUB-7", "SUB-7", "SUB-7", "SUB", "SUBX", "XSUB-1", "SUB-12", "SUB-SUB-3", None]
    assert one_col(spark, [o for o in out if o], canonical_subscription_id) == [o for o in out if o]


def test_repair_customer_ids_idempotent(spark):
    vals = ["CUST_0000000001", " cust-0000000002 ", "CUST0000000003", "CUST-0000000004"]
    out = one_col(spark, vals, repair_customer_id)
    assert out == ["CUST-0000000001", "CUST-0000000002", "CUST-0000000003", "CUST-0000000004"]
    assert one_col(spark, out, repair_customer_id) == out


def test_round_half_even(spark):
    assert one_col(spark, [6.125, 6.135, 2.5, -1.005, None], r2, "double") == [6.12, 6.14, 2.5, -1.0, None]
    df = spark.createDataFrame([(1, 3), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [1 / 3 * 100, None]


def test_whole_days_floor(spark):
    as_of = dt.date(2025, 1, 1)
    vals = [dt.datetime(2024, 12, 31, 12), dt.datetime(2025, 1, 1, 12), dt.datetime(2024, 12, 31), None]
    out = one_col(spark, vals, lambda c: whole_days_between(c, as_of), "timestamp_ntz")
    assert out == [0, -1, 1, None]
