"""Generated odd strings: Spark expressions agree with plain-Python statements of the same
rules, and canonicalisation is idempotent."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recurra.functions import canonical_subscription_id, read_number, read_timestamp
from recurra.functions.parse import NUMBER_PATTERN, TIMESTAMP_PATTERN
from recurra.functions.text import WHITESPACE

ID_ALPHABET = "subSUB_-0179x  \t"
NUM_ALPHABET = "0123456789.+-eE  naNif"
DATE_ALPHABET = "0123456789-: T"


def canonical(s):
    t = s.strip(WHITESPACE).upper().replace("SUB_", "SUB-")
    return "SUB-" + t[3:] if len(t) > 3 and t.startswith("SUB") and t[3].isdigit() else t


def number(s):
    t = s.strip(WHITESPACE)
    if not re.match(NUMBER_PATTERN, t):
        return None
    v = float(t)
    return v if abs(v) < float("inf") else None


def timestamp(s):
    t = s.strip(WHITESPACE)
    if not re.match(TIMESTAMP_PATTERN, t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace("T", " ") if len(t) > 10 else t + " 00:00:00")
    except ValueError:
        return None


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=ID_ALPHABET, max_size=8), min_size=1, max_size=200))
def test_canonical_ids_match_rule_and_are_idempotent(spark, values):
    got = spark_values(spark, values, canonical_subscription_id)
    assert got == [canonical(v) for v in values]
    assert spark_values(spark, got, canonical_subscription_id) == got


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=NUM_ALPHABET, max_size=7), min_size=1, max_size=200))
def test_number_reading_matches_rule(spark, values):
    assert spark_values(spark, values, read_number) == [number(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.builds(lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
                          st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
                          st.sampled_from(["", " 10:11:12", "T23:59:59", " 24:00:00", " 9:00:00", "x"])),
                min_size=1, max_size=200))
def test_timestamp_reading_matches_rule(spark, values):
    assert spark_values(spark, values, read_timestamp) == [timestamp(v) for v in values]
