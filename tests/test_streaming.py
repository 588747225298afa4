"""Streams fed file by file, with arrival order different from source order, must end
equal to the batch cleaning over the same rows; a restart resumes where it stopped."""

import datetime as dt
import time

from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.plans.gold import feedback_kpis_by_dimension
from recurra.plans.silver import clean_customers, clean_feedbacks
from recurra.sources import read_table, to_bronze
from recurra.streaming import feedback as st
from tests.helpers import rows

SCHEMA = st.FEEDBACK_LANDING_SCHEMA
CTX = RunContext()
LANDED = dt.datetime(2024, 3, 1, 5, 0)

# Made-up feedback lines for the test. File b sorts after a in source order but lands
# first; FB-2's latest version (in b) has no customer; FB-3 is redelivered; FB-4's latest
# line has the null token 'NA' as customer.
FILES = {
    "feedbacks_20240302_0001_n00.csv": [
        ("FB-1", "CUST-1", "bug", "email", "negative", "v2", "2024-02-20", "3", "yes", 1),
        ("FB-2", None, "praise", "nps", "positive", "v2", "2024-02-28", "10", "no", 2),
        ("FB-4", "NA", "bug", "email", "negative", "v2", "2024-02-28", None, None, 3),
    ],
    "feedbacks_20240301_0000_n00.csv": [
        ("FB-1", "CUST-1", "complaint", "email", "negative", "v1", "2024-01-01", "1", "no", 1),
        ("FB-2", "CUST-2", "praise", "nps", "positive", "v1", "2024-02-27", "9", "yes", 2),
        ("FB-3", "CUST-2", "support", " Suporte", "neutral", "v1", "bad-date", "7", "1", 3),
        ("FB-4", "CUST-1", "bug", "email", "negative", "v1", "2024-02-28", None, None, 4),
    ],
    "feedbacks_20240301_0000_n00.csv#again": None,   # redelivery of the same file
    "feedbacks_20240303_0002_n00.csv": [
        (None, "CUST-1", "bug", "email", "negative", "x", "2023-01-01", None, None, 1),
        ("FB-5", "CUST-1", "Complaint", "plataforma", "negative", "late", "2023-06-01", "2", "0", 2),
    ],
}


def _landing_rows(name):
    src = name.split("#")[0]
    return [r[:9] + (src, r[9], LANDED) for r in FILES[src]]


def _stage(spark, folder, names):
    for i, name in enumerate(names):
        df = spark.createDataFrame(_landing_rows(name), SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}_{name.replace('#', '_')}")
        time.sleep(1.1)   # file streams order new files by modification time


def _all_rows(spark):
    allrows = [r for n in FILES for r in _landing_rows(n)]
    return spark.createDataFrame(allrows, SCHEMA)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_dedup_stream_out_of_order_and_restart(spark, scratch):
    names = list(FILES)
    feed = f"{scratch}/feed"
    _stage(spark, feed, names[:2])
    stream = lambda: st.read_feedback_stream(spark, f"{feed}/*", max_files_per_trigger=1)
    _run(st.feedback_dedup_stream(stream(), f"{scratch}/t", f"{scratch}/ck"))
    _stage(spark, feed, names[2:])   # restart with the remaining files
    _run(st.feedback_dedup_stream(stream(), f"{scratch}/t", f"{scratch}/ck"))
    got = st.read_feedback(spark, f"{scratch}/t", CTX)
    want = clean_feedbacks(to_bronze(_all_rows(spark), "feedbacks"), CTX)
    assert rows(got.toPandas()) == rows(want.toPandas())
    assert sorted(r.feedback_id for r in got.collect()) == ["FB-1", "FB-3", "FB-5"]


def test_kpis_and_counts_streams(spark, scratch):
    feed = f"{scratch}/feed"
    _stage(spark, feed, list(FILES))
    cust = spark.createDataFrame([("CUST-1", "A", "a", "starter", "SMB", "active", "2024-01-01", "BR", "f", 1)],
                                 "customer_id string, name string, email string, plan string, segment string, "
                                 "status string, created_at string, country string, src_file string, line_no long")
    customers = clean_customers(to_bronze(cust, "customers"), CTX)
    stream = lambda: st.read_feedback_stream(spark, f"{feed}/*", max_files_per_trigger=1)
    _run(st.feedback_dedup_stream(stream(), f"{scratch}/k", f"{scratch}/ck1"))
    got = st.read_feedback_kpis(spark, f"{scratch}/k", customers)
    want = feedback_kpis_by_dimension(clean_feedbacks(to_bronze(_all_rows(spark), "feedbacks"), CTX), customers)
    assert rows(got.toPandas()) == rows(want.toPandas())

    _run(st.feedback_daily_counts_stream(stream(), f"{scratch}/c", f"{scratch}/ck2"))
    counts = read_table(spark, f"{scratch}/c", "daily_counts")
    distinct_lines = _all_rows(spark).select("src_file", "line_no").distinct().count()
    assert counts.agg(F.sum("entries")).first()[0] == distinct_lines == 9


def test_late_stream_routes_distinct_late_lines(spark, scratch):
    feed = f"{scratch}/feed"
    _stage(spark, feed, list(FILES))
    stream = st.read_feedback_stream(spark, f"{feed}/*", max_files_per_trigger=1)
    _run(st.late_feedback_stream(stream, f"{scratch}/late", f"{scratch}/fwd", f"{scratch}/ck", late_days=7))
    late = st.read_late_feedback(spark, f"{scratch}/late")
    got = sorted((r.src_file, r.line_no, r.lateness_days) for r in late.collect())
    assert got == [("feedbacks_20240301_0000_n00.csv", 1, 60), ("feedbacks_20240302_0001_n00.csv", 1, 10),
                   ("feedbacks_20240303_0002_n00.csv", 1, 425), ("feedbacks_20240303_0002_n00.csv", 2, 274)]
    want = clean_feedbacks(to_bronze(_all_rows(spark), "feedbacks"), CTX)     # the regular load got every line
    assert rows(st.read_feedback(spark, f"{scratch}/fwd", CTX).toPandas()) == rows(want.toPandas())
