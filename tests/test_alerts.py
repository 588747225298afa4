"""Complaint alerts from one micro-batch equal a brute-force count over the same rows."""

from pyspark.sql import functions as F

from recurra.functions import normalize_category, null_if_token, read_timestamp
from recurra.sources import read_table
from recurra.streaming import feedback as st


def test_alerts_match_brute_force(spark, sf001):
    got = {(r.day, r.customer_id, r.complaints) for r in st.complaint_alerts_stream_job(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/feedback_entries.parquet")
    rows = raw.select(null_if_token("feedback_id").alias("fid"), null_if_token("customer_id").alias("cid"),
                      normalize_category(null_if_token("type")).alias("type"),
                      read_timestamp(null_if_token("created_at")).cast("date").alias("day"))
    want_df = (rows.where((F.col("type") == "complaint") & F.col("day").isNotNull() & F.col("fid").isNotNull()
                          & F.col("cid").isNotNull())
               .groupBy("day", "cid").agg(F.count_distinct("fid").alias("n")).where(F.col("n") >= st.ALERT_THRESHOLD))
    want = {(r.day, r.cid, r.n) for r in want_df.collect()}
    assert got == want and len(got) > 0


def test_share_alerts_are_raised_and_withdrawn(spark, scratch):
    """Made-up feedback of two plans. A resend of one entry and a late praise change the shares."""
    line = lambda i, who, kind, file: (f"FB-{i}", who, kind, "email", "neutral", "m", "2024-03-05", None, None, file, i, None)
    first = [line(i, "S", "complaint" if i < 7 else "praise", "f1") for i in range(20)] + [line(i, "E", "complaint" if i < 105 else "bug", "f1") for i in range(100, 120)]
    second = [line(0, "S", "praise", "f2"), line(120, "E", "complaint", "f2")] + [line(i, "N", "complaint", "f2") for i in range(200, 219)]
    customers = spark.createDataFrame([("S", "SMB", "starter"), ("E", None, "enterprise"), ("N", "SMB", None)], "customer_id string, segment string, plan string")
    found = []
    for rows in (first, second):
        spark.createDataFrame(rows, st.FEEDBACK_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        st.complaint_share_alerts_stream(st.read_feedback_stream(spark, f"{scratch}/in"), customers, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        found.append({tuple(r)[1:] for r in read_table(spark, f"{scratch}/out", "alerts").collect()})
    # 7 of 20 pass the 30 % of starters, until one turns out as praise. 19 entries are too few.
    assert found == [{(None, "enterprise", 20, 5, 25.0), ("SMB", "starter", 20, 7, 35.0)}, {(None, "enterprise", 21, 6, 28.57)}]
