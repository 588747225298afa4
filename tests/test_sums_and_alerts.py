"""Very large amounts keep their place in sums, and a future-dated complaint hides no later alert."""

import datetime as dt

from recurra.functions import exact_sum
from recurra.streaming import feedback as st


def test_huge_values_are_added_not_lost(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 2.5), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"a": 1e30 + 2.5, "b": 0.3, "c": None}


def test_alerts_survive_a_future_date_in_an_earlier_batch(spark, scratch):
    schema = "feedback_id string, customer_id string, type string, created_at string"
    # Made-up complaints: the first file holds one dated far ahead, the later ones a real spike.
    files = [[("FB-1", "CUST-9", "complaint", "2026-06-01")], [(f"FB-{i}", "CUST-1", "complaint", "2024-03-05") for i in (2, 3)],
             [(f"FB-{i}", "CUST-1", "complaint", "2024-03-05") for i in (3, 4, 5)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        st.complaint_alerts_stream(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    got = [(r.day, r.customer_id, r.complaints) for r in st.read_alerts(spark, f"{scratch}/out").collect()]
    assert got == [(dt.date(2024, 3, 5), "CUST-1", 4)]
