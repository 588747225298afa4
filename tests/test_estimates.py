"""Early warnings and score estimates: what they may know, and how good they are."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recurra.plans import estimates
from recurra.plans.gold import silver_frames


def test_warnings_name_those_who_leave_later(spark, sf001):
    warned = estimates.churn_early_warning_job(spark, sf001).persist()
    known, subscriptions, _ = estimates.known_frames(spark, sf001, estimates.CUTOFF)
    assert warned.count() == known.where("status = 'active'").count() == warned.select("customer_id").distinct().count()
    assert warned.where("churn_risk IS NULL OR churn_risk NOT BETWEEN 0 AND 1 OR active_mrr < 0").count() == 0
    later = silver_frames(spark, sf001)[0].where("status IN ('active', 'churned')").select("customer_id", (F.col("status") == "churned").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_risk").evaluate(warned.join(later, "customer_id")) >= 0.75


def test_files_that_land_later_are_unknown(spark, scratch):
    # Made-up extracts: the second file, which says that the customer left, lands on the cutoff itself.
    files = [("c1.csv", dt.datetime(2024, 6, 30, 23, 59)), ("c2.csv", dt.datetime(2024, 7, 1)), ("s1.csv", dt.datetime(2024, 1, 1))]
    spark.createDataFrame(files, "file_name string, landed_at timestamp_ntz").write.parquet(f"{scratch}/extract_files.parquet")
    spark.createDataFrame([("A", "active", "c1.csv", 1), ("A", "churned", "c2.csv", 1), ("B", "active", "unlisted.csv", 1)],
                          "customer_id string, status string, src_file string, line_no long").write.parquet(f"{scratch}/crm_customers.parquet")
    spark.createDataFrame([("S1", "A", "active", "10.125", "s1.csv", 1), ("S2", "A", "active", "5", "s1.csv", 2), ("S3", "A", "cancelled", "7", "s1.csv", 3)],
                          "subscription_id string, customer_id string, status string, mrr string, src_file string, line_no long").write.parquet(f"{scratch}/billing_subscriptions.parquet")
    spark.createDataFrame([], "feedback_id string, customer_id string, src_file string, line_no long").write.parquet(f"{scratch}/feedback_entries.parquet")
    assert [tuple(r) for r in estimates.churn_early_warning_job(spark, scratch).collect()] == [("A", 0.0, 15.12)]


def test_estimates_come_from_comparable_feedback(spark):
    # Ids ending in 0 or 5 are held out: their scores of 0 must not count.
    rows = [(f"{i}1", "gone", "bug", 2.0) for i in range(20)] + [(f"{i}2", "here", "praise", 9.0) for i in range(30)] + [(f"{i}5", "gone", "bug", 0.0) for i in range(90)]
    rows += [("a3", "here", "bug", None), ("b3", "nobody", None, 50.0), ("c3", "gone", "praise", 10.0), ("d3", None, "bug", None)]
    customers = spark.createDataFrame([("gone", "churned"), ("here", "active")], "customer_id string, status string")
    feedbacks = spark.createDataFrame([(i, c, t, s) for i, c, t, s in rows], "feedback_id string, customer_id string, type string, nps_score double")
    got = {r.feedback_id: r.estimated_score for r in estimates.feedback_score_estimates(feedbacks, customers).collect()}
    assert len(got) == len(rows)
    assert (got["01"], got["05"], got["02"], got["a3"], got["c3"]) == (2.0, 2.0, 9.0, 9.0, 2.0)
    assert got["b3"] == got["d3"] == 9.0        # the median of all scores
    unscored = feedbacks.withColumn("nps_score", F.lit(None).cast("double"))
    assert {r.estimated_score for r in estimates.feedback_score_estimates(unscored, customers).collect()} == {estimates.MIDDLE_SCORE}


def test_estimates_beat_the_median(spark, sf001):
    feedbacks = silver_frames(spark, sf001)[2].where(F.col("nps_score").between(0, 10)).select("feedback_id", "nps_score", estimates.held_out("feedback_id").alias("held"))
    middle = feedbacks.where("NOT held").agg(F.median("nps_score")).first()[0]
    error, plain = feedbacks.where("held").join(estimates.feedback_score_estimates_job(spark, sf001), "feedback_id").agg(
        F.avg(F.abs(F.col("nps_score") - F.col("estimated_score"))), F.avg(F.abs(F.col("nps_score") - middle))).first()
    assert error <= 0.9 * plain


def test_feedback_is_never_gathered_by_its_few_statuses(spark):
    feedbacks = spark.createDataFrame([("F1", "A", "bug", 4.0), ("F2", "B", "bug", None)], "feedback_id string, customer_id string, type string, nps_score double")
    customers = spark.createDataFrame([("A", "active"), ("B", "churned")], "customer_id string, status string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")        # as where the tables are large
    try:
        got = estimates.feedback_score_estimates(feedbacks, customers)
        joins = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "SortMergeJoin" in line]
        assert joins and not [line for line in joins if "[status#" in line]
        assert {tuple(r) for r in got.collect()} == {("F1", 4.0), ("F2", 4.0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
