"""Joins of feedback to customers, of which there may be millions."""

from recurra.plans import integrity


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def customers(spark):
    return spark.createDataFrame([("CUST-1",), ("CUST-2",)], "customer_id string")


def test_orphans_are_found_without_gathering_the_customers(spark):
    feedbacks = spark.createDataFrame([("F1", "CUST-1", "bug"), ("F2", "CUST_1", "bug"), ("F3", "CUST-3", None)], "feedback_id string, customer_id string, type string")
    got = integrity.orphan_feedbacks(feedbacks, customers(spark))
    assert "Broadcast" not in plan_of(got)
    assert {tuple(r) for r in got.collect()} == {("F2", "CUST_1", "bug"), ("F3", "CUST-3", None)}


def test_repaired_ids_are_looked_up_without_gathering_the_customers(spark):
    feedbacks = spark.createDataFrame([("F1", " cust_1"), ("F2", "CUST3"), ("F3", "CUST-2")], "feedback_id string, customer_id string")
    got = integrity.repair_feedback_customer_ids(feedbacks, customers(spark))
    assert "Broadcast" not in plan_of(got)
    assert {tuple(r) for r in got.collect()} == {("F1", " cust_1", "CUST-1", True), ("F2", "CUST3", "CUST-3", False), ("F3", "CUST-2", "CUST-2", True)}
