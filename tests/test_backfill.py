"""KPIs of past months equal the KPIs of what had landed by then."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.operators import stack
from recurra.plans.backfill import backfill_gold_kpis, with_customer_by_month
from recurra.plans.gold import KPI_TABLES, churn_by_dimension, customer_subscription_wide, feedback_kpis_by_dimension, kpi_rows, mrr_by_dimension
from recurra.plans.silver import bronze_rows, clean_customers, clean_feedbacks, clean_subscriptions
from tests.conftest import data_dir
from tests.helpers import rows
from tests.test_joins import plan_of


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_dir(), "sf0.01")


def test_months_match_a_run_on_their_last_day(spark, scratch, source):
    files = spark.read.parquet(f"{source}/extract_files.parquet")
    landed = sorted({r.landed_at.date().replace(day=1) for r in files.collect()})
    first, last = landed[0] - dt.timedelta(days=20), landed[-1]
    got = backfill_gold_kpis(spark, source, scratch, first.replace(day=1), last).toPandas()
    assert set(got.month) == {m for m in got.month if m >= landed[0]} and landed[0] in set(got.month)
    for month in (landed[0], landed[len(landed) // 2], last):
        end = (month + dt.timedelta(days=32)).replace(day=1)
        seen = files.where(F.col("landed_at") < F.lit(end.isoformat()).cast("timestamp_ntz")).select(F.col("file_name").alias("_source_file")).distinct()
        ctx = RunContext(as_of=end)
        c, s, f = (clean(bronze_rows(spark, source, e).join(seen, "_source_file", "left_semi"), ctx) for e, clean in
                   (("customers", clean_customers), ("subscriptions", clean_subscriptions), ("feedbacks", clean_feedbacks)))
        wide = customer_subscription_wide(s, c, ctx)
        want = stack([kpi_rows(k, n) for n, k in zip(KPI_TABLES, (mrr_by_dimension(wide), churn_by_dimension(wide), feedback_kpis_by_dimension(f, c)))])
        assert rows(got[got.month == month].drop(columns="month")) == rows(want.toPandas())


def test_a_late_correction_leaves_earlier_months_alone(spark, scratch):
    """Made-up customer and subscription: the older file lands after the newer one."""
    customer = lambda status, file: ("C", "Firm", "e", "starter", "SMB", status, "2024-01-01", None, file, 1)
    tables = {
        "crm_customers": ([customer("active", "customers_1.csv"), customer("churned", "customers_2.csv")],
                          "customer_id string, name string, email string, plan string, segment string, status string, created_at string, country string, src_file string, line_no long"),
        "billing_subscriptions": ([("SUB-1", "C", "starter", "active", "10", "2024-01-01", None, "monthly", "subscriptions_1.csv", 1),
                                   ("sub_1", "C", "starter", "active", "oops", "2024-01-01", None, "monthly", "subscriptions_2.csv", 1),
                                   ("SUB1", "C", "starter", "active", "30", "2024-01-01", None, "monthly", "subscriptions_3.csv", 1)],
                                  "subscription_id string, customer_id string, plan string, status string, mrr string, start_date string, end_date string, billing_cycle string, src_file string, line_no long"),
        "feedback_entries": ([], "feedback_id string, customer_id string, type string, channel string, sentiment string, message string, created_at string, nps_score string, resolved string, src_file string, line_no long"),
        "extract_files": ([("customers_1.csv", "customers", "", dt.datetime(2024, 3, 1)), ("customers_2.csv", "customers", "", dt.datetime(2024, 2, 1)),
                           ("subscriptions_1.csv", "subscriptions", "", dt.datetime(2024, 1, 31, 23)), ("subscriptions_2.csv", "subscriptions", "", dt.datetime(2024, 3, 5)),
                           ("subscriptions_3.csv", "subscriptions", "", dt.datetime(2024, 4, 1))], "file_name string, entity string, header string, landed_at timestamp_ntz"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    got = backfill_gold_kpis(spark, f"{scratch}/in", f"{scratch}/out", dt.date(2024, 1, 1), dt.date(2024, 5, 1)).where("dimension = 'plan'")
    value = lambda measure: {r.month.month: r.value for r in got.where(F.col("measure") == measure).collect()}
    assert value("total_mrr") == {1: 10.0, 2: 10.0, 4: 30.0, 5: 30.0}        # unreadable in March
    assert value("churned_customers") == {1: 0.0, 2: 1.0, 4: 1.0, 5: 1.0}    # the older line of March changes nothing


def test_periods_meet_their_customer_before_they_are_repeated(spark):
    """Made-up periods: C moves from starter to growth in March, and D is unknown."""
    month = lambda m: dt.date(2024, m, 1)
    customers = spark.createDataFrame([("C", month(2), month(3), "starter", "SMB", "BR", "active"), ("C", month(3), month(5), "growth", "SMB", "BR", "churned")],
                                      "customer_id string, since date, until date, plan string, segment string, country string, status string")
    periods = spark.createDataFrame([("C", month(1), month(4)), ("D", month(4), month(5))], "customer_id string, since date, until date")
    got = with_customer_by_month(periods, customers).select("customer_id", F.month("month").alias("month"), "customer.plan")
    assert {tuple(r) for r in got.collect()} == {("C", 1, None), ("C", 2, "starter"), ("C", 3, "growth"), ("D", 4, None)}
    plan = plan_of(with_customer_by_month(periods, customers))
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Exchange")
