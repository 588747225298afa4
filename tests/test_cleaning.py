"""Cleaning rules on hand-built bronze rows, including the odd ones: spelling variants,
unreadable latest versions, missing customers, out-of-range scores and boundary dates."""

import datetime as dt

from recurra.context import RunContext
from recurra.plans.gold import churn_by_dimension, customer_subscription_wide, feedback_kpis_by_dimension, mrr_by_dimension
from recurra.plans.silver import (
    clean_customers, clean_feedbacks, clean_subscriptions, quarantine_feedbacks, quarantine_subscriptions,
)

# All rows in this module are made up for the tests.
CTX = RunContext(as_of=dt.date(2025, 1, 1), now=dt.datetime(2025, 1, 1), run_id="test")

SUB_COLS = ("subscription_id string, customer_id string, plan string, status string, mrr string, start_date string, "
            "end_date string, billing_cycle string, _source_file string, _line_no long")
FB_COLS = ("feedback_id string, customer_id string, type string, channel string, sentiment string, message string, "
           "created_at string, nps_score string, resolved string, _source_file string, _line_no long")
CUST_COLS = ("customer_id string, name string, email string, plan string, segment string, status string, "
             "created_at string, country string, _source_file string, _line_no long")


def subs(spark, rows):
    return spark.createDataFrame(rows, SUB_COLS)


def test_spellings_collapse_to_latest(spark):
    df = subs(spark, [
        ("sub_7", "CUST-1", "starter", "active", "99", "2024-01-01", None, "monthly", "f1", 1),
        ("SUB7", "CUST-1", "growth", "active", "349", "2024-01-01", None, "monthly", "f1", 2),
        ("SUB-7", "CUST-1", " Enterprise ", "Cancelled", "999", "2024-01-01", "2024-06-01", "Annual", "f2", 1),
    ])
    out = clean_subscriptions(df, CTX).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.subscription_id, r.plan, r.status, r.mrr, r.billing_cycle, r.is_active) == (
        "SUB-7", "enterprise", "cancelled", 999.0, "annual", False)


def test_unreadable_latest_mrr_removes_subscription(spark):
    df = subs(spark, [
        ("SUB-1", "CUST-1", "starter", "active", "99", "2024-01-01", None, "monthly", "f1", 1),
        ("sub_1", "CUST-1", "starter", "active", "NaN", "2024-01-01", None, "monthly", "f2", 1),
        ("SUB-2", "CUST-1", "starter", "active", "0", "2024-01-01", None, "monthly", "f1", 2),
        ("SUB-3", "CUST-1", "starter", "active", "-5", "2024-01-01", None, "monthly", "f1", 3),
    ])
    assert sorted(r.subscription_id for r in clean_subscriptions(df, CTX).collect()) == ["SUB-2"]
    q = {(r.src_file, r.line_no): r.reason for r in quarantine_subscriptions(df).collect()}
    assert q == {("f1", 1): "superseded", ("f2", 1): "invalid_mrr", ("f1", 3): "invalid_mrr"}


def test_missing_customer_order_differs_by_entity(spark):
    s = subs(spark, [
        ("SUB-1", "CUST-1", "starter", "active", "99", "2024-01-01", None, "monthly", "f1", 1),
        ("SUB-1", None, "starter", "active", "99", "2024-01-01", None, "monthly", "f2", 1),
    ])
    assert [r.customer_id for r in clean_subscriptions(s, CTX).collect()] == ["CUST-1"]
    f = spark.createDataFrame([
        ("FB-1", "CUST-1", "bug", "email", "negative", "x", "2024-01-01", None, "True", "f1", 1),
        ("FB-1", None, "bug", "email", "negative", "x", "2024-01-01", None, "True", "f2", 1),
    ], FB_COLS)
    assert clean_feedbacks(f, CTX).count() == 0
    q = {(r.src_file, r.line_no): r.reason for r in quarantine_feedbacks(f).collect()}
    assert q == {("f1", 1): "superseded", ("f2", 1): "missing_customer"}


def test_redelivered_copies_count_once(spark):
    row = ("FB-1", "CUST-1", "bug", "email", "negative", "x", "2024-01-01", None, "yes", "f1", 1)
    f = spark.createDataFrame([row, row, (None,) + row[1:9] + ("f1", 2)], FB_COLS)
    assert clean_feedbacks(f, CTX).count() == 1
    assert [(r.line_no, r.reason) for r in quarantine_feedbacks(f).collect()] == [(2, "missing_feedback_id")]


def test_scores_and_resolution(spark):
    f = spark.createDataFrame([
        ("FB-1", "CUST-1", "Praise", " NPS", "Positive", "x", "2024-01-01", "11", "YES", "f1", 1),
        ("FB-2", "CUST-1", "praise", "email", "positive", "x", "2024-01-01", "11", "no", "f1", 2),
        ("FB-3", "CUST-1", "praise", "nps", "positive", "x", "2024-01-01", " 7.5 ", None, "f1", 3),
    ], FB_COLS)
    out = {r.feedback_id: (r.channel, r.nps_score, r.resolved) for r in clean_feedbacks(f, CTX).collect()}
    assert out == {"FB-1": ("nps", None, True), "FB-2": ("email", 11.0, False), "FB-3": ("nps", 7.5, False)}


def test_active_flag_and_ages_at_as_of(spark):
    s = subs(spark, [
        ("SUB-1", "CUST-1", "starter", "active", "99", "2024-12-31 12:00:00", "2025-01-01", "monthly", "f1", 1),
        ("SUB-2", "CUST-1", "starter", "active", "99", "2025-01-01T12:00:00", "2025-01-02", "monthly", "f1", 2),
        ("SUB-3", "CUST-1", "starter", "trial", "99", "2024-02-30", None, "monthly", "f1", 3),
        ("SUB-4", "CUST-1", "starter", " ACTIVE", "99", "2024-01-01", "garbage", "monthly", "f1", 4),
    ])
    out = {r.subscription_id: (r.is_active, r.subscription_age_days) for r in clean_subscriptions(s, CTX).collect()}
    assert out == {"SUB-1": (False, 0), "SUB-2": (True, -1), "SUB-3": (False, None), "SUB-4": (True, 366)}


def test_customers_latest_row_and_country(spark):
    c = spark.createDataFrame([
        ("CUST-1", "A", "a@x.example", "starter", "SMB", "active", "2024-01-01", None, "f1", 1),
        ("CUST-1", "A", "A@X.EXAMPLE", "Growth", "SMB", "churned", "2024-01-01", " br ", "f2", 1),
        ("CUST-2", "B", "b@x.example", "starter", "SMB", "active", "ontem", " ", "f1", 2),
        ("CUST-3", "C", "c@x.example", "starter", "SMB", "active", "2024-01-01", None, "f1", 3),
        (None, "D", "d@x.example", "starter", "SMB", "active", "2024-01-01", "US", "f1", 4),
    ], CUST_COLS)
    out = {r.customer_id: (r.email, r.plan, r.status, r.country, r.customer_age_days)
           for r in clean_customers(c, CTX).collect()}
    assert out == {"CUST-1": ("A@X.EXAMPLE", "growth", "churned", "BR", 366),
                   "CUST-2": ("b@x.example", "starter", "active", "", None),
                   "CUST-3": ("c@x.example", "starter", "active", "UNKNOWN", 366)}


def test_churn_rate_can_pass_100_and_empty_groups(spark):
    c = clean_customers(spark.createDataFrame([
        ("CUST-1", "A", "a", "starter", "Lone", "churned", "2024-01-01", "BR", "f1", 1),
        ("CUST-2", "B", "b", "starter", "SMB", "trial", "2024-01-01", "BR", "f1", 2),
    ], CUST_COLS), CTX)
    s = clean_subscriptions(subs(spark, [
        ("SUB-1", "CUST-1", "starter", "active", "10", "2024-01-01", None, "monthly", "f1", 1),
        ("SUB-2", "CUST-1", "starter", "active", "20", "2024-01-01", None, "monthly", "f1", 2),
        ("SUB-3", "CUST-2", "growth", "trial", "30", "2024-01-01", "2024-02-01", "monthly", "f1", 3),
        ("SUB-4", "CUST-9", "growth", "cancelled", "40.125", "2024-01-01", "2024-02-01", "monthly", "f1", 4),
    ]), CTX)
    wide = customer_subscription_wide(s, c, CTX)
    churn = {(r.dimension, r.dimension_value): r for r in churn_by_dimension(wide).collect()}
    assert churn[("segment", "lone")].churn_rate_pct == 200.0
    assert churn[("segment", "smb")].avg_mrr_lost is None
    assert churn[("segment", None)].cancelled_subscriptions == 1
    assert churn[("segment", None)].avg_mrr_lost == 40.12
    mrr = {(r.dimension, r.dimension_value): r for r in mrr_by_dimension(wide).collect()}
    assert mrr[("segment", "smb")].active_mrr == 0.0
    assert mrr[("country", None)].subscription_count == 1
    assert sum(r.subscription_count for k, r in mrr.items() if k[0] == "plan") == 4


def test_feedback_kpis_without_scores_are_null(spark):
    c = clean_customers(spark.createDataFrame([
        ("CUST-1", "A", "a", "starter", "SMB", "active", "2024-01-01", "BR", "f1", 1)], CUST_COLS), CTX)
    f = clean_feedbacks(spark.createDataFrame([
        ("FB-1", "CUST-1", "bug", "email", "negative", "x", "2024-01-01", None, "1", "f1", 1),
        ("FB-2", "CUST_1", "praise", "email", "positive", "x", "2024-01-01", "9", "0", "f1", 2),
    ], FB_COLS), CTX)
    k = {(r.dimension, r.dimension_value): r for r in feedback_kpis_by_dimension(f, c).collect()}
    assert k[("type", "bug")].avg_nps_score is None and k[("type", "bug")].nps_calc is None
    assert k[("plan", None)].feedback_count == 1 and k[("plan", None)].promoters_pct == 100.0
    assert k[("channel", "email")].resolution_rate_pct == 50.0
