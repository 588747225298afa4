"""The daily refresh and the incremental merges, on landing tables the test writes."""

import os

import pytest

from recurra.context import RunContext
from recurra.plans import refresh
from recurra.plans.quality import QualityGateError, enforce_gate, quality_gate_job
from tests.conftest import data_dir
from recurra.sources import read_table
from tests.helpers import rows

CTX = RunContext()
CUST = ("customer_id string, name string, email string, plan string, segment string, status string, "
        "created_at string, country string, src_file string, line_no long")
SUB = ("subscription_id string, customer_id string, plan string, status string, mrr string, start_date string, "
       "end_date string, billing_cycle string, src_file string, line_no long")
FB = ("feedback_id string, customer_id string, type string, channel string, sentiment string, message string, "
      "created_at string, nps_score string, resolved string, src_file string, line_no long, landed_at timestamp")
FILES = "file_name string, entity string, header string, landed_at timestamp"


def _write_landing(spark, folder, bad=False):
    """Made-up landing tables for the tests: two customers, two subscriptions, two
    feedback entries and their file listing."""
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 5)
    c = [("CUST-1", "Acme", "a@x.example", "starter", "SMB", "active", "2023-01-01", "BR", "customers_20240101_0000_n00.csv", 1),
         ("CUST-2", "Beta", "b@x.example", "growth", "Mid-Market", "churned", "2023-02-01", None, "customers_20240101_0000_n00.csv", 2)]
    s = [("sub_1", "CUST-1", "starter", "active", "99", "2023-01-01", None, "monthly", "subscriptions_20240101_0000_n00.csv", 1),
         ("SUB-2", "CUST-2", "growth", "cancelled", "-1" if bad else "349", "2023-02-01", "2024-01-01", "annual",
          "subscriptions_20240101_0000_n00.csv", 2)]
    f = [("FB-1", "CUST-1", "praise", "nps", "positive", "bom", "2023-12-30", "9", "True", "feedbacks_20240101_0000_n00.csv", 1, t),
         ("FB-2", "CUST-2", "complaint", "email", "negative", "ruim", "2023-12-30", None, "no", "feedbacks_20240101_0000_n00.csv", 2, t)]
    files = [("customers_20240101_0000_n00.csv", "customers", "customer_id,name,email,plan,segment,status,created_at,country", t),
             ("subscriptions_20240101_0000_n00.csv", "subscriptions",
              "subscription_id,customer_id,plan,status,mrr,start_date,end_date,billing_cycle", t),
             ("feedbacks_20240101_0000_n00.csv", "feedbacks",
              "feedback_id,customer_id,type,channel,sentiment,message,created_at,nps_score,resolved", t)]
    for name, data, schema in [("crm_customers", c, CUST), ("billing_subscriptions", s, SUB),
                               ("feedback_entries", f, FB), ("extract_files", files, FILES)]:
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_refresh_writes_ten_tables_and_is_repeatable(spark, scratch):
    src = f"{scratch}/landing"
    _write_landing(spark, src)
    first = refresh.daily_full_refresh(spark, src, f"{scratch}/wh", CTX)
    assert first.gate.count() == 0
    counts = {r.table_name: r.row_count for r in first.tables.collect()}
    assert len(counts) == 10 and counts["silver_subscriptions"] == 2 and counts["gold_churn_analysis"] == 4
    snapshot = read_table(spark, f"{scratch}/wh", "gold_feedback_metrics").toPandas()
    second = refresh.daily_full_refresh(spark, src, f"{scratch}/wh", CTX)
    assert rows(second.tables.toPandas()) == rows(first.tables.toPandas())
    assert rows(read_table(spark, f"{scratch}/wh", "gold_feedback_metrics").toPandas()) == rows(snapshot)
    log = read_table(spark, f"{scratch}/wh", "refresh_log")
    assert log.count() == 10


def test_failed_checks_stop_strict_runs_only(spark, scratch):
    src = f"{scratch}/landing"
    _write_landing(spark, src, bad=True)
    result = refresh.daily_full_refresh(spark, src, f"{scratch}/wh", CTX)
    assert result.tables.count() == 10
    assert [(r.check, r.target, r.observed) for r in result.gate.collect()] == [("non_negative_mrr", "subscriptions.mrr", 1)]
    assert read_table(spark, f"{scratch}/wh", "silver_subscriptions").count() == 1
    with pytest.raises(QualityGateError, match="non_negative_mrr"):
        refresh.daily_full_refresh(spark, src, f"{scratch}/strict", CTX, strict=True)
    assert read_table(spark, f"{scratch}/strict", "bronze_subscriptions").count() == 2
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/strict", "silver_subscriptions")
    with pytest.raises(QualityGateError, match="non_negative_mrr"):
        enforce_gate(quality_gate_job(spark, src))


def test_bronze_load_stores_its_checks(spark, scratch):
    from recurra.plans.bronze import load_bronze_subscriptions_job
    src, wh = f"{scratch}/landing", f"{scratch}/wh"
    _write_landing(spark, src, bad=True)
    assert load_bronze_subscriptions_job(spark, src, warehouse=wh).count() == 2
    report = {(r.check, r.target): (r.observed, r.passed) for r in read_table(spark, wh, "quality_report_subscriptions").collect()}
    assert report[("source_file", "subscriptions_20240101_0000_n00.csv")] == (2, True)
    assert report[("non_negative_mrr", "subscriptions.mrr")] == (1, False)
    assert tuple(read_table(spark, wh, "mrr_profile").first())[:3] == (-1.0, 99.0, 49.0)
    with pytest.raises(QualityGateError, match="non_negative_mrr"):
        load_bronze_subscriptions_job(spark, src, warehouse=wh, strict=True)


def test_backfill_sees_only_files_landed_by_then(spark, scratch):
    import datetime as dt
    from recurra.plans.backfill import backfill_gold_kpis
    src = f"{scratch}/landing"
    _write_landing(spark, src)
    got = backfill_gold_kpis(spark, src, f"{scratch}/wh", dt.date(2023, 12, 1), dt.date(2024, 1, 1))
    assert {r.month for r in got.select("month").distinct().collect()} == {dt.date(2024, 1, 1)}
    plans = {r.dimension_value: r.value for r in got.where("dimension = 'plan' AND measure = 'total_mrr'").collect()}
    assert plans == {"starter": 99.0, "growth": 349.0}


def test_health_score_components(spark):
    from recurra.plans.profiles import customer_health_score
    from recurra.plans.silver import clean_customers, clean_feedbacks, clean_subscriptions
    from recurra.sources import to_bronze
    c = clean_customers(to_bronze(spark.createDataFrame([
        ("CUST-1", "A", "a", "starter", "SMB", "active", "2023-01-01", "BR", "f", 1),
        ("CUST-2", "B", "b", "starter", "SMB", "churned", "2023-01-01", "BR", "f", 2)], CUST), "customers"), CTX)
    s = clean_subscriptions(to_bronze(spark.createDataFrame([
        ("SUB-1", "CUST-1", "starter", "active", "99", "2023-01-01", None, "monthly", "f", 1)], SUB), "subscriptions"), CTX)
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    f = clean_feedbacks(to_bronze(spark.createDataFrame([
        ("FB-1", "CUST-2", "complaint", "email", "negative", "m", "2023-12-30", "2", "no", "f", 1, t),
        ("FB-2", "CUST-2", "bug", "email", "negative", "m", "2023-12-30", None, "yes", "f", 2, t)], FB), "feedbacks"), CTX)
    got = {r.customer_id: (r.health_score, r.health_band) for r in customer_health_score(c, s, f).collect()}
    # CUST-1: active revenue, no feedback -> 30 + 25*0.5 + 20*0.5 + 15 + 10 = 77.5
    # CUST-2: no revenue, score 2 -> 25*0.2 = 5, sentiment 0, issues 0, resolution 10*0.5 = 5 -> 10
    assert got == {"CUST-1": (77.5, "healthy"), "CUST-2": (10.0, "at_risk")}


def test_command_line_refresh(spark, scratch):
    from recurra.__main__ import main
    src = f"{scratch}/landing"
    _write_landing(spark, src)
    assert main(["refresh", src, f"{scratch}/wh", "--as-of", "2025-01-01", "--run-id", "cli-test"]) == 0
    assert read_table(spark, f"{scratch}/wh", "silver_customers").count() == 2
    _write_landing(spark, f"{scratch}/bad", bad=True)
    assert main(["refresh", f"{scratch}/bad", f"{scratch}/wh2", "--strict"]) == 1


def test_sql_reports_over_stored_tables(spark, scratch):
    from recurra.plans import reports
    src = os.path.join(data_dir(), "sf0.001")
    wh = f"{scratch}/wh"
    from recurra.plans.silver import clean_customers_job, clean_feedbacks_job
    from recurra.sources import write_table
    write_table(clean_customers_job(spark, src, CTX), wh, "silver_customers")
    write_table(clean_feedbacks_job(spark, src, CTX), wh, "silver_feedbacks")
    tables = ("silver_customers", "silver_feedbacks")
    got = reports.warehouse_sql(spark, wh, "SELECT count(*) AS n FROM silver_feedbacks", tables)
    assert got.first().n == clean_feedbacks_job(spark, src, CTX).count()
