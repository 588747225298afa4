"""Histories and movements on hand-worked rows (made up for the tests)."""

import datetime as dt

from recurra.plans.movements import cancellations_after_feedback, customer_history, mrr_movements_monthly, open_feedback_revenue
from recurra.plans.silver import quarantine_customers
from recurra.plans.themes import feedback_themes
from recurra.sources import to_bronze
from tests.test_refresh import CUST


def day(text):
    return dt.datetime.fromisoformat(text)


def customer(plan, status, file, line, key="C1"):
    return (key, "n", "e", plan, "SMB", status, "2023-01-01", "BR", file, line)


def test_customer_history(spark):
    bronze = to_bronze(spark.createDataFrame([
        customer("growth", "active", "a", 1), customer(" Growth", "ACTIVE", "b", 1),        # the same state, spelt differently
        customer("growth", "churned", "b", 2), customer("growth", "churned", "b", 2),       # redelivered
        customer("growth", "active", "x", 1), customer("growth", "active", "x", 1, None)], CUST), "customers")
    files = spark.createDataFrame([("a", day("2024-01-01")), ("b", day("2024-02-01")), ("b", day("2024-02-01"))], "file_name string, landed_at timestamp_ntz")
    got = customer_history(bronze, files).orderBy("version").select("version", "status", "valid_from", "valid_to", "is_current").collect()
    assert [tuple(r) for r in got] == [
        (1, "active", day("2024-01-01"), day("2024-02-01"), False), (2, "churned", day("2024-02-01"), None, False), (3, "active", None, None, True)]
    dropped = {(r.src_file, r.line_no, r.reason) for r in quarantine_customers(bronze).where("customer_id IS NOT NULL").collect()}
    assert dropped == {("a", 1, "superseded"), ("b", 1, "superseded"), ("b", 2, "superseded")}


SUBS = "customer_id string, status string, mrr double, start_date timestamp_ntz, end_date timestamp_ntz, is_active boolean"


def test_mrr_movements(spark):
    subs = spark.createDataFrame([
        ("stays", "active", 10.0, day("2023-05-01"), None, True),
        ("leaves", "cancelled", 20.0, day("2023-05-01"), day("2024-01-15"), False),
        ("comes", "active", 5.5, day("2024-01-31"), None, True),
        ("grows", "active", 7.0, day("2023-05-01"), None, True), ("grows", "active", 3.0, day("2024-02-01"), None, True),
        ("shrinks", "active", 8.0, day("2023-05-01"), None, True), ("shrinks", "cancelled", 2.0, day("2023-05-01"), day("2024-02-01"), False),
        ("unknown", "active", 99.0, None, None, True)], SUBS)
    got = mrr_movements_monthly(subs, dt.date(2024, 1, 1), dt.date(2024, 2, 1)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [(47.0, 5.5, 3.0, 2.0, 20.0, 33.5), (33.5, 0.0, 0.0, 0.0, 0.0, 33.5)]
    empty = mrr_movements_monthly(subs.limit(0), dt.date(2024, 1, 1), dt.date(2024, 1, 1)).collect()
    assert [tuple(r)[1:] for r in empty] == [(0.0,) * 6]


def test_cancellations_and_open_revenue(spark):
    subs = spark.createDataFrame([
        ("a", "cancelled", 10.0, day("2024-01-01"), day("2024-06-01"), False), ("a", "active", 30.0, day("2024-01-01"), None, True),
        ("b", "active", 5.0, day("2024-05-01"), None, True)], SUBS)
    f = spark.createDataFrame([
        ("1", "a", "bug", day("2024-05-01"), False, "preço muito alto demais"), ("2", "a", "bug", day("2024-05-01"), False, "PREÇO muito ALTO"),
        ("3", "a", "bug", day("2024-01-02"), True, None),           # cancelled, but too late to count
        ("4", "b", "bug", day("2024-04-30"), False, "x"),           # before any subscription
        ("5", "b", None, day("2024-05-01"), False, "muito alto"), ("6", "a", "bug", None, True, ""), ("7", "?", "bug", day("2024-05-01"), False, "muito alto")],
        "feedback_id string, customer_id string, type string, created_at timestamp_ntz, resolved boolean, message string")
    got = {r.type: tuple(r)[1:] for r in cancellations_after_feedback(f, subs).collect()}
    assert got == {"bug": (3, 2, 66.67), None: (1, 0, 0.0)}
    c = spark.createDataFrame([("a", "smb", "growth"), ("b", "smb", "growth")], "customer_id string, segment string, plan string")
    revenue = {r.type: tuple(r)[2:] for r in open_feedback_revenue(f, c, subs).collect()}
    assert revenue == {"bug": (3, 2, 35.0), None: (1, 1, 5.0)}
    themes = [(r["rank"], r.theme, r.customers) for r in feedback_themes(f, c).orderBy("rank").collect()]
    assert themes == [(1, "muito alto", 2), (2, "alto demais", 1), (3, "preço muito", 1)]
