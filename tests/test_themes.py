"""Themes of made-up feedback and the churn rates of those who wrote them."""

import datetime as dt
import os

import pytest

from recurra.plans import themes
from tests.conftest import data_dir
from tests.helpers import assert_same, duck_over


def test_churn_rates_leave_out_what_came_after_leaving(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    feedbacks = [("A", "Muito CARO", day(5)), ("A", "muito caro, muito caro", day(6)), ("B", "muito caro demais", day(9)), ("B", "adeus amigos", day(20)),
                 ("C", "muito caro", None), ("D", "muito-caro, e3 café bom", day(1)), ("E", "muito caro", day(2)), ("A", None, day(3))]
    customers = [("A", "active"), ("B", "churned"), ("C", "churned"), ("D", None)]
    subscriptions = [("B", "cancelled", day(3)), ("B", "cancelled", day(10)), ("B", "active", day(30)), ("C", "cancelled", day(1))]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = themes.theme_churn_rates(frame(feedbacks, "customer_id string, message string, created_at timestamp_ntz"), frame(customers, "customer_id string, status string"),
                                   frame(subscriptions, "customer_id string, status string, end_date timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {("muito caro", 3, 2, 66.67), ("caro demais", 1, 1, 100.0), ("café bom", 1, 0, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_rates_match_sql(spark, folder):
    path = os.path.join(data_dir(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert assert_same(themes.theme_churn_rates_job(spark, path), duck_over(path), themes.THEME_CHURN_RATES_SQL) > 100


def test_themes_are_counted_without_gathering_the_customers(spark):
    feedbacks = spark.createDataFrame([("A", "Preço ou valor: preço, valor"), ("B", "preço valor"), ("B", "PREÇO VALOR"), ("C", "preço valor"), ("A", "preço"), ("A", None), ("A", "")],
                                      "customer_id string, message string")
    customers = spark.createDataFrame([("A", "SMB", "starter"), ("B", "SMB", "starter")], "customer_id string, segment string, plan string")
    got = themes.feedback_themes(feedbacks, customers)
    assert not [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line and "customer_id" in line]
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [("SMB", "starter", 1, "preço valor", 2, 1.0), ("SMB", "starter", 2, "valor preço", 1, 1.0)]


def test_more_feedback_is_dealt_into_more_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(themes, "ENTRIES_PER_PART", 1_000)
    entries = spark.read.parquet(f"{sf001}/feedback_entries.parquet").count()
    plan = themes.theme_churn_rates_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert f", {entries // 1_000 + 1}), REPARTITION_BY_NUM" in plan
