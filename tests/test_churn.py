"""The churn test and survival curves, on small tables worked by hand. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recurra.plans import churn
from tests.conftest import data_dir
from tests.helpers import assert_same, duck_over


def test_churn_table_of_a_type(spark):
    # Of ten customers, four of five who complained churned, and one of the five others.
    status = ["churned"] * 4 + ["active"] + ["churned"] + ["active"] * 4
    customers = [(f"C{i}", s, "SMB" if i < 9 else None, "starter") for i, s in enumerate(status)] + [("T", "trial", "SMB", "starter"), ("quiet", "churned", "SMB", "growth")]
    written = [(f"C{i}", "complaint") for i in range(5)] * 3 + [(f"C{i}", "praise") for i in range(10)] + [("T", "complaint"), ("quiet", None), ("gone", "bug")]
    got = {(r.dimension, r.dimension_value, r.type): tuple(r)[3:] for r in churn.feedback_churn_test(
        spark.createDataFrame(written, "customer_id string, type string"),
        spark.createDataFrame(customers, "customer_id string, status string, segment string, plan string")).collect()}
    assert len(got) == 7        # praise and complaint for all, the plan and SMB; praise alone without a segment
    counts, (chi, p, phi) = got["all", None, "complaint"][:4], got["all", None, "complaint"][4:]
    assert counts == (4, 1, 1, 4)
    assert chi == pytest.approx(10 * (16 - 1) ** 2 / 5**4) and phi == pytest.approx(0.6) and p == 0.057780
    assert got["plan", "starter", "complaint"] == got["all", None, "complaint"]
    assert got["all", None, "praise"] == (5, 5, 0, 0, None, None, None)     # everyone wrote praise
    assert got["segment", "SMB", "complaint"][:4] == (4, 1, 1, 3)
    assert got["segment", None, "praise"] == (0, 1, 0, 0, None, None, None)


def test_survival_counts_those_still_running(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [("cancelled", day(0), day(10)), ("cancelled", day(0), day(10)), ("active", day(0), day(20)), ("cancelled", day(5), day(35)), ("active", day(60), None),
            ("cancelled", day(0), None), ("active", day(9), day(2)), ("active", day(200), None), ("active", None, None), ("cancelled", day(70), day(300))]
    wide = spark.createDataFrame([(*r, "starter", None, "monthly") for r in rows],
                                 "subscription_status string, start_date timestamp_ntz, end_date timestamp_ntz, plan string, segment string, billing_cycle string")
    got = churn.subscription_survival(wide, dt.date(2024, 4, 10)).where("dimension = 'segment'").orderBy("age_days").collect()
    # Seen for 10, 10, 20, 30, 40 and 30 days on day 100; the last is cancelled only later.
    assert [(r.dimension_value, r.age_days, r.at_risk, r.lost) for r in got] == [(None, 10, 6, 2), (None, 30, 3, 1)]
    assert [r.survival_pct for r in got] == pytest.approx([100 * 4 / 6, 100 * 4 / 6 * 2 / 3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, folder):
    path = os.path.join(data_dir(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert assert_same(churn.subscription_survival_job(spark, path), duck_over(path), churn.SUBSCRIPTION_SURVIVAL_SQL) > 0


def test_groups_hold_the_same_customers(spark, sf001):
    total = F.col("churned_with") + F.col("active_with") + F.col("churned_without") + F.col("active_without")
    groups = churn.feedback_churn_test_job(spark, sf001).groupBy("dimension", "dimension_value").agg(F.count_distinct(total).alias("sums")).collect()
    assert len(groups) > 6 and all(r.sums == 1 for r in groups)
