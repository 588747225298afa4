"""Revenue retention on a few made-up subscriptions, worked by hand."""

import datetime as dt

from recurra.plans.retention import revenue_retention_by_cohort

SCHEMA = "customer_id string, mrr double, start_date timestamp_ntz, end_date timestamp_ntz"


def day(month, d, hour=0):
    return dt.datetime(2024, month, d, hour)


def test_upgrades_overlaps_and_returns(spark):
    rows = [
        ("a", 100.0, day(1, 10), day(3, 5)),        # in force at the ends of January and February
        ("a", 50.0, day(2, 1), day(3, 1)),          # from midnight on: at the end of January already, not of February
        ("a", 30.0, day(4, 2), None),               # comes back in April
        ("b", 100.0, day(1, 31, 12), None),
        ("c", 0.0, day(3, 1, 1), day(4, 1, 1)),     # free, and gone by the end of April
        ("d", 9.0, day(2, 3), day(2, 20)),          # never in force at the end of a month
        ("e", 9.0, None, None), ("f", 9.0, day(5, 2), None), ("g", 9.0, day(3, 9), day(2, 1)),
    ]
    got = revenue_retention_by_cohort(spark.createDataFrame(rows, SCHEMA), dt.date(2024, 4, 1)).orderBy("cohort_month", "month").collect()
    assert [(r.cohort_month.month, r.month.month, r.customers, r.mrr, r.retention_pct) for r in got] == [
        (1, 1, 2, 250.0, 100.0), (1, 2, 2, 200.0, 80.0), (1, 3, 1, 100.0, 40.0), (1, 4, 2, 130.0, 52.0),
        (3, 3, 1, 0.0, None), (3, 4, 0, 0.0, None)]


def test_amounts_beyond_decimals_leave_nothing_behind(spark):
    rows = [("a", 1e300, day(1, 10), day(2, 5)), ("a", 7.0, day(1, 10), None)]
    got = revenue_retention_by_cohort(spark.createDataFrame(rows, SCHEMA), dt.date(2024, 2, 1)).orderBy("month").collect()
    assert [r.mrr for r in got] == [1e300, 7.0]


def test_no_subscriptions(spark):
    assert revenue_retention_by_cohort(spark.createDataFrame([], SCHEMA)).count() == 0
