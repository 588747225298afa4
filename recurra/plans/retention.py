"""How much of each customer cohort's first recurring revenue remains, month after month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import pct, r2
from recurra.functions.numeric import EXACT, exact_part, huge_part
from recurra.plans import duck
from recurra.plans.silver import CLEAN_SUBSCRIPTIONS_CTE, bronze_rows, clean_subscriptions
from recurra.plans.trends import LAST_MONTH


def first_month_end_after(c: str) -> Column:
    """The month at whose end the moment c first lies in the past; a month ends at the next one's midnight."""
    return F.trunc((F.col(c) - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), "month")


def revenue_retention_by_cohort(subscriptions: DataFrame, last: dt.date = LAST_MONTH) -> DataFrame:
    """One row for each cohort and month up to `last`: its customers with a subscription in force at the
    month's end, their revenue, and that revenue in percent of the cohort's first month (null if that was 0).
    A customer belongs to the month at whose end it first has a subscription in force.

    Subscriptions with the same customer, first and last month are added up before customers are looked at
    as a whole, and periods become months only once they are added up by cohort."""
    after_last = F.add_months(F.lit(last), 1)
    periods = (subscriptions.where(F.col("start_date").isNotNull())
               .select("customer_id", first_month_end_after("start_date").alias("since"), exact_part("mrr").alias("exact"), huge_part("mrr").alias("huge"),
                       F.least(F.coalesce(first_month_end_after("end_date"), after_last), after_last).alias("until"))
               .where("since < until").groupBy("customer_id", "since", "until").agg(F.sum("exact").alias("exact"), F.sum("huge").alias("huge")))
    customer = Window.partitionBy("customer_id")
    earlier = customer.orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    # A customer counts once where its periods overlap: each adds the months after the earlier ones' end.
    placed = periods.select("*", F.min("since").over(customer).alias("cohort_month"),
                            F.greatest("since", F.max("until").over(earlier)).alias("alone_since"))

    def part(since, until, customers, exact, huge):
        return F.struct(since.alias("since"), until.alias("until"), F.lit(customers).alias("customers"), exact.cast(EXACT).alias("exact"), huge.cast("double").alias("huge"))

    nothing, none = F.lit(0), F.lit(None)
    parts = placed.select("cohort_month", F.inline(F.array(
        part(F.col("since"), F.col("until"), 0, F.col("exact"), F.col("huge")),
        part(F.col("alone_since"), F.col("until"), 1, nothing, none),
        part(F.col("cohort_month"), after_last, 0, nothing, none))))        # keeps months with nothing left
    sums = [F.sum(c).alias(c) for c in ("customers", "exact", "huge")]
    months = (parts.where("since < until").groupBy("cohort_month", "since", "until").agg(*sums)
              .withColumn("month", F.explode(F.sequence("since", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))))
              .groupBy("cohort_month", "month").agg(*sums))
    mrr = F.coalesce("exact", nothing).cast("double") + F.coalesce("huge", F.lit(0.0))
    at_first = F.first("total").over(Window.partitionBy("cohort_month").orderBy("month"))
    return months.withColumn("total", mrr).select(
        "cohort_month", "month", F.col("customers").cast("long").alias("customers"), r2("total").alias("mrr"), r2(pct("total", at_first)).alias("retention_pct"))


def revenue_retention_by_cohort_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), last: dt.date = LAST_MONTH) -> DataFrame:
    """Revenue retention of every cohort in a landing folder."""
    return revenue_retention_by_cohort(clean_subscriptions(bronze_rows(spark, source_dir, "subscriptions"), ctx), last)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVENUE_RETENTION_BY_COHORT_SQL = f"""
WITH s AS (SELECT customer_id, mrr, start_date, end_date FROM ({CLEAN_SUBSCRIPTIONS_CTE}) WHERE start_date IS NOT NULL),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) - INTERVAL 1 MONTH FROM s), TIMESTAMP '{LAST_MONTH}', INTERVAL 1 MONTH)) AS month),
f AS (SELECT * FROM s JOIN m ON start_date <= month + INTERVAL 1 MONTH AND (end_date IS NULL OR end_date > month + INTERVAL 1 MONTH)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM f GROUP BY 1),
t AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS customers, {duck.exact_sum('mrr')} AS mrr FROM f JOIN c USING (customer_id) GROUP BY ALL),
g AS (SELECT cohort_month, m.month, coalesce(customers, 0) AS customers, coalesce(mrr, 0) AS mrr
      FROM (SELECT DISTINCT cohort_month FROM c) k JOIN m ON m.month >= k.cohort_month LEFT JOIN t USING (cohort_month, month))
SELECT g.cohort_month::DATE AS cohort_month, g.month::DATE AS month, g.customers::BIGINT AS customers, {duck.r2('g.mrr')} AS mrr,
       {duck.r2(duck.pct('g.mrr', 'b.mrr'))} AS retention_pct
FROM g JOIN g b ON b.cohort_month = g.cohort_month AND b.month = g.cohort_month"""
