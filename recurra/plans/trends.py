"""Monthly series: revenue in force, churn by signup cohort, feedback score trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import pct, r2
from recurra.functions.numeric import exact_sum
from recurra.plans import duck
from recurra.plans.gold import silver_frames
from recurra.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, CLEAN_SUBSCRIPTIONS_CTE

FIRST_MONTH = dt.date(2024, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)


def _month(c) -> "F.Column":
    return F.trunc(F.col(c).cast("date"), "month")


def months_between_inclusive(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month start from first to last; its size is set by the parameters."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def mrr_trend_monthly(subscriptions: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Per month m in [first, last]: subscriptions in force at the midnight starting the
    next month (start <= d and (end null or end > d)), and their exact revenue sum.

    Each subscription generates only the months in range it can be in force (at most the
    number of months asked for) and the exact test filters them: no join between months
    and subscriptions is needed, and the per-month sums are partially aggregated."""
    first_l, last_l = F.lit(first), F.lit(last)
    lo = F.greatest(first_l, F.add_months(_month("start_date"), -1))
    hi = F.least(last_l, F.coalesce(_month("end_date"), last_l))
    cand = subscriptions.where(F.col("start_date").isNotNull()).select(
        "mrr", "start_date", "end_date",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
                  .otherwise(F.array().cast("array<date>"))).alias("month"))
    d = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    in_force = cand.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d)))
    agg = in_force.groupBy("month").agg(F.count("*").alias("n"), exact_sum("mrr").alias("s"))
    months = months_between_inclusive(subscriptions.sparkSession, first, last)
    return months.join(agg, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("long").alias("active_subscriptions"),
        F.coalesce(r2("s"), F.lit(0.0)).alias("mrr"))


def churn_by_signup_cohort(customers: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate per signup month (null dates together)."""
    return customers.groupBy(_month("created_at").alias("cohort_month")).agg(
        F.count("*").cast("long").alias("customers"),
        F.count_if(F.col("status") == "churned").cast("long").alias("churned"),
    ).withColumn("churn_rate_pct", r2(pct("churned", "customers")))


def nps_trend_monthly(feedbacks: DataFrame) -> DataFrame:
    """Feedback volume, mean score and NPS per month written (null dates together)."""
    s = F.col("nps_score")
    agg = feedbacks.groupBy(_month("created_at").alias("month")).agg(
        F.count("*").cast("long").alias("feedback_count"), F.count(s).cast("long").alias("scored_count"),
        exact_sum(s).alias("__sum"),
        (F.count_if(s >= 9) - F.count_if(s <= 6)).alias("__net"))
    return agg.select(
        "month", "feedback_count", "scored_count",
        r2(F.try_divide(F.col("__sum"), F.col("scored_count").cast("double"))).alias("avg_nps_score"),
        r2(pct("__net", "scored_count")).alias("nps_calc"))


# ---------------------------------------------------------------- jobs over the landing folder

def mrr_trend_monthly_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                          first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    return mrr_trend_monthly(silver_frames(spark, source_dir, ctx)[1], first, last)


def churn_by_signup_cohort_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return churn_by_signup_cohort(silver_frames(spark, source_dir, ctx)[0])


def nps_trend_monthly_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return nps_trend_monthly(silver_frames(spark, source_dir, ctx)[2])


# ---------------------------------------------------------------- reference SQL (DuckDB)

MRR_TREND_MONTHLY_SQL = f"""
SELECT m.month::DATE AS month, count(s.mrr)::BIGINT AS active_subscriptions,
       coalesce({duck.r2(duck.exact_sum('s.mrr'))}, 0.0) AS mrr
FROM (SELECT unnest(generate_series(DATE '{FIRST_MONTH}', DATE '{LAST_MONTH}', INTERVAL 1 MONTH)) AS month) m
LEFT JOIN ({CLEAN_SUBSCRIPTIONS_CTE}) s
  ON s.start_date IS NOT NULL AND s.start_date <= m.month + INTERVAL 1 MONTH
 AND (s.end_date IS NULL OR s.end_date > m.month + INTERVAL 1 MONTH)
GROUP BY m.month"""

CHURN_BY_SIGNUP_COHORT_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS cohort_month, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE status = 'churned')::BIGINT AS churned,
       {duck.r2(duck.pct("count(*) FILTER (WHERE status = 'churned')", 'count(*)'))} AS churn_rate_pct
FROM ({CLEAN_CUSTOMERS_CTE}) GROUP BY 1"""

NPS_TREND_MONTHLY_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS month, count(*)::BIGINT AS feedback_count,
       count(nps_score)::BIGINT AS scored_count,
       {duck.r2(duck.exact_sum('nps_score') + ' / NULLIF(count(nps_score), 0)')} AS avg_nps_score,
       {duck.r2(duck.pct('count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)', 'count(nps_score)'))} AS nps_calc
FROM ({CLEAN_FEEDBACKS_CTE}) GROUP BY 1"""
