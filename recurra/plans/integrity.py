"""Integrity audits: rows that do not line up across tables, and dated anomalies the
cleaning deliberately keeps. Each is an anti, semi or inner join on exact customer_id, or
a filter. Joins from feedback never gather the customers in the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.operators.joins import shuffled_join
from recurra.functions import ntz_lit, repair_customer_id, whole_days_between
from recurra.plans import duck
from recurra.plans.gold import silver_frames
from recurra.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, CLEAN_SUBSCRIPTIONS_CTE


def orphan_subscriptions(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean subscriptions whose customer_id matches no clean customer."""
    return subscriptions.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "subscription_id", "customer_id", "mrr", "is_active")


def orphan_feedbacks(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean feedback whose customer_id matches no clean customer (the flagship loses them)."""
    return shuffled_join(feedbacks, customers.select("customer_id"), "customer_id", "left_anti").select(
        "feedback_id", "customer_id", "type")


def customers_without_subscription(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Clean customers holding no clean subscription."""
    return customers.join(subscriptions.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "status", "plan")


def plan_mismatches(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscriptions whose plan differs (null-safe) from their customer's own plan."""
    c = customers.select("customer_id", F.col("plan").alias("customer_plan"))
    s = subscriptions.select("subscription_id", "customer_id", F.col("plan").alias("subscription_plan"))
    return s.join(c, "customer_id", "inner").where(~F.col("subscription_plan").eqNullSafe(F.col("customer_plan"))).select(
        "subscription_id", "customer_id", "subscription_plan", "customer_plan")


def end_before_start(subscriptions: DataFrame) -> DataFrame:
    """Clean subscriptions ending before they start, with the gap in whole days."""
    return subscriptions.where(F.col("end_date") < F.col("start_date")).select(
        "subscription_id", "customer_id", "start_date", "end_date",
        whole_days_between("end_date", F.col("start_date")).alias("gap_days"))


def future_feedback_dates(feedbacks: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean feedback dated after the as_of midnight, with whole days ahead (warn only)."""
    as_of = ntz_lit(ctx.as_of)
    return feedbacks.where(F.col("created_at") > as_of).select(
        "feedback_id", "customer_id", "created_at", whole_days_between(as_of, F.col("created_at")).alias("days_ahead"))


def repair_feedback_customer_ids(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Each clean feedback with its customer id repaired (CUST_ -> CUST-, trimmed,
    upper-cased) and whether the repaired id finds a clean customer."""
    known = customers.select("customer_id", F.lit(True).alias("__hit"))
    repaired = feedbacks.select("feedback_id", F.col("customer_id").alias("raw_customer_id"),
                                repair_customer_id("customer_id").alias("customer_id"))
    return shuffled_join(repaired, known, "customer_id", "left").select(
        "feedback_id", "raw_customer_id", "customer_id", F.coalesce("__hit", F.lit(False)).alias("matched"))


# ---------------------------------------------------------------- jobs over the landing folder

def orphan_subscriptions_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, s, _ = silver_frames(spark, source_dir, ctx)
    return orphan_subscriptions(s, c)


def orphan_feedbacks_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, _, f = silver_frames(spark, source_dir, ctx)
    return orphan_feedbacks(f, c)


def customers_without_subscription_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, s, _ = silver_frames(spark, source_dir, ctx)
    return customers_without_subscription(c, s)


def plan_mismatches_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, s, _ = silver_frames(spark, source_dir, ctx)
    return plan_mismatches(s, c)


def end_before_start_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    _, s, _ = silver_frames(spark, source_dir, ctx)
    return end_before_start(s)


def future_feedback_dates_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    _, _, f = silver_frames(spark, source_dir, ctx)
    return future_feedback_dates(f, ctx)


def repair_feedback_customer_ids_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, _, f = silver_frames(spark, source_dir, ctx)
    return repair_feedback_customer_ids(f, c)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORPHAN_SUBSCRIPTIONS_SQL = f"""SELECT subscription_id, customer_id, mrr, is_active FROM ({CLEAN_SUBSCRIPTIONS_CTE}) s
WHERE customer_id NOT IN (SELECT customer_id FROM ({CLEAN_CUSTOMERS_CTE}))"""

ORPHAN_FEEDBACKS_SQL = f"""SELECT feedback_id, customer_id, type FROM ({CLEAN_FEEDBACKS_CTE}) f
WHERE customer_id NOT IN (SELECT customer_id FROM ({CLEAN_CUSTOMERS_CTE}))"""

CUSTOMERS_WITHOUT_SUBSCRIPTION_SQL = f"""SELECT customer_id, status, plan FROM ({CLEAN_CUSTOMERS_CTE}) c
WHERE customer_id NOT IN (SELECT customer_id FROM ({CLEAN_SUBSCRIPTIONS_CTE}))"""

PLAN_MISMATCHES_SQL = f"""SELECT s.subscription_id, s.customer_id, s.plan AS subscription_plan, c.plan AS customer_plan
FROM ({CLEAN_SUBSCRIPTIONS_CTE}) s JOIN ({CLEAN_CUSTOMERS_CTE}) c ON s.customer_id = c.customer_id
WHERE s.plan IS DISTINCT FROM c.plan"""

END_BEFORE_START_CHECK_SQL = f"""SELECT subscription_id, customer_id, start_date, end_date,
  {duck.days('end_date', 'start_date')} AS gap_days FROM ({CLEAN_SUBSCRIPTIONS_CTE}) WHERE end_date < start_date"""

FUTURE_FEEDBACK_DATES_SQL = f"""SELECT feedback_id, customer_id, created_at, {duck.days(duck.AS_OF, 'created_at')} AS days_ahead
FROM ({CLEAN_FEEDBACKS_CTE}) WHERE created_at > {duck.AS_OF}"""

REPAIR_FEEDBACK_CUSTOMER_IDS_SQL = f"""SELECT f.feedback_id, f.raw_customer_id, f.customer_id, c.customer_id IS NOT NULL AS matched
FROM (SELECT feedback_id, customer_id AS raw_customer_id, {duck.canon('customer_id', 'CUST')} AS customer_id
      FROM ({CLEAN_FEEDBACKS_CTE})) f
LEFT JOIN (SELECT customer_id FROM ({CLEAN_CUSTOMERS_CTE})) c ON f.customer_id = c.customer_id"""
