"""Per-customer profiles and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import strip_ws
from recurra.functions.numeric import exact_sum
from recurra.operators import rank_within
from recurra.plans import duck
from recurra.plans.gold import silver_frames
from recurra.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, CLEAN_SUBSCRIPTIONS_CTE

TOP_CUSTOMERS = 20
TOP_MESSAGES = 10


def customer_feedback_profile(customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """One row per clean customer: subscriptions and active revenue, feedback volume,
    complaints, mean score and latest feedback date. Both sides are aggregated per
    customer before the joins, so a heavy account is one row by the time it is joined."""
    subs = subscriptions.groupBy("customer_id").agg(
        F.count("*").alias("subscription_count"),
        exact_sum(F.when(F.col("is_active"), F.col("mrr"))).alias("active_mrr"))
    fb = feedbacks.groupBy("customer_id").agg(
        F.count("*").alias("feedback_count"), F.count_if(F.col("type") == "complaint").alias("complaint_count"),
        exact_sum("nps_score").alias("__score_sum"),
        F.count("nps_score").alias("__scored"), F.max("created_at").alias("last_feedback_at"))
    out = customers.select("customer_id", "status", "plan").join(subs, "customer_id", "left").join(fb, "customer_id", "left")
    return out.select(
        "customer_id", "status", "plan",
        F.coalesce("subscription_count", F.lit(0)).cast("long").alias("subscription_count"),
        F.coalesce("active_mrr", F.lit(0.0)).alias("active_mrr"),
        F.coalesce("feedback_count", F.lit(0)).cast("long").alias("feedback_count"),
        F.coalesce("complaint_count", F.lit(0)).cast("long").alias("complaint_count"),
        F.try_divide(F.col("__score_sum"), F.col("__scored").cast("double")).alias("avg_nps_score"),
        "last_feedback_at")


def top_feedback_customers(feedbacks: DataFrame, top: int = TOP_CUSTOMERS) -> DataFrame:
    """The customer ids (as cleaned) sending the most feedback; ties by id."""
    counts = feedbacks.groupBy("customer_id").agg(F.count("*").cast("long").alias("feedback_count"))
    order = [F.col("feedback_count").desc(), F.col("customer_id").asc()]
    # orderBy + limit plans a map-side top-k; only `top` rows reach the numbering window.
    return rank_within(counts.orderBy(*order).limit(top), [], order)


def top_messages_by_type(feedbacks: DataFrame, top: int = TOP_MESSAGES) -> DataFrame:
    """Per type, the most frequent trimmed messages; ties by message text."""
    msg = strip_ws("message")
    counts = (feedbacks.where(F.col("type").isNotNull()).select("type", msg.alias("message"))
              .where(F.col("message").isNotNull() & (F.col("message") != ""))
              .groupBy("type", "message").agg(F.count("*").cast("long").alias("feedback_count")))
    return rank_within(counts, ["type"], [F.col("feedback_count").desc(), F.col("message").asc()], top=top)


# Weights of the health score components; they sum to 100.
HEALTH_WEIGHTS = {"revenue": 30.0, "nps": 25.0, "sentiment": 20.0, "issues": 15.0, "resolution": 10.0}


def customer_health_score(customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """A 0-100 health score per clean customer, to anticipate churn. It deliberately
    ignores the customer's own status so it can be compared with it.

    Components, each in [0, 1] and weighted by HEALTH_WEIGHTS:
      revenue     1 when the customer has an active subscription, else 0;
      nps         mean score / 10 (0.5 without scores);
      sentiment   (1 + (positive - negative) / feedback) / 2 (0.5 without feedback);
      issues      1 - share of feedback that is a complaint or bug (1 without feedback);
      resolution  share of feedback resolved (1 without feedback).
    health_band: healthy >= 70, watch >= 40, else at_risk.
    """
    subs = subscriptions.groupBy("customer_id").agg(
        F.count_if("is_active").alias("active_subscriptions"),
        exact_sum(F.when(F.col("is_active"), F.col("mrr"))).alias("active_mrr"))
    fb = feedbacks.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.avg("nps_score").alias("avg_nps"),
        F.count_if(F.col("sentiment") == "positive").alias("pos"),
        F.count_if(F.col("sentiment") == "negative").alias("neg"),
        F.count_if(F.col("type").isin("complaint", "bug")).alias("issues"),
        F.count_if("resolved").alias("resolved"))
    df = customers.select("customer_id", "status", "plan").join(subs, "customer_id", "left").join(fb, "customer_id", "left")
    n = F.col("n").cast("double")
    comp = {
        "revenue": F.when(F.coalesce("active_subscriptions", F.lit(0)) > 0, 1.0).otherwise(0.0),
        "nps": F.coalesce(F.col("avg_nps") / 10.0, F.lit(0.5)),
        "sentiment": F.coalesce((1.0 + (F.col("pos") - F.col("neg")) / n) / 2.0, F.lit(0.5)),
        "issues": F.coalesce(1.0 - F.col("issues") / n, F.lit(1.0)),
        "resolution": F.coalesce(F.col("resolved") / n, F.lit(1.0)),
    }
    raw = sum((F.least(F.greatest(comp[k], F.lit(0.0)), F.lit(1.0)) * w for k, w in HEALTH_WEIGHTS.items()), F.lit(0.0))
    score = F.round(raw, 2)
    return df.select(
        "customer_id", "status", "plan", F.coalesce("active_mrr", F.lit(0.0)).alias("active_mrr"),
        F.coalesce("n", F.lit(0)).cast("long").alias("feedback_count"), score.alias("health_score"),
        F.when(score >= 70, "healthy").when(score >= 40, "watch").otherwise("at_risk").alias("health_band"))


# ---------------------------------------------------------------- jobs over the landing folder

def customer_feedback_profile_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return customer_feedback_profile(*silver_frames(spark, source_dir, ctx))


def top_feedback_customers_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return top_feedback_customers(silver_frames(spark, source_dir, ctx)[2])


def top_messages_by_type_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return top_messages_by_type(silver_frames(spark, source_dir, ctx)[2])


def customer_health_score_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return customer_health_score(*silver_frames(spark, source_dir, ctx))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_FEEDBACK_PROFILE_SQL = f"""
SELECT c.customer_id, c.status, c.plan, coalesce(s.subscription_count, 0)::BIGINT AS subscription_count,
       coalesce(s.active_mrr, 0.0) AS active_mrr, coalesce(f.feedback_count, 0)::BIGINT AS feedback_count,
       coalesce(f.complaint_count, 0)::BIGINT AS complaint_count, f.avg_nps_score, f.last_feedback_at
FROM ({CLEAN_CUSTOMERS_CTE}) c
LEFT JOIN (SELECT customer_id, count(*) AS subscription_count,
                  {duck.exact_sum('CASE WHEN is_active THEN mrr END')} AS active_mrr
           FROM ({CLEAN_SUBSCRIPTIONS_CTE}) GROUP BY customer_id) s ON c.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS feedback_count, count(*) FILTER (WHERE type = 'complaint') AS complaint_count,
                  {duck.exact_sum('nps_score')} / NULLIF(count(nps_score), 0) AS avg_nps_score,
                  max(created_at) AS last_feedback_at
           FROM ({CLEAN_FEEDBACKS_CTE}) GROUP BY customer_id) f ON c.customer_id = f.customer_id"""

TOP_FEEDBACK_CUSTOMERS_SQL = f"""SELECT customer_id, feedback_count, position FROM (
  SELECT customer_id, count(*)::BIGINT AS feedback_count,
         row_number() OVER (ORDER BY count(*) DESC, customer_id ASC)::BIGINT AS position
  FROM ({CLEAN_FEEDBACKS_CTE}) GROUP BY customer_id) WHERE position <= {TOP_CUSTOMERS}"""

TOP_MESSAGES_BY_TYPE_SQL = f"""SELECT type, message, feedback_count, position FROM (
  SELECT type, message, feedback_count,
         row_number() OVER (PARTITION BY type ORDER BY feedback_count DESC, message ASC)::BIGINT AS position
  FROM (SELECT type, {duck.strip('message')} AS message, count(*)::BIGINT AS feedback_count
        FROM ({CLEAN_FEEDBACKS_CTE}) WHERE type IS NOT NULL AND {duck.strip('message')} <> ''
        GROUP BY type, {duck.strip('message')}))
WHERE position <= {TOP_MESSAGES}"""
