"""Approximate KPIs for inputs where exact distinct counts or quantiles are too costly.

Distinct counts use one HyperLogLog sketch a group, merged across tasks: small groups come out
exact, large ones within about 1 %."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import pct, r2
from recurra.functions.numeric import exact_sum
from recurra.operators import by_dimensions
from recurra.plans.gold import CHURN_DIMENSIONS, silver_frames, wide_rows
from recurra.plans.silver import CLEAN_FEEDBACKS_CTE

SKETCH_BITS = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000  # rank error at most 1 / accuracy of the group size


def approx_distinct(value: str):
    """Estimated number of distinct non-null values of a group."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)), F.lit(0)).cast("long")


def approx_churn_by_dimension(wide: DataFrame, dims=CHURN_DIMENSIONS) -> DataFrame:
    """churn_by_dimension with an estimated distinct customer count."""
    cancelled = F.col("subscription_status") == "cancelled"
    out = by_dimensions(wide, dims, [
        approx_distinct("customer_id").alias("total_customers"),
        F.count_if(F.col("customer_status") == "churned").alias("churned_customers"),
        F.count_if(cancelled).alias("cancelled_subscriptions"),
        exact_sum(F.when(cancelled, F.col("mrr"))).alias("__lost"),
    ])
    return out.select(
        "dimension", "dimension_value", "total_customers", F.col("churned_customers").cast("long"),
        F.coalesce(r2(pct("churned_customers", "total_customers")), F.lit(0.0)).alias("churn_rate_pct"),
        F.col("cancelled_subscriptions").cast("long"),
        r2(F.try_divide(F.col("__lost"), F.col("cancelled_subscriptions").cast("double"))).alias("avg_mrr_lost"))


def mrr_quantiles_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Subscription count and approximate 50/90/99th revenue percentiles per plan. The
    percentile sketch is merged across tasks; each estimate is one of the group's values."""
    q = F.percentile_approx("mrr", list(QUANTILES), QUANTILE_ACCURACY)
    return subscriptions.groupBy("plan").agg(F.count("*").cast("long").alias("subscription_count"), q.alias("q")).select(
        "plan", "subscription_count", F.col("q")[0].alias("p50_mrr"), F.col("q")[1].alias("p90_mrr"),
        F.col("q")[2].alias("p99_mrr"))


def approx_customers_by_channel(feedbacks: DataFrame) -> DataFrame:
    """Per (month written, channel): exact feedback count and estimated distinct customers, which are never
    more than the entries."""
    df = feedbacks.select(F.trunc(F.col("created_at").cast("date"), "month").alias("month"), "channel", "customer_id")
    return df.groupBy("month", "channel").agg(F.count("*").cast("long").alias("feedback_count"), approx_distinct("customer_id").alias("customers")).withColumn(
        "customers", F.least("customers", "feedback_count"))


# ---------------------------------------------------------------- jobs over the landing folder

def approx_churn_by_dimension_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return approx_churn_by_dimension(wide_rows(spark, source_dir, ctx))


def mrr_quantiles_by_plan_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return mrr_quantiles_by_plan(silver_frames(spark, source_dir, ctx)[1])


def approx_customers_by_channel_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return approx_customers_by_channel(silver_frames(spark, source_dir, ctx)[2])


# ---------------------------------------------------------------- reference SQL (DuckDB): exact values

# Exact distinct counts: the estimates above agree with them within the stated error.
APPROX_CUSTOMERS_BY_CHANNEL_EXACT_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS month, channel, count(*)::BIGINT AS feedback_count,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM ({CLEAN_FEEDBACKS_CTE}) GROUP BY 1, 2"""
