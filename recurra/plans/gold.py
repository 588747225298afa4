"""Gold layer: the customer-subscription wide table and KPI tables in long form
(dimension, dimension_value, measures...), one row per dimension value, nulls their own group.

Money and scores are summed as decimals, so results do not depend on partitioning; measures
are rounded to 2 decimals, halves to even, after dividing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from recurra.context import RunContext
from recurra.functions import ntz_lit, pct, r2
from recurra.operators.joins import shuffled_join
from recurra.functions.numeric import exact_part, exact_sum, huge_part
from recurra.operators import by_dimensions
from recurra.plans import duck
from recurra.plans.silver import (
    CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, CLEAN_SUBSCRIPTIONS_CTE, bronze_rows, clean_customers,
    clean_feedbacks, clean_subscriptions, keep_table,
)

MRR_DIMENSIONS = ("plan", "segment", "billing_cycle", "country")
CHURN_DIMENSIONS = ("plan", "segment")
FEEDBACK_DIMENSIONS = ("channel", "type", "plan", "segment")


def customer_subscription_wide(subscriptions: DataFrame, customers: DataFrame,
                               ctx: RunContext = RunContext()) -> DataFrame:
    """Every clean subscription with its customer's attributes (left join on exact
    customer_id). Customers without a subscription do not appear. The customer side is
    deduplicated already, so the join never multiplies rows; adaptive execution picks a
    broadcast when the customer side measures small at run time, else sort-merge."""
    c = customers.select(
        "customer_id", "name", "email", "segment", F.col("status").alias("customer_status"),
        "country", "customer_age_days", "created_at")
    s = subscriptions.select(
        "subscription_id", "customer_id", "plan", F.col("status").alias("subscription_status"), "mrr",
        "start_date", "end_date", "billing_cycle", "is_active", "subscription_age_days")
    return s.join(c, "customer_id", "left").select(
        "subscription_id", "customer_id", "plan", "subscription_status", "mrr", "start_date", "end_date",
        "billing_cycle", "is_active", "subscription_age_days", "name", "email", "segment",
        "customer_status", "country", "customer_age_days", "created_at",
        ntz_lit(ctx.now).alias("_gold_generated_at"))


def mrr_by_dimension(wide: DataFrame, dims=MRR_DIMENSIONS, keys=()) -> DataFrame:
    """Total and active revenue, subscription counts and mean revenue per dimension value (and keys)."""
    total, active = exact_sum("mrr"), exact_sum(F.when(F.col("is_active"), F.col("mrr")))
    n = F.count("*")
    out = by_dimensions(wide, dims, [
        total.alias("__total"), active.alias("__active"),
        n.alias("subscription_count"), F.count_if("is_active").alias("active_subscription_count"),
    ], keys=keys)
    return out.select(
        *keys, "dimension", "dimension_value", r2("__total").alias("total_mrr"),
        F.coalesce(r2("__active"), F.lit(0.0)).alias("active_mrr"),
        F.col("subscription_count").cast("long"), F.col("active_subscription_count").cast("long"),
        r2(F.col("__total") / F.col("subscription_count")).alias("avg_mrr"))


def churn_by_dimension(wide: DataFrame, dims=CHURN_DIMENSIONS, count: str = "rows", keys=()) -> DataFrame:
    """Customers, churn count and rate, cancelled subscriptions and their mean revenue.

    count="rows" counts churned subscriptions (a churned customer with two subscriptions
    counts twice, so the rate can pass 100); count="customers" counts distinct churned
    customers. total_customers is an exact distinct count."""
    churned_row = F.col("customer_status") == "churned"
    cancelled = F.col("subscription_status") == "cancelled"
    churned = (F.count_if(churned_row) if count == "rows"
               else F.count_distinct(F.when(churned_row, F.col("customer_id"))))
    out = by_dimensions(wide, dims, [
        F.count_distinct("customer_id").alias("total_customers"),
        churned.alias("churned_customers"),
        F.count_if(cancelled).alias("cancelled_subscriptions"),
        exact_sum(F.when(cancelled, F.col("mrr"))).alias("__lost"),
    ], keys=keys)
    return out.select(
        *keys, "dimension", "dimension_value", F.col("total_customers").cast("long"),
        F.col("churned_customers").cast("long"),
        F.coalesce(r2(pct("churned_customers", "total_customers")), F.lit(0.0)).alias("churn_rate_pct"),
        F.col("cancelled_subscriptions").cast("long"),
        r2(F.try_divide(F.col("__lost"), F.col("cancelled_subscriptions").cast("double"))).alias("avg_mrr_lost"))


def churn_by_customer_count(wide: DataFrame, dims=CHURN_DIMENSIONS) -> DataFrame:
    """Churn KPIs counting distinct churned customers, so rates stay within 0..100."""
    return churn_by_dimension(wide, dims, count="customers").select(
        "dimension", "dimension_value", "total_customers", "churned_customers", "churn_rate_pct")


def feedback_with_customer(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean feedback with the customer's own plan and segment (left join, exact id).
    Neither table is gathered in the driver."""
    c = customers.select("customer_id", "plan", "segment")
    rows = feedbacks.select("feedback_id", "customer_id", "type", "channel", "sentiment", "created_at", "nps_score", "resolved")
    return shuffled_join(rows, c, "customer_id", "left").select(
        "feedback_id", "customer_id", "type", "channel", "sentiment", "created_at", "nps_score",
        "resolved", "plan", "segment")


def feedback_partials(feedbacks: DataFrame, keys=("customer_id", "channel", "type")) -> DataFrame:
    """Additive feedback measures per (customer, channel, type). Aggregating before the join
    to customers collapses a heavy account to a handful of rows on the map side, so the
    join shuffle carries partial sums instead of raw feedback."""
    s = F.col("nps_score")
    return feedbacks.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count(s).alias("scored"),
        F.sum(exact_part(s)).alias("score_sum"), F.sum(huge_part(s)).alias("huge_score_sum"),
        F.count_if(s >= 9).alias("promoters"), F.count_if(s <= 6).alias("detractors"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if("resolved").alias("resolved"))


def feedback_kpis(partials: DataFrame, dims=FEEDBACK_DIMENSIONS, keys=()) -> DataFrame:
    """KPIs per dimension value from feedback partials (see feedback_partials)."""
    names = ("n", "scored", "promoters", "detractors", "positive", "negative", "resolved")
    out = by_dimensions(partials, dims, [
        *[F.sum(c).alias(f"__{c}") for c in names],
        (F.coalesce(F.sum("score_sum").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("huge_score_sum"), F.lit(0.0))).alias("__score_sum"),
    ], keys=keys)
    scored = F.col("__scored")
    return out.select(
        *keys, "dimension", "dimension_value", F.col("__n").cast("long").alias("feedback_count"),
        r2(F.try_divide(F.col("__score_sum"), scored.cast("double"))).alias("avg_nps_score"),
        r2(pct("__promoters", scored)).alias("promoters_pct"),
        r2(pct("__detractors", scored)).alias("detractors_pct"),
        r2(pct(F.col("__promoters") - F.col("__detractors"), scored)).alias("nps_calc"),
        r2(pct("__positive", "__n")).alias("positive_pct"),
        r2(pct("__negative", "__n")).alias("negative_pct"),
        r2(pct("__resolved", "__n")).alias("resolution_rate_pct"))


def feedback_kpis_by_dimension(feedbacks: DataFrame, customers: DataFrame, dims=FEEDBACK_DIMENSIONS) -> DataFrame:
    """Volume, score, NPS, sentiment and resolution KPIs by channel, type and the
    customer's plan and segment. Unmatched feedback has null plan and segment."""
    partials = feedback_partials(feedbacks).join(
        customers.select("customer_id", "plan", "segment"), "customer_id", "left")
    return feedback_kpis(partials, dims)


KPI_TABLES = ("gold_mrr_by_dimension", "gold_churn_analysis", "gold_feedback_metrics")


def kpi_rows(kpis: DataFrame, table_name: str, keys=()) -> DataFrame:
    """A KPI table with one row for each measure: keys, table_name, dimension, dimension_value, measure and value."""
    measures = [f.name for f in kpis.schema if isinstance(f.dataType, NumericType)]
    return kpis.select(*keys, "dimension", "dimension_value", *[F.col(m).cast("double") for m in measures]).unpivot(
        [*keys, "dimension", "dimension_value"], measures, "measure", "value").select(
        *keys, F.lit(table_name).alias("table_name"), "dimension", "dimension_value", "measure", "value")


# ---------------------------------------------------------------- jobs over the landing folder

def silver_frames(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()):
    """(customers, subscriptions, feedbacks) cleaned from the landing folder."""
    return (clean_customers(bronze_rows(spark, source_dir, "customers"), ctx),
            clean_subscriptions(bronze_rows(spark, source_dir, "subscriptions"), ctx),
            clean_feedbacks(bronze_rows(spark, source_dir, "feedbacks"), ctx))


def wide_rows(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """The wide table's rows, worked out from the landing folder."""
    c, s, _ = silver_frames(spark, source_dir, ctx)
    return customer_subscription_wide(s, c, ctx)


def wide_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored wide table from the landing folder."""
    return keep_table(wide_rows(spark, source_dir, ctx), "gold_customer_subscription", warehouse)


def mrr_by_dimension_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored revenue KPIs by plan, segment, billing cycle and country."""
    return keep_table(mrr_by_dimension(wide_rows(spark, source_dir, ctx)), "gold_mrr_by_dimension", warehouse)


def churn_by_dimension_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored churn KPIs by subscription plan and customer segment (churned subscriptions counted)."""
    return keep_table(churn_by_dimension(wide_rows(spark, source_dir, ctx)), "gold_churn_analysis", warehouse)


def churn_by_customer_count_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Churn KPIs counting distinct churned customers."""
    return churn_by_customer_count(wide_rows(spark, source_dir, ctx))


def feedback_kpis_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored feedback KPIs by channel, type, plan and segment."""
    c, _, f = silver_frames(spark, source_dir, ctx)
    return keep_table(feedback_kpis_by_dimension(f, c), "gold_feedback_metrics", warehouse)


def feedback_with_customer_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Clean feedback with the customer's plan and segment."""
    c, _, f = silver_frames(spark, source_dir, ctx)
    return feedback_with_customer(f, c)


# ---------------------------------------------------------------- reference SQL (DuckDB)

WIDE_CTE = f"""
SELECT s.subscription_id, s.customer_id, s.plan, s.status AS subscription_status, s.mrr, s.start_date, s.end_date,
       s.billing_cycle, s.is_active, s.subscription_age_days, c.name, c.email, c.segment,
       c.status AS customer_status, c.country, c.customer_age_days, c.created_at, {duck.NOW} AS _gold_generated_at
FROM ({CLEAN_SUBSCRIPTIONS_CTE}) s LEFT JOIN ({CLEAN_CUSTOMERS_CTE}) c ON s.customer_id = c.customer_id"""

CUSTOMER_SUBSCRIPTION_WIDE_SQL = f"SELECT * FROM ({WIDE_CTE})"


def _per_dimension_sql(source: str, dims, measures: str) -> str:
    parts = [f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, {measures} FROM ({source}) GROUP BY {d}"
             for d in dims]
    return "\nUNION ALL\n".join(parts)


MRR_BY_DIMENSION_SQL = _per_dimension_sql(WIDE_CTE, MRR_DIMENSIONS, f"""
  {duck.r2(duck.exact_sum('mrr'))} AS total_mrr,
  coalesce({duck.r2(duck.exact_sum('CASE WHEN is_active THEN mrr END'))}, 0.0) AS active_mrr,
  count(*)::BIGINT AS subscription_count, count(*) FILTER (WHERE is_active)::BIGINT AS active_subscription_count,
  {duck.r2(duck.exact_sum('mrr') + ' / count(*)')} AS avg_mrr""")

_CHURN_COMMON = f"""
  count(DISTINCT customer_id)::BIGINT AS total_customers,
  {{churned}}::BIGINT AS churned_customers,
  coalesce({duck.r2(duck.pct('{churned}', 'count(DISTINCT customer_id)'))}, 0.0) AS churn_rate_pct"""

CHURN_BY_DIMENSION_SQL = _per_dimension_sql(WIDE_CTE, CHURN_DIMENSIONS, _CHURN_COMMON.format(
    churned="count(*) FILTER (WHERE customer_status = 'churned')") + f""",
  count(*) FILTER (WHERE subscription_status = 'cancelled')::BIGINT AS cancelled_subscriptions,
  {duck.r2(duck.exact_sum("CASE WHEN subscription_status = 'cancelled' THEN mrr END") +
           " / NULLIF(count(*) FILTER (WHERE subscription_status = 'cancelled'), 0)")} AS avg_mrr_lost""")

CHURN_BY_CUSTOMER_COUNT_SQL = _per_dimension_sql(WIDE_CTE, CHURN_DIMENSIONS, _CHURN_COMMON.format(
    churned="count(DISTINCT CASE WHEN customer_status = 'churned' THEN customer_id END)"))

FEEDBACK_WITH_CUSTOMER_CTE = f"""
SELECT f.feedback_id, f.customer_id, f.type, f.channel, f.sentiment, f.created_at, f.nps_score, f.resolved,
       c.plan, c.segment, f.message
FROM ({CLEAN_FEEDBACKS_CTE}) f LEFT JOIN ({CLEAN_CUSTOMERS_CTE}) c ON f.customer_id = c.customer_id"""

FEEDBACK_WITH_CUSTOMER_SQL = f"SELECT * EXCLUDE (message) FROM ({FEEDBACK_WITH_CUSTOMER_CTE})"

FEEDBACK_KPIS_BY_DIMENSION_SQL = _per_dimension_sql(FEEDBACK_WITH_CUSTOMER_CTE, FEEDBACK_DIMENSIONS, f"""
  count(*)::BIGINT AS feedback_count,
  {duck.r2(duck.exact_sum('nps_score') + ' / NULLIF(count(nps_score), 0)')} AS avg_nps_score,
  {duck.r2(duck.pct('count(*) FILTER (WHERE nps_score >= 9)', 'count(nps_score)'))} AS promoters_pct,
  {duck.r2(duck.pct('count(*) FILTER (WHERE nps_score <= 6)', 'count(nps_score)'))} AS detractors_pct,
  {duck.r2(duck.pct('count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)', 'count(nps_score)'))} AS nps_calc,
  {duck.r2(duck.pct("count(*) FILTER (WHERE sentiment = 'positive')", 'count(*)'))} AS positive_pct,
  {duck.r2(duck.pct("count(*) FILTER (WHERE sentiment = 'negative')", 'count(*)'))} AS negative_pct,
  {duck.r2(duck.pct('count(*) FILTER (WHERE resolved)', 'count(*)'))} AS resolution_rate_pct""")
