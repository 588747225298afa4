"""Reports over the cleaned and gold tables: the flagship question of whether feedback type
relates to churn, its matrices and shares, rankings of the KPI tables and the customer
overview. All of them are small aggregates; the heavy work is the joins and groupings
underneath, which pre-aggregate feedback per customer before meeting the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.operators import by_dimensions, count_by, pivot_counts, rank_within, share_of_total, slice_dimension
from recurra.plans.gold import (
    CHURN_BY_DIMENSION_SQL, FEEDBACK_KPIS_BY_DIMENSION_SQL, MRR_BY_DIMENSION_SQL, churn_by_dimension, feedback_kpis,
    feedback_partials, mrr_by_dimension, silver_frames, wide_rows,
)
from recurra.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, bronze_rows, clean_feedbacks

STATUSES = ("active", "churned", "trial")
PLANS = ("starter", "growth", "enterprise")


def _nulls_last_asc(c: str):
    return F.col(c).asc_nulls_last()


# ---------------------------------------------------------------- flagship: feedback type against churn

def feedback_by_status(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Feedback entries per (type, customer status), inner join on exact customer_id, so
    unknown or misspelt ids drop out. Feedback is counted per (customer, type) first: the
    join then meets one row per pair instead of every entry of a heavy account."""
    per_customer = count_by(feedbacks, ["customer_id", "type"], name="n")
    joined = per_customer.join(customers.select("customer_id", "status"), "customer_id", "inner")
    return joined.groupBy("type", "status").agg(F.sum("n").cast("long").alias("total"))


def feedback_status_matrix(by_status: DataFrame) -> DataFrame:
    """One row per type, a count column per status active/churned/trial (0 when absent)."""
    return pivot_counts(by_status, "type", "status", STATUSES)


def feedback_status_shares(by_status: DataFrame) -> DataFrame:
    """Within each type, the unrounded percentage from each status; the denominator is the
    type's total over every status, null and others included."""
    shares = share_of_total(by_status, "total", ["type"], "share")
    wide = shares.groupBy("type").agg(*[
        F.coalesce(F.max(F.when(F.col("status") == s, F.col("share"))), F.lit(0.0)).alias(f"{s}_pct")
        for s in STATUSES])
    return wide


def feedback_mix_by_status(by_status: DataFrame) -> DataFrame:
    """Within each customer status, the unrounded percentage of feedback of each type."""
    return share_of_total(by_status, "total", ["status"]).select("status", "type", "total", "share_pct")


def churned_feedback_by_plan(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Feedback of churned customers per (type, customer's own plan)."""
    churned = customers.where(F.col("status") == "churned").select("customer_id", "plan", "status")
    per_customer = feedbacks.groupBy("customer_id", "type").agg(F.count("*").alias("n"))
    joined = per_customer.join(churned, "customer_id", "inner")
    return joined.groupBy("type", "plan", "status").agg(F.sum("n").cast("long").alias("total")).select(
        "type", "plan", "status", "total")


def churned_feedback_matrix(by_plan: DataFrame) -> DataFrame:
    """One row per type, a count column per plan starter/growth/enterprise (0 when absent)."""
    return pivot_counts(by_plan, "type", "plan", PLANS)


# ---------------------------------------------------------------- customer overview and rankings

def customer_overview(customers: DataFrame) -> DataFrame:
    """Customers per status, plan and segment value (nulls left out) with each value's
    unrounded share of the customers that have a value in that dimension."""
    counts = by_dimensions(customers, ["status", "plan", "segment"], [F.count("*").alias("customer_count")])
    counts = counts.where(F.col("dimension_value").isNotNull()).withColumn(
        "customer_count", F.col("customer_count").cast("long"))
    return share_of_total(counts, "customer_count", ["dimension"])


def mrr_ranking(mrr_kpis: DataFrame) -> DataFrame:
    """Plans, segments and billing cycles ranked by active revenue, highest first."""
    df = mrr_kpis.where(F.col("dimension").isin("plan", "segment", "billing_cycle")).select(
        "dimension", "dimension_value", "total_mrr", "active_mrr")
    return rank_within(df, ["dimension"], [F.col("active_mrr").desc_nulls_last(), _nulls_last_asc("dimension_value")])


def churn_ranking(churn_kpis: DataFrame) -> DataFrame:
    """Plans and segments ranked by churn rate, highest first."""
    df = churn_kpis.select("dimension", "dimension_value", "churn_rate_pct")
    return rank_within(df, ["dimension"], [F.col("churn_rate_pct").desc_nulls_last(), _nulls_last_asc("dimension_value")])


def lost_mrr_ranking(churn_kpis: DataFrame) -> DataFrame:
    """Plans and segments ranked by mean revenue of cancelled subscriptions, highest first."""
    df = churn_kpis.select("dimension", "dimension_value", "cancelled_subscriptions", "avg_mrr_lost")
    return rank_within(df, ["dimension"], [F.col("avg_mrr_lost").desc_nulls_last(), _nulls_last_asc("dimension_value")])


def sentiment_by_channel(kpis: DataFrame) -> DataFrame:
    """Positive and negative sentiment shares per channel."""
    return slice_dimension(kpis, "channel", ["positive_pct", "negative_pct"], value_name="channel")


def resolution_by_type(kpis: DataFrame) -> DataFrame:
    """Resolution rate per feedback type, lowest first."""
    df = kpis.where(F.col("dimension") == "type").select(F.col("dimension_value").alias("type"), "resolution_rate_pct")
    return rank_within(df, [], [F.col("resolution_rate_pct").asc_nulls_last(), _nulls_last_asc("type")])


def nps_by_channel(kpis: DataFrame) -> DataFrame:
    """Average score and NPS per channel that has at least one score (may be empty)."""
    return slice_dimension(kpis, "channel", ["avg_nps_score", "nps_calc"], not_null=["avg_nps_score"],
                           value_name="channel")


# ---------------------------------------------------------------- jobs over the landing folder

def feedback_by_status_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Flagship: feedback entries of each type from active, churned and trial customers."""
    c, _, f = silver_frames(spark, source_dir, ctx)
    return feedback_by_status(f, c)


def feedback_status_matrix_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return feedback_status_matrix(feedback_by_status_job(spark, source_dir, ctx))


def feedback_status_shares_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return feedback_status_shares(feedback_by_status_job(spark, source_dir, ctx))


def feedback_mix_by_status_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return feedback_mix_by_status(feedback_by_status_job(spark, source_dir, ctx))


def churned_feedback_by_plan_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, _, f = silver_frames(spark, source_dir, ctx)
    return churned_feedback_by_plan(f, c)


def churned_feedback_matrix_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return churned_feedback_matrix(churned_feedback_by_plan_job(spark, source_dir, ctx))


def customer_overview_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    c, _, _ = silver_frames(spark, source_dir, ctx)
    return customer_overview(c)


def mrr_ranking_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return mrr_ranking(mrr_by_dimension(wide_rows(spark, source_dir, ctx)))


def churn_ranking_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return churn_ranking(churn_by_dimension(wide_rows(spark, source_dir, ctx)))


def lost_mrr_ranking_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return lost_mrr_ranking(churn_by_dimension(wide_rows(spark, source_dir, ctx)))


def _kpis_by(spark: SparkSession, source_dir: str, dimension: str, ctx: RunContext) -> DataFrame:
    """Feedback KPIs by a dimension of the feedback itself, which needs no customers."""
    return feedback_kpis(feedback_partials(clean_feedbacks(bronze_rows(spark, source_dir, "feedbacks"), ctx), [dimension]), [dimension])


def sentiment_by_channel_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return sentiment_by_channel(_kpis_by(spark, source_dir, "channel", ctx))


def resolution_by_type_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return resolution_by_type(_kpis_by(spark, source_dir, "type", ctx))


def nps_by_channel_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    return nps_by_channel(_kpis_by(spark, source_dir, "channel", ctx))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_JOINED = f"""SELECT f.type, c.status, c.plan FROM ({CLEAN_FEEDBACKS_CTE}) f
JOIN ({CLEAN_CUSTOMERS_CTE}) c ON f.customer_id = c.customer_id"""

FEEDBACK_BY_STATUS_CTE = f"SELECT type, status, count(*)::BIGINT AS total FROM ({_JOINED}) GROUP BY type, status"
FEEDBACK_BY_STATUS_SQL = f"SELECT * FROM ({FEEDBACK_BY_STATUS_CTE})"

FEEDBACK_STATUS_MATRIX_SQL = f"""SELECT type, {', '.join(
    f"coalesce(sum(total) FILTER (WHERE status = '{s}'), 0)::BIGINT AS {s}" for s in STATUSES)}
FROM ({FEEDBACK_BY_STATUS_CTE}) GROUP BY type"""

FEEDBACK_STATUS_SHARES_SQL = f"""SELECT type, {', '.join(
    f"coalesce(max(CASE WHEN status = '{s}' THEN share END), 0.0) AS {s}_pct" for s in STATUSES)}
FROM (SELECT type, status, CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY type) * 100 AS share
      FROM ({FEEDBACK_BY_STATUS_CTE})) GROUP BY type"""

FEEDBACK_MIX_BY_STATUS_SQL = f"""SELECT status, type, total,
  CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY status) * 100 AS share_pct FROM ({FEEDBACK_BY_STATUS_CTE})"""

CHURNED_FEEDBACK_BY_PLAN_CTE = f"""SELECT type, plan, status, count(*)::BIGINT AS total FROM ({_JOINED})
WHERE status = 'churned' GROUP BY type, plan, status"""
CHURNED_FEEDBACK_BY_PLAN_SQL = f"SELECT * FROM ({CHURNED_FEEDBACK_BY_PLAN_CTE})"

CHURNED_FEEDBACK_MATRIX_SQL = f"""SELECT type, {', '.join(
    f"coalesce(sum(total) FILTER (WHERE plan = '{p}'), 0)::BIGINT AS {p}" for p in PLANS)}
FROM ({CHURNED_FEEDBACK_BY_PLAN_CTE}) GROUP BY type"""

CUSTOMER_OVERVIEW_SQL = f"""SELECT dimension, dimension_value, customer_count,
  CAST(customer_count AS DOUBLE) / sum(customer_count) OVER (PARTITION BY dimension) * 100 AS share_pct FROM (
{' UNION ALL '.join(f"SELECT '{d}' AS dimension, {d} AS dimension_value, count(*)::BIGINT AS customer_count FROM ({CLEAN_CUSTOMERS_CTE}) WHERE {d} IS NOT NULL GROUP BY {d}" for d in ('status', 'plan', 'segment'))})"""

MRR_RANKING_SQL = f"""SELECT dimension, dimension_value, total_mrr, active_mrr,
  row_number() OVER (PARTITION BY dimension ORDER BY active_mrr DESC NULLS LAST, dimension_value ASC NULLS LAST)::BIGINT AS position
FROM ({MRR_BY_DIMENSION_SQL}) WHERE dimension IN ('plan', 'segment', 'billing_cycle')"""

CHURN_RANKING_SQL = f"""SELECT dimension, dimension_value, churn_rate_pct,
  row_number() OVER (PARTITION BY dimension ORDER BY churn_rate_pct DESC NULLS LAST, dimension_value ASC NULLS LAST)::BIGINT AS position
FROM ({CHURN_BY_DIMENSION_SQL})"""

LOST_MRR_RANKING_SQL = f"""SELECT dimension, dimension_value, cancelled_subscriptions, avg_mrr_lost,
  row_number() OVER (PARTITION BY dimension ORDER BY avg_mrr_lost DESC NULLS LAST, dimension_value ASC NULLS LAST)::BIGINT AS position
FROM ({CHURN_BY_DIMENSION_SQL})"""

SENTIMENT_BY_CHANNEL_SQL = f"""SELECT dimension_value AS channel, positive_pct, negative_pct
FROM ({FEEDBACK_KPIS_BY_DIMENSION_SQL}) WHERE dimension = 'channel'"""

RESOLUTION_BY_TYPE_SQL = f"""SELECT dimension_value AS type, resolution_rate_pct,
  row_number() OVER (ORDER BY resolution_rate_pct ASC NULLS LAST, dimension_value ASC NULLS LAST)::BIGINT AS position
FROM ({FEEDBACK_KPIS_BY_DIMENSION_SQL}) WHERE dimension = 'type'"""

NPS_BY_CHANNEL_SQL = f"""SELECT dimension_value AS channel, avg_nps_score, nps_calc
FROM ({FEEDBACK_KPIS_BY_DIMENSION_SQL}) WHERE dimension = 'channel' AND avg_nps_score IS NOT NULL"""


# ---------------------------------------------------------------- stored tables in SQL

def warehouse_sql(spark: SparkSession, warehouse: str, query: str,
                  tables=("silver_customers", "silver_subscriptions", "silver_feedbacks")) -> DataFrame:
    """Register the stored tables of a warehouse as temporary views and run `query`."""
    from recurra.sources import register_views
    register_views(spark, warehouse, tables)
    return spark.sql(query)
