"""How customers and their revenue move: state history, monthly revenue movements, cancellations that
follow feedback, and the revenue behind feedback that is still open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import normalize_category, pct, r2
from recurra.functions.numeric import exact_sum
from recurra.operators import SOURCE_ORDER, drop_null_keys, fill_and_upper
from recurra.operators.joins import shuffled_join
from recurra.plans import duck
from recurra.plans.gold import silver_frames
from recurra.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, CLEAN_SUBSCRIPTIONS_CTE, bronze_rows
from recurra.plans.trends import FIRST_MONTH, LAST_MONTH, months_between_inclusive
from recurra.sources import read_extract_files

STATE = ("plan", "segment", "status", "country")
WINDOW_DAYS = 90


def customer_history(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each state (plan, segment, status, country) that a customer has had, with the time
    its file landed and the time the next state's file did. A redelivered line follows its own copy in
    source order, so it never starts a state."""
    landed = files.groupBy(F.col("file_name").alias("_source_file")).agg(F.min("landed_at").cast("timestamp_ntz").alias("valid_from"))
    lines = fill_and_upper(drop_null_keys(bronze, ["customer_id"]), "country", "unknown").select(
        "customer_id", *[normalize_category(c).alias(c) for c in STATE[:3]], "country", *SOURCE_ORDER)
    order = Window.partitionBy("customer_id").orderBy(*SOURCE_ORDER)
    state = F.struct(*STATE)
    opens = lines.join(landed, "_source_file", "left").withColumn("__before", F.lag(state).over(order)).where(
        F.col("__before").isNull() | ~F.col("__before").eqNullSafe(state))
    return opens.select(
        "customer_id", F.row_number().over(order).cast("long").alias("version"), *STATE, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), F.lead(F.lit(False), 1, True).over(order).alias("is_current"))


def mrr_movements_monthly(subscriptions: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Per month, revenue in force at its start and at the next month's start, and the difference
    between them split into new, expanded, contracted and churned revenue, customer by customer."""
    lo = F.greatest(F.lit(first), F.add_months(F.trunc(F.col("start_date").cast("date"), "month"), -1))
    hi = F.least(F.lit(last), F.coalesce(F.trunc(F.col("end_date").cast("date"), "month"), F.lit(last)))
    rows = subscriptions.where(F.col("start_date").isNotNull() & (lo <= hi)).select(
        "customer_id", "mrr", "start_date", "end_date", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def in_force(day):
        d = day.cast("timestamp_ntz")
        return F.when((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d)), F.col("mrr"))

    a, b = F.col("a"), F.col("b")
    customers = rows.groupBy("customer_id", "month").agg(
        F.coalesce(exact_sum(in_force(F.col("month"))), F.lit(0.0)).alias("a"),
        F.coalesce(exact_sum(in_force(F.add_months("month", 1))), F.lit(0.0)).alias("b"))
    parts = {"opening_mrr": a, "new_mrr": F.when(a == 0, b), "expansion_mrr": F.when((b > a) & (a > 0), b - a),
             "contraction_mrr": F.when((a > b) & (b > 0), a - b), "churned_mrr": F.when(b == 0, a), "closing_mrr": b}
    months = customers.groupBy("month").agg(*[r2(exact_sum(c)).alias(name) for name, c in parts.items()])
    return months_between_inclusive(subscriptions.sparkSession, first, last).join(months, "month", "left").fillna(0.0)


def cancellations_after_feedback(feedbacks: DataFrame, subscriptions: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per feedback type: entries from customers with a subscription in force at the time, and how
    many of those saw such a subscription cancelled within window_days.

    Entries of one customer, type and time are counted before the join, which brings a heavy account
    down to fewer rows."""
    entries = feedbacks.where(F.col("created_at").isNotNull()).groupBy("customer_id", "type", "created_at").agg(F.count("*").alias("n"))
    held = subscriptions.where(F.col("start_date").isNotNull()).select("customer_id", "status", "start_date", "end_date")
    t, end = F.col("created_at"), F.col("end_date")
    followed = F.coalesce((F.col("status") == "cancelled") & (end <= t + F.make_dt_interval(F.lit(window_days))), F.lit(False))
    counted = shuffled_join(entries, held, "customer_id", "inner").where(
        (F.col("start_date") <= t) & (end.isNull() | (end > t))).groupBy("customer_id", "type", "created_at").agg(
        F.first("n").alias("n"), F.max(followed).alias("followed"))
    return counted.groupBy("type").agg(
        F.sum("n").alias("feedback_count"), F.coalesce(F.sum(F.when(F.col("followed"), F.col("n"))), F.lit(0)).alias("cancelled_count"),
    ).withColumn("cancelled_pct", r2(pct("cancelled_count", "feedback_count")))


def open_feedback_revenue(feedbacks: DataFrame, customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per customer segment and feedback type: unresolved entries, the customers who sent them, and
    the active revenue those customers hold, each subscription once."""
    entries = feedbacks.where(~F.col("resolved")).groupBy("customer_id", "type").agg(F.count("*").alias("n"))
    revenue = subscriptions.where("is_active").groupBy("customer_id").agg(exact_sum("mrr").alias("mrr"))
    return (entries.join(customers.select("customer_id", "segment"), "customer_id").join(revenue, "customer_id", "left")
            .groupBy("segment", "type").agg(
                F.sum("n").alias("open_entries"), F.count("*").alias("customers"),
                F.coalesce(r2(exact_sum("mrr")), F.lit(0.0)).alias("active_mrr")))


# ---------------------------------------------------------------- jobs over the landing folder

def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of every customer, with the period it held."""
    return customer_history(bronze_rows(spark, source_dir, "customers"), read_extract_files(spark, source_dir))


def mrr_movements_monthly_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                              first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Each month's change in recurring revenue, by cause."""
    return mrr_movements_monthly(silver_frames(spark, source_dir, ctx)[1], first, last)


def cancellations_after_feedback_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                                     window_days: int = WINDOW_DAYS) -> DataFrame:
    """How often a cancellation soon follows each type of feedback."""
    _, subscriptions, feedbacks = silver_frames(spark, source_dir, ctx)
    return cancellations_after_feedback(feedbacks, subscriptions, window_days)


def open_feedback_revenue_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Active revenue behind unresolved feedback."""
    customers, subscriptions, feedbacks = silver_frames(spark, source_dir, ctx)
    return open_feedback_revenue(feedbacks, customers, subscriptions)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_HISTORY_SQL = f"""
WITH lines AS (
  SELECT customer_id, {duck.norm('plan')} AS plan, {duck.norm('segment')} AS segment, {duck.norm('status')} AS status,
         upper({duck.strip("coalesce(country, 'unknown')")}) AS country, _source_file, _line_no
  FROM (SELECT DISTINCT * FROM ({duck.bronze('customers')})) WHERE customer_id IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR (plan, segment, status, country) IS DISTINCT FROM
         (lag(plan) OVER w, lag(segment) OVER w, lag(status) OVER w, lag(country) OVER w) AS opens
  FROM lines WINDOW w AS (PARTITION BY customer_id ORDER BY _source_file, _line_no)),
versions AS (
  SELECT m.*, f.landed_at FROM marked m
  LEFT JOIN (SELECT DISTINCT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at FROM extract_files) f ON f.file_name = m._source_file
  WHERE opens)
SELECT customer_id, row_number() OVER w AS version, plan, segment, status, country, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, lead(version_file) OVER w IS NULL AS is_current
FROM (SELECT *, _source_file AS version_file FROM versions)
WINDOW w AS (PARTITION BY customer_id ORDER BY _source_file, _line_no)"""

MRR_MOVEMENTS_MONTHLY_SQL = f"""
WITH s AS ({CLEAN_SUBSCRIPTIONS_CTE}),
months AS (SELECT unnest(generate_series(DATE '{FIRST_MONTH}', DATE '{LAST_MONTH}', INTERVAL 1 MONTH)) AS m),
held AS (
  SELECT m, customer_id,
         coalesce(sum(CAST(mrr AS DECIMAL(38, 10))) FILTER (WHERE start_date <= m AND (end_date IS NULL OR end_date > m)), 0) AS a,
         coalesce(sum(CAST(mrr AS DECIMAL(38, 10))) FILTER (WHERE start_date <= m + INTERVAL 1 MONTH
                  AND (end_date IS NULL OR end_date > m + INTERVAL 1 MONTH)), 0) AS b
  FROM months CROSS JOIN s GROUP BY m, customer_id)
SELECT m::DATE AS month, {duck.r2('sum(a)')} AS opening_mrr,
       coalesce({duck.r2('sum(b) FILTER (WHERE a = 0)')}, 0.0) AS new_mrr,
       coalesce({duck.r2('sum(b - a) FILTER (WHERE b > a AND a > 0)')}, 0.0) AS expansion_mrr,
       coalesce({duck.r2('sum(a - b) FILTER (WHERE a > b AND b > 0)')}, 0.0) AS contraction_mrr,
       coalesce({duck.r2('sum(a) FILTER (WHERE b = 0)')}, 0.0) AS churned_mrr, {duck.r2('sum(b)')} AS closing_mrr
FROM held GROUP BY m"""

CANCELLATIONS_AFTER_FEEDBACK_SQL = f"""
WITH f AS ({CLEAN_FEEDBACKS_CTE}), s AS ({CLEAN_SUBSCRIPTIONS_CTE}),
entries AS (
  SELECT f.feedback_id, f.type,
         max(CASE WHEN s.status = 'cancelled' AND s.end_date <= f.created_at + INTERVAL {WINDOW_DAYS} DAY THEN 1 ELSE 0 END) AS followed
  FROM f JOIN s ON s.customer_id = f.customer_id AND s.start_date <= f.created_at AND (s.end_date IS NULL OR s.end_date > f.created_at)
  GROUP BY 1, 2)
SELECT type, count(*)::BIGINT AS feedback_count, sum(followed)::BIGINT AS cancelled_count,
       {duck.r2(duck.pct('sum(followed)', 'count(*)'))} AS cancelled_pct
FROM entries GROUP BY type"""

OPEN_FEEDBACK_REVENUE_SQL = f"""
WITH f AS ({CLEAN_FEEDBACKS_CTE}), c AS ({CLEAN_CUSTOMERS_CTE}), s AS ({CLEAN_SUBSCRIPTIONS_CTE}),
entries AS (SELECT c.segment, f.type, f.customer_id FROM f JOIN c USING (customer_id) WHERE NOT f.resolved),
revenue AS (
  SELECT e.segment, e.type, sum(CAST(s.mrr AS DECIMAL(38, 10))) AS mrr
  FROM (SELECT DISTINCT * FROM entries) e JOIN s ON s.customer_id = e.customer_id AND s.is_active GROUP BY 1, 2)
SELECT e.segment, e.type, count(*)::BIGINT AS open_entries, count(DISTINCT e.customer_id)::BIGINT AS customers,
       coalesce({duck.r2('max(r.mrr)')}, 0.0) AS active_mrr
FROM entries e LEFT JOIN revenue r ON r.segment IS NOT DISTINCT FROM e.segment AND r.type IS NOT DISTINCT FROM e.type
GROUP BY 1, 2"""
