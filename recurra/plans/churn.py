"""How feedback and churn belong together, and how long subscriptions last."""

from __future__ import annotations

import datetime as dt
from math import erfc

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import ntz_lit, whole_days_between
from recurra.operators import by_dimensions
from recurra.plans import duck
from recurra.plans.gold import WIDE_CTE, silver_frames, wide_rows

SURVIVAL_DIMENSIONS = ("plan", "segment", "billing_cycle")


def feedback_churn_test(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Do customers who write feedback of a type churn more often? One row for each type among all
    customers, and within each segment and plan.

    Only active and churned customers with feedback of a known type take part, and each counts once. Of a
    group's customers, those who wrote the type and the others, churned and active, form a two-by-two
    table. chi_squared is Pearson's statistic without correction, p_value its upper tail at one degree of
    freedom, and effect the phi coefficient, above 0 if writers churn more. All are null where a row or
    column of the table is empty."""
    written = feedbacks.where(F.col("type").isNotNull()).select("customer_id", "type").distinct()
    known = customers.where(F.col("status").isin("active", "churned")).select("customer_id", "segment", "plan", "status")
    # The row without a type stands for the customer in the totals of its groups.
    rows = (written.groupBy("customer_id").agg(F.collect_list("type").alias("types")).join(known, "customer_id")
            .select("segment", "plan", "status", F.lit(None).cast("string").alias("all"), F.explode(F.array_append("types", F.lit(None))).alias("type")))
    counts = by_dimensions(rows, ["all", "segment", "plan"], [F.count_if(F.col("status") == s).alias(f"{s}_with") for s in ("churned", "active")], keys=["type"])
    group = Window.partitionBy("dimension", "dimension_value")
    without = {s: F.max(F.when(F.col("type").isNull(), F.col(f"{s}_with"))).over(group) - F.col(f"{s}_with") for s in ("churned", "active")}
    table = counts.select("*", *[n.alias(f"{s}_without") for s, n in without.items()]).where("type IS NOT NULL")
    a, b, c, d = (F.col(x).cast("double") for x in ("churned_with", "active_with", "churned_without", "active_without"))
    effect = F.try_divide(a * d - b * c, F.sqrt(a + b) * F.sqrt(c + d) * F.sqrt(a + c) * F.sqrt(b + d))
    upper_tail = F.udf(lambda x: None if x is None else round(erfc((x / 2) ** 0.5), 6), "double")    # a few rows a group
    return table.withColumn("effect", effect).withColumn("chi_squared", F.col("effect") * F.col("effect") * (a + b + c + d)).select(
        "dimension", "dimension_value", "type", *[F.col(x).cast("long").alias(x) for x in ("churned_with", "active_with", "churned_without", "active_without")],
        "chi_squared", upper_tail("chi_squared").alias("p_value"), "effect")


def subscription_survival(wide: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of subscriptions that last longer than each age, by plan, segment and billing cycle:
    Kaplan-Meier estimates, in which subscriptions that still run count for as long as they have been seen.

    A subscription is seen from its start until its end or as_of, whichever is earlier, and lost there if it
    was cancelled by then. Left out are those that start later, end before they start, or were cancelled
    without a date. One row for each age in whole days at which a subscription of the group was lost."""
    midnight, cancelled = ntz_lit(as_of), F.col("subscription_status").eqNullSafe("cancelled")
    seen = wide.where((F.col("start_date") < midnight) & ~F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)) & ~(cancelled & F.col("end_date").isNull()))
    aged = seen.select(*SURVIVAL_DIMENSIONS, whole_days_between("start_date", F.least("end_date", midnight)).alias("age_days"),
                       (cancelled & (F.col("end_date") <= midnight)).alias("lost"))
    # One row for each group and age: the windows below hold no more rows than there are days.
    ages = by_dimensions(aged, SURVIVAL_DIMENSIONS, [F.count("*").alias("n"), F.count_if("lost").alias("lost")], keys=["age_days"])
    by_age = Window.partitionBy("dimension", "dimension_value").orderBy("age_days")
    at_risk = F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    left = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return ages.withColumn("at_risk", at_risk).where("lost > 0").select(
        "dimension", "dimension_value", "age_days", F.col("at_risk").cast("long").alias("at_risk"), F.col("lost").cast("long").alias("lost"), (left * 100).alias("survival_pct"))


# ---------------------------------------------------------------- jobs over the landing folder

def feedback_churn_test_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Is feedback type related to churn, how strongly and how surely?"""
    c, _, f = silver_frames(spark, source_dir, ctx)
    return feedback_churn_test(f, c)


def subscription_survival_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """How long subscriptions last by plan, segment and billing cycle."""
    return subscription_survival(wide_rows(spark, source_dir, ctx), ctx.as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_AGED = f"""
SELECT *, {duck.days('start_date', f'least(end_date, {duck.AS_OF})')} AS age_days,
       coalesce(subscription_status = 'cancelled' AND end_date <= {duck.AS_OF}, false) AS gone
FROM ({WIDE_CTE})
WHERE start_date < {duck.AS_OF} AND NOT coalesce(end_date < start_date, false)
  AND NOT (coalesce(subscription_status = 'cancelled', false) AND end_date IS NULL)"""

SUBSCRIPTION_SURVIVAL_SQL = f"WITH aged AS ({_AGED})," + """
long AS (SELECT unnest(['plan', 'segment', 'billing_cycle']) AS dimension, unnest([plan, segment, billing_cycle]) AS dimension_value, age_days, gone FROM aged),
ages AS (SELECT dimension, dimension_value, age_days, count(*) AS n, count(*) FILTER (WHERE gone) AS lost FROM long GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY dimension, dimension_value ORDER BY age_days DESC) AS at_risk FROM ages)
SELECT dimension, dimension_value, age_days, at_risk::BIGINT AS at_risk, lost::BIGINT AS lost,
       100 * product(1 - lost / at_risk) OVER (PARTITION BY dimension, dimension_value ORDER BY age_days) AS survival_pct
FROM risk WHERE lost > 0"""
