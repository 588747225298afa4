"""Gold KPI tables as they stood at the end of past months.

Each version of a key was current from the month its file landed until a version that is later in source
order landed. Every table is read once to find these periods; a version then counts in each month of its
period, and all months are added up together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.operators import SOURCE_ORDER, drop_null_keys, flag_active, keep_valid_amounts, stack
from recurra.plans.gold import KPI_TABLES, churn_by_dimension, feedback_kpis, feedback_partials, kpi_rows, mrr_by_dimension
from recurra.plans.silver import CLEANING, bronze_rows
from recurra.plans.trends import FIRST_MONTH, LAST_MONTH
from recurra.session import default_warehouse
from recurra.sources import read_extract_files, replace_table


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count)]


def current_periods(bronze: DataFrame, files: DataFrame, entity: str, first: dt.date, last: dt.date) -> DataFrame:
    """The typed rows of an entity that were current at the end of some month from first to last: from the
    month `since` up to, but without, the month `until`. Files that are not listed, or had not landed by
    then, are unseen."""
    landed = files.groupBy(F.col("file_name").alias("_source_file")).agg(
        F.greatest(F.trunc(F.min("landed_at").cast("date"), "month"), F.lit(first)).alias("since"))
    cleaning = CLEANING[entity]
    seen = cleaning.versions(bronze.join(landed.where(F.col("since") <= F.lit(last)), "_source_file"))
    later = Window.partitionBy(cleaning.key).orderBy(*[F.col(c).desc() for c in SOURCE_ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    periods = seen.withColumn("until", F.coalesce(F.min("since").over(later), F.add_months(F.lit(last), 1))).where("since < until")
    return cleaning.typed(periods, ("since", "until"))


def with_customer_by_month(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """A row for each month of each row's period, with `month` and the customer as it stood then (null if
    there was none). Rows are repeated after the join, so a period is shuffled once and not once a month."""
    versions = customers.groupBy("customer_id").agg(      # one for each month at most
        F.collect_list(F.struct("since", "until", "plan", "segment", "country", "status")).alias("__versions"))
    months = F.sequence("since", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))
    by_month = rows.join(versions, "customer_id", "left").withColumn("month", F.explode(months))
    then = F.filter("__versions", lambda v: (v["since"] <= F.col("month")) & (v["until"] > F.col("month")))
    return by_month.withColumn("customer", F.get(then, 0)).drop("__versions", "since", "until")


def kpis_by_month(customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Every KPI at the midnight that ends each month, from rows that were current then."""
    keys = ["month"]
    in_force = with_customer_by_month(keep_valid_amounts(subscriptions, "mrr"), customers)
    wide = flag_active(in_force, F.add_months("month", 1).cast("timestamp_ntz")).select(
        "customer_id", "month", "plan", "billing_cycle", F.col("status").alias("subscription_status"), "mrr", "is_active",
        "customer.segment", "customer.country", F.col("customer.status").alias("customer_status"))
    partials = feedback_partials(drop_null_keys(feedbacks, ["customer_id"]), ("customer_id", "since", "until", "channel", "type"))
    answers = feedback_kpis(with_customer_by_month(partials, customers).select("*", "customer.plan", "customer.segment"), keys=keys)
    tables = (mrr_by_dimension(wide, keys=keys), churn_by_dimension(wide, keys=keys), answers)
    return stack([kpi_rows(kpis, name, keys) for kpis, name in zip(tables, KPI_TABLES)])


def backfill_gold_kpis(spark: SparkSession, source_dir: str, warehouse: str, first: dt.date = FIRST_MONTH,
                       last: dt.date = LAST_MONTH) -> DataFrame:
    """Store the KPIs of each month from first to last as a table of its own and return them all.
    Running a month again replaces that month only."""
    files = read_extract_files(spark, source_dir)
    current = [current_periods(bronze_rows(spark, source_dir, entity), files.where(F.col("entity") == entity), entity, first, last)
               for entity in ("customers", "subscriptions", "feedbacks")]
    found = replace_table(kpis_by_month(*current), warehouse, "backfilled_kpis")
    return stack([replace_table(found.where(F.col("month") == F.lit(month)).coalesce(1), f"{warehouse}/gold_kpis_by_month", f"{month:%Y-%m}")
                  for month in month_starts(first, last)])


def backfill_gold_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold KPIs at the end of each month of the default year."""
    return backfill_gold_kpis(spark, source_dir, default_warehouse(spark))
