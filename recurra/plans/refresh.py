"""The daily full refresh of every layer, from landed extracts or a folder of CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import ntz_lit
from recurra.operators import stack
from recurra.plans.bronze import load_bronze
from recurra.plans.gold import (
    KPI_TABLES, churn_by_dimension, customer_subscription_wide, feedback_kpis_by_dimension, kpi_rows, mrr_by_dimension,
)
from recurra.plans.quality import TABLE_NAMES, enforce_gate, failed_checks
from recurra.plans.silver import (
    clean_customers, clean_feedbacks, clean_subscriptions, quarantine_customers, quarantine_feedbacks,
    quarantine_subscriptions,
)
from recurra.session import default_warehouse
from recurra.sources import land_csv, read_table, replace_table, write_table


@dataclass
class RefreshResult:
    tables: DataFrame       # (table_name, row_count) of every table written
    gate: DataFrame         # failed fail-severity checks; empty when all passed


def daily_full_refresh(spark: SparkSession, source_dir: str, warehouse: str,
                       ctx: RunContext = RunContext(), strict: bool = False) -> RefreshResult:
    """Load and check the three bronze tables, then rebuild every silver and gold table (and the
    quarantine tables), each replaced whole. Failed checks are reported and do not stop the run,
    since the cleaning deals with missing keys and invalid revenue; with strict they end it after
    bronze with a QualityGateError, and earlier silver and gold tables stay. Every step reads tables
    written by an earlier step, never the one it writes, so a rerun or a restart after a stop
    rebuilds identical tables from the sources."""
    written: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        written[name] = replace_table(df, warehouse, name)
        return written[name]

    loads = {e: load_bronze(spark, source_dir, e, warehouse, ctx) for e in TABLE_NAMES}
    written.update({f"bronze_{e}": load.table for e, load in loads.items()})
    report = replace_table(stack([load.report for load in loads.values()]), warehouse, "quality_report")
    gate = replace_table(failed_checks(report), warehouse, "quality_gate")
    if strict:
        enforce_gate(gate)

    b = {e: load.table for e, load in loads.items()}
    c = store("silver_customers", clean_customers(b["customers"], ctx))
    s = store("silver_subscriptions", clean_subscriptions(b["subscriptions"], ctx))
    f = store("silver_feedbacks", clean_feedbacks(b["feedbacks"], ctx))
    write_table(quarantine_customers(b["customers"]), warehouse, "quarantine_customers")
    write_table(quarantine_subscriptions(b["subscriptions"]), warehouse, "quarantine_subscriptions")
    write_table(quarantine_feedbacks(b["feedbacks"]), warehouse, "quarantine_feedbacks")
    wide = store("gold_customer_subscription", customer_subscription_wide(s, c, ctx))
    generated = ntz_lit(ctx.now).alias("_gold_generated_at")
    store("gold_mrr_by_dimension", mrr_by_dimension(wide).select("*", generated))
    store("gold_churn_analysis", churn_by_dimension(wide).select("*", generated))
    store("gold_feedback_metrics", feedback_kpis_by_dimension(f, c).select("*", generated))

    counts = stack([df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, df in written.items()])
    log = replace_table(counts.select("table_name", "row_count", F.lit(ctx.run_id).alias("run_id"), ntz_lit(ctx.now).alias("run_at")),
                        warehouse, "refresh_log")
    return RefreshResult(tables=log.select("table_name", "row_count"), gate=gate)


def daily_full_refresh_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                           warehouse: str | None = None, strict: bool = False) -> DataFrame:
    """Run the daily refresh and return (table_name, row_count) of the ten tables written."""
    return daily_full_refresh(spark, source_dir, warehouse or default_warehouse(spark), ctx, strict).tables


def csv_refresh(spark: SparkSession, csv_dir: str, warehouse: str, ctx: RunContext = RunContext(),
                strict: bool = False) -> DataFrame:
    """The daily refresh from a folder of CSV extracts alone. Returns every KPI of the gold tables,
    one row for each table_name, dimension, dimension_value and measure."""
    daily_full_refresh(spark, land_csv(spark, csv_dir, f"{warehouse.rstrip('/')}/landing"), warehouse, ctx, strict)
    return stack([kpi_rows(read_table(spark, warehouse, name), name) for name in KPI_TABLES])
