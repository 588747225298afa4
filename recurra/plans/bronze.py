"""Bronze loads: check the extract files, store every landing row as text with lineage,
then run the bronze checks on the stored table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.operators import preview_source
from recurra.plans import duck
from recurra.plans.quality import (
    landing_lines, bronze_checks, check_source_files, enforce_gate, failed_checks, mrr_profile, source_file_rows,
)
from recurra.session import default_warehouse
from recurra.sources import read_extract_files, read_landing, replace_table, to_bronze, write_table

PREVIEW_ROWS = 5


@dataclass
class BronzeLoad:
    table: DataFrame        # the stored bronze table, read back
    report: DataFrame       # quality report rows of this load, read back
    preview: DataFrame      # first rows of the source, for header and sample ids


def load_bronze(spark: SparkSession, source_dir: str, entity: str, warehouse: str,
                ctx: RunContext = RunContext(), strict: bool = False) -> BronzeLoad:
    """Check the entity's extract files, replace bronze_<entity> with every landing row
    (null tokens made null, lineage added), then check the stored table.

    The file checks and a preview of the source are stored before the rows are loaded; the report
    of all checks is stored as quality_report_<entity> afterwards, with the revenue profile of
    subscriptions beside it. With strict, raise QualityGateError at the end when a fail check failed."""
    files = read_extract_files(spark, source_dir).where(F.col("entity") == entity)
    lines = landing_lines(spark, source_dir).where(F.col("entity") == entity)
    file_checks = replace_table(source_file_rows(check_source_files(files, lines)), warehouse, f"file_checks_{entity}")
    landing = read_landing(spark, source_dir, entity)
    preview = replace_table(preview_source(landing, PREVIEW_ROWS), warehouse, f"source_preview_{entity}")
    table = replace_table(to_bronze(landing, entity, ctx.now, ctx.run_id), warehouse, f"bronze_{entity}")
    report = replace_table(file_checks.unionByName(bronze_checks(table, entity)), warehouse, f"quality_report_{entity}")
    if entity == "subscriptions":
        write_table(mrr_profile(table), warehouse, "mrr_profile")
    if strict:
        enforce_gate(failed_checks(report))
    return BronzeLoad(table=table, report=report, preview=preview)


def _load_job(entity: str):
    def job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
            warehouse: str | None = None, strict: bool = False) -> DataFrame:
        return load_bronze(spark, source_dir, entity, warehouse or default_warehouse(spark), ctx, strict).table
    job.__name__ = f"load_bronze_{entity}_job"
    job.__doc__ = f"Check the {entity} extracts, load bronze_{entity}, check it, and return the stored table."
    return job


load_bronze_customers_job = _load_job("customers")
load_bronze_subscriptions_job = _load_job("subscriptions")
load_bronze_feedbacks_job = _load_job("feedbacks")

LOAD_BRONZE_CUSTOMERS_SQL = duck.bronze("customers", lineage=True)
LOAD_BRONZE_SUBSCRIPTIONS_SQL = duck.bronze("subscriptions", lineage=True)
LOAD_BRONZE_FEEDBACKS_SQL = duck.bronze("feedbacks", lineage=True)
