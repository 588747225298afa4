"""Tables kept current from newly landed files.

A load takes the listed files that no earlier load took, whatever their order. It appends the latest
version of each key among their lines to the silver changes, so a file with one line writes one row.
Readers find the latest version of each key by source order; that is the same row whichever load
brought it, so the result equals cleaning all files at once, and lines that are delivered again change
nothing. What depends on the day of a run (ages, active flags) is worked out when the table is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import ntz_lit
from recurra.operators import keep_latest, stack
from recurra.plans.gold import KPI_TABLES, churn_by_dimension, customer_subscription_wide, feedback_kpis_by_dimension, kpi_rows, mrr_by_dimension
from recurra.plans.quality import check_source_files, landing_lines
from recurra.plans.silver import CLEANING
from recurra.session import source_state
from recurra.sources import read_extract_files, read_landing, replace_table, to_bronze
from recurra.sources.tables import Loads


def _among(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of some files. File names sort by landing date, so the range of the names lets the scan
    skip what landed before."""
    first, last = files.agg(F.min("file_name"), F.max("file_name")).first()
    names = files.select(F.col("file_name").alias("src_file"))
    return lines.where(F.col("src_file").between(first, last)).join(names, "src_file", "left_semi")


def take_files(spark: SparkSession, source_dir: str, root: str, entities=tuple(CLEANING), check: bool = False,
               ctx: RunContext = RunContext()) -> None:
    """Load the newly listed files of the entities into bronze_<entity> and silver_<entity>_changes.
    With check, files that lack an expected column or hold no line are turned away: they are recorded
    with the reason, and none of their lines is loaded."""
    loads, load = Loads(spark, root), f"load-{uuid.uuid4().hex}"
    files = read_extract_files(spark, source_dir).where(F.col("entity").isin(*entities))
    taken = loads.recorded()
    new = files if taken is None else files.join(taken.select("file_name"), "file_name", "left_anti")
    if taken is not None and new.isEmpty():
        return
    reason = F.lit(None).cast("string")
    if check:
        new = check_source_files(new, _among(landing_lines(spark, source_dir), new))
        reason = (F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")))
                  .when(F.col("data_rows") == 0, "no data rows"))
    # Read once, so that every table gets the lines of the same files.
    judged = replace_table(new.select("file_name", "entity", reason.alias("reason"), ntz_lit(ctx.now).alias("taken_at")).dropDuplicates(["file_name"]), root, "judged_files")
    accepted = judged.where("reason IS NULL")
    for entity in entities:
        rows = _among(read_landing(spark, source_dir, entity), accepted).dropDuplicates(["src_file", "line_no"])
        loads.append(to_bronze(rows, entity, ctx.now, ctx.run_id), f"bronze_{entity}", load)
        loads.append(CLEANING[entity].latest(loads.of(f"bronze_{entity}", load)), f"silver_{entity}_changes", load)
    loads.record(judged, load)


def current_silver(spark: SparkSession, root: str, entity: str, ctx: RunContext = RunContext()) -> DataFrame:
    """The silver table of an entity after all loads so far."""
    cleaning = CLEANING[entity]
    return cleaning.at(keep_latest(Loads(spark, root).read(f"silver_{entity}_changes"), [cleaning.key]), ctx)


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that were turned away, with the reason."""
    return Loads(spark, root).recorded().where("reason IS NOT NULL").select("file_name", "entity", "reason", "taken_at")


def incremental_refresh(spark: SparkSession, source_dir: str, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Take new files, turn away incomplete ones, and bring the silver changes and the gold KPI tables up
    to date; the wide table is a join of two silver tables and is not stored again each day. Returns every KPI of the gold tables, one row for each table_name, dimension, dimension_value and measure."""
    take_files(spark, source_dir, root, check=True, ctx=ctx)
    c, s, f = (current_silver(spark, root, entity, ctx) for entity in ("customers", "subscriptions", "feedbacks"))
    wide = customer_subscription_wide(s, c, ctx)
    kpis = (mrr_by_dimension(wide), churn_by_dimension(wide), feedback_kpis_by_dimension(f, c))
    return stack([kpi_rows(replace_table(kpi, root, name), name) for name, kpi in zip(KPI_TABLES, kpis)])


def incremental_upsert(spark: SparkSession, source_dir: str, entity: str, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Take the entity's newly listed files, complete or not, and return its silver table."""
    take_files(spark, source_dir, root, (entity,), ctx=ctx)
    return current_silver(spark, root, entity, ctx)


def incremental_refresh_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), root: str | None = None) -> DataFrame:
    """The daily run over newly landed files; a later call goes on where the last one ended."""
    return incremental_refresh(spark, source_dir, root or source_state(spark, source_dir, "incremental"), ctx)


def incremental_customer_upsert_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), root: str | None = None) -> DataFrame:
    """Silver customers kept current from landed customer files."""
    return incremental_upsert(spark, source_dir, "customers", root or source_state(spark, source_dir, "customer_upserts"), ctx)


def incremental_subscription_upsert_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), root: str | None = None) -> DataFrame:
    """Silver subscriptions kept current from landed subscription files."""
    return incremental_upsert(spark, source_dir, "subscriptions", root or source_state(spark, source_dir, "subscription_upserts"), ctx)
