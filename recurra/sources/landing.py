"""The landing zone: raw extracts of customers, subscriptions and feedback.

Each extract row carries every business column as text exactly as sent, plus its source
file name (src_file) and data-line number in that file (line_no). Source order is
(src_file, line_no): file names sort by landing date and a later row of the same key
supersedes an earlier one. Redelivered files repeat their rows identically.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions.parse import ntz_lit
from recurra.functions.text import null_if_token


@dataclass(frozen=True)
class Entity:
    name: str                 # customers / subscriptions / feedbacks
    landing_table: str        # table name in the landing folder
    columns: tuple            # expected business columns, in header order
    required: tuple           # a null here fails the bronze load
    optional: tuple           # null counts reported for information
    domains: dict = field(default_factory=dict)   # column -> declared values (exact match)
    key: str = ""             # business key of the cleaned table
    categories: tuple = ()    # category columns normalised by cleaning


CUSTOMERS = Entity(
    name="customers",
    landing_table="crm_customers",
    columns=("customer_id", "name", "email", "plan", "segment", "status", "created_at", "country"),
    required=("customer_id", "name", "email", "plan", "segment", "status", "created_at"),
    optional=("country",),
    domains={"plan": ("growth", "starter", "enterprise"), "segment": ("Mid-Market", "SMB", "Enterprise")},
    key="customer_id",
    categories=("plan", "segment", "status"),
)

SUBSCRIPTIONS = Entity(
    name="subscriptions",
    landing_table="billing_subscriptions",
    columns=("subscription_id", "customer_id", "plan", "status", "mrr", "start_date", "end_date",
             "billing_cycle"),
    required=("subscription_id", "customer_id", "plan", "status", "mrr", "start_date", "billing_cycle"),
    optional=("end_date",),
    domains={"billing_cycle": ("monthly", "annual")},
    key="subscription_id",
    categories=("plan", "status", "billing_cycle"),
)

FEEDBACKS = Entity(
    name="feedbacks",
    landing_table="feedback_entries",
    columns=("feedback_id", "customer_id", "type", "channel", "sentiment", "message", "created_at",
             "nps_score", "resolved"),
    required=("feedback_id", "type", "channel", "sentiment", "message", "created_at"),
    optional=("customer_id", "nps_score", "resolved"),
    domains={
        "type": ("praise", "bug", "complaint", "feature_request", "support"),
        "channel": ("nps", "suporte", "formulario", "email", "plataforma"),
        "sentiment": ("positive", "negative", "neutral"),
    },
    key="feedback_id",
    categories=("type", "channel", "sentiment"),
)

ENTITIES = {e.name: e for e in (CUSTOMERS, SUBSCRIPTIONS, FEEDBACKS)}


def entity(name: str) -> Entity:
    return ENTITIES[name]


def read_landing(spark: SparkSession, source_dir: str, entity_name: str) -> DataFrame:
    """The landing table of an entity, as stored under source_dir (one Parquet table each)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{ENTITIES[entity_name].landing_table}.parquet")


def read_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing zone's file listing: file_name, entity, header, landed_at."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/extract_files.parquet")


def to_bronze(landing: DataFrame, entity_name: str, now: dt.datetime | None = None,
              run_id: str | None = None) -> DataFrame:
    """Bronze rows: every landing row kept (repeats included), business columns as text with
    null tokens made null and nothing else changed, plus lineage columns. A business column
    missing from the landing rows is null. now/run_id add _ingested_at/_dag_run_id."""
    ent = ENTITIES[entity_name]
    present = set(landing.columns)
    cols = [
        (null_if_token(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c)
        for c in ent.columns
    ]
    cols += [F.col("src_file").alias("_source_file"), F.col("line_no").cast("long").alias("_line_no")]
    if now is not None:
        cols.append(ntz_lit(now).alias("_ingested_at"))
    if run_id is not None:
        cols.append(F.lit(run_id).alias("_dag_run_id"))
    return landing.select(*cols)
