"""Silver layer: one current, typed row per business key.

Cleaning follows a fixed step order per entity, because the order decides which rows
survive: subscriptions drop rows without a customer BEFORE deduplication, feedback AFTER
it; the revenue filter follows deduplication, so an unreadable latest version removes its
subscription even when an earlier version was valid.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import (
    canonical_subscription_id, normalize_category, read_number, read_timestamp, read_truthy, whole_days_between,
)
from recurra.operators import (
    SOURCE_ORDER, drop_null_keys, fill_and_upper, flag_active, keep_latest, keep_valid_amounts, null_out_of_range, stamp_layer,
)
from recurra.plans import duck
from recurra.session import default_warehouse
from recurra.sources import read_landing, replace_table, to_bronze


STAMPS = ("_ingested_at", "_processed_at")


# ---------------------------------------------------------------- customers

def customer_versions(bronze: DataFrame) -> DataFrame:
    """Rows with a customer_id (exact text)."""
    return drop_null_keys(bronze, ["customer_id"])


def type_customers(rows: DataFrame, keep=SOURCE_ORDER) -> DataFrame:
    """Categories normalised, created_at typed, missing country 'UNKNOWN' and upper-cased."""
    df = fill_and_upper(rows.withColumn("created_at", read_timestamp("created_at")), "country", "unknown")
    return df.select("customer_id", "name", "email", *[normalize_category(c).alias(c) for c in ("plan", "segment", "status")],
                     "created_at", "country", *keep)


def customers_at(typed: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Current typed rows as the silver table of a run: customer_age_days at as_of midnight."""
    df = typed.select("customer_id", "name", "email", "plan", "segment", "status", "created_at", "country",
                      whole_days_between("created_at", ctx.as_of).alias("customer_age_days"), "_source_file")
    return stamp_layer(df, STAMPS, ctx.now)


# ---------------------------------------------------------------- subscriptions

def subscription_versions(bronze: DataFrame) -> DataFrame:
    """Rows with a customer, keyed by canonical subscription id (null ids stay null)."""
    return (drop_null_keys(bronze, ["customer_id"])
            .withColumn("subscription_id", canonical_subscription_id("subscription_id")))


def type_subscriptions(rows: DataFrame, keep=SOURCE_ORDER) -> DataFrame:
    """Categories normalised, dates and mrr typed."""
    return rows.select(
        "subscription_id", "customer_id", normalize_category("plan").alias("plan"),
        normalize_category("status").alias("status"), read_number("mrr").alias("mrr"),
        read_timestamp("start_date").alias("start_date"), read_timestamp("end_date").alias("end_date"),
        normalize_category("billing_cycle").alias("billing_cycle"), *keep)


def subscriptions_at(typed: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Current typed rows as the silver table of a run: rows with unreadable or negative mrr
    dropped, is_active and age added."""
    df = flag_active(typed, ctx.as_of).withColumn("subscription_age_days", whole_days_between("start_date", ctx.as_of))
    df = df.select("subscription_id", "customer_id", "plan", "status", "mrr", "start_date", "end_date",
                   "billing_cycle", "is_active", "subscription_age_days", "_source_file")
    return keep_valid_amounts(stamp_layer(df, STAMPS, ctx.now), "mrr")


# ---------------------------------------------------------------- feedback

def feedback_versions(bronze: DataFrame) -> DataFrame:
    """Rows with a feedback_id."""
    return drop_null_keys(bronze, ["feedback_id"])


def type_feedbacks(rows: DataFrame, keep=SOURCE_ORDER) -> DataFrame:
    """Categories normalised, created_at and nps_score typed, out-of-range scores nulled on the nps
    channel only, resolved as a non-null boolean."""
    df = rows.select(
        "feedback_id", "customer_id", normalize_category("type").alias("type"),
        normalize_category("channel").alias("channel"), normalize_category("sentiment").alias("sentiment"),
        "message", read_timestamp("created_at").alias("created_at"), read_number("nps_score").alias("nps_score"),
        read_truthy("resolved").alias("resolved"), *keep)
    return null_out_of_range(df, "nps_score", 0, 10, F.col("channel") == "nps")


def feedbacks_at(typed: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Current typed rows as the silver table of a run: rows without customer dropped."""
    return stamp_layer(drop_null_keys(typed, ["customer_id"]), STAMPS, ctx.now, drop=["_line_no"])


# ---------------------------------------------------------------- cleaning as a whole

@dataclass(frozen=True)
class Cleaning:
    """The steps from bronze to silver: which rows are versions of a key, how a version is typed, and
    what the current versions become on the day of a run. Only the last step depends on that day."""

    key: str
    versions: Callable[[DataFrame], DataFrame]
    typed: Callable[..., DataFrame]     # rows, and the columns to keep beside the typed ones
    at: Callable[[DataFrame, RunContext], DataFrame]

    def latest(self, bronze: DataFrame) -> DataFrame:
        """The latest version of each key, typed."""
        return self.typed(keep_latest(self.versions(bronze), [self.key]))


CLEANING = {
    "customers": Cleaning("customer_id", customer_versions, type_customers, customers_at),
    "subscriptions": Cleaning("subscription_id", subscription_versions, type_subscriptions, subscriptions_at),
    "feedbacks": Cleaning("feedback_id", feedback_versions, type_feedbacks, feedbacks_at),
}


def clean_customers(bronze: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Latest row per customer_id (exact text), categories normalised, created_at typed,
    missing country 'UNKNOWN' and upper-cased, customer_age_days at as_of midnight."""
    return customers_at(CLEANING["customers"].latest(bronze), ctx)


def clean_subscriptions(bronze: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Canonical ids, latest version per id, categories normalised, dates and mrr typed,
    rows with unreadable or negative mrr dropped, is_active and age added."""
    return subscriptions_at(CLEANING["subscriptions"].latest(bronze), ctx)


def clean_feedbacks(bronze: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Latest row per feedback_id, then rows without customer dropped; categories
    normalised, created_at and nps_score typed, out-of-range scores nulled on the nps
    channel only, resolved as a non-null boolean."""
    return feedbacks_at(CLEANING["feedbacks"].latest(bronze), ctx)


# ---------------------------------------------------------------- audits of the cleaning

def canonical_subscription_ids(bronze: DataFrame) -> DataFrame:
    """Each distinct raw subscription id spelling with its canonical form."""
    ids = bronze.where(F.col("subscription_id").isNotNull()).select(F.col("subscription_id").alias("raw_id")).distinct()
    return ids.select("raw_id", canonical_subscription_id("raw_id").alias("canonical_id"))


def _quarantined(bronze: DataFrame, latest: DataFrame, id_col: str, missing_col: str, missing: str, fault) -> DataFrame:
    """Distinct source lines that the cleaning drops. A line without missing_col has the reason
    `missing`; one that is not the latest of its key is superseded; a latest one has the reason that
    `fault` gives, and stays out when that is null. The join is on the line's identity, which no
    two lines share, so a key with many versions never gathers in one task."""
    winners = latest.select("_source_file", "_line_no", F.lit(True).alias("__latest"), fault.alias("__fault"))
    lines = bronze.select("_source_file", "_line_no", id_col, F.col(missing_col).isNull().alias("__missing")).distinct()
    reason = (F.when(F.col("__missing"), F.lit(missing)).when(F.col("__latest").isNull(), F.lit("superseded"))
              .otherwise(F.col("__fault")))
    return lines.join(winners, ["_source_file", "_line_no"], "left").select(
        F.col("_source_file").alias("src_file"), F.col("_line_no").alias("line_no"), id_col, reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def quarantine_customers(bronze: DataFrame) -> DataFrame:
    """Every distinct source line that does not reach clean_customers, with the reason:
    missing_customer_id or superseded. No other defect keeps a customer out."""
    latest = keep_latest(drop_null_keys(bronze, ["customer_id"]), ["customer_id"])
    return _quarantined(bronze, latest, "customer_id", "customer_id", "missing_customer_id", F.lit(None).cast("string"))


def quarantine_subscriptions(bronze: DataFrame) -> DataFrame:
    """Every distinct source line that does not reach clean_subscriptions, with the first
    reason: missing_customer, superseded (a later line has the same canonical id) or
    invalid_mrr (latest version, but mrr unreadable or negative)."""
    mrr = read_number("mrr")
    return _quarantined(bronze, keep_latest(subscription_versions(bronze), ["subscription_id"]), "subscription_id",
                        "customer_id", "missing_customer", F.when(mrr.isNull() | (mrr < 0), "invalid_mrr"))


def quarantine_feedbacks(bronze: DataFrame) -> DataFrame:
    """Every distinct source line that does not reach clean_feedbacks, with the first
    reason: missing_feedback_id, superseded or missing_customer."""
    latest = keep_latest(drop_null_keys(bronze, ["feedback_id"]), ["feedback_id"])
    return _quarantined(bronze, latest, "feedback_id", "feedback_id", "missing_feedback_id",
                        F.when(F.col("customer_id").isNull(), "missing_customer"))


def row_count_audit(customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame,
                    ctx: RunContext = RunContext()) -> DataFrame:
    """Per entity: source rows, rows without key, superseded rows, invalid rows, clean rows
    (and active subscriptions). Two aggregations per entity: one over the bronze rows
    (rows, rows with a key, distinct keys with null ids as one key) and one over the cleaned
    table. No row moves to the driver."""
    def source_counts(entity: str, df: DataFrame, has_key, key) -> DataFrame:
        keyed_key = F.when(has_key, key)
        null_key_group = F.max(F.when(has_key & key.isNull(), 1).otherwise(0))
        return df.agg(
            F.count("*").alias("source"), F.count_if(has_key).alias("with_key"),
            (F.count_distinct(keyed_key) + null_key_group).alias("keys"),
        ).select(F.lit(entity).alias("entity"), "*", F.lit(0).alias("clean"), F.lit(0).alias("active"))

    def clean_counts(entity: str, df: DataFrame, active=None) -> DataFrame:
        return df.agg(F.count("*").alias("clean"), (F.count_if(active) if active is not None else F.lit(0)).alias("active")).select(
            F.lit(entity).alias("entity"), F.lit(0).alias("source"), F.lit(0).alias("with_key"), F.lit(0).alias("keys"),
            "clean", "active")

    parts = [
        source_counts("customers", customers, F.col("customer_id").isNotNull(), F.col("customer_id")),
        clean_counts("customers", clean_customers(customers, ctx)),
        source_counts("subscriptions", subscriptions, F.col("customer_id").isNotNull(),
                      canonical_subscription_id("subscription_id")),
        clean_counts("subscriptions", clean_subscriptions(subscriptions, ctx), F.col("is_active")),
        source_counts("feedbacks", feedbacks, F.col("feedback_id").isNotNull(), F.col("feedback_id")),
        clean_counts("feedbacks", clean_feedbacks(feedbacks, ctx)),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    cols = ("source", "with_key", "keys", "clean", "active")
    t = u.groupBy("entity").agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    return t.select(
        "entity", F.col("source").alias("source_rows"),
        (F.col("source") - F.col("with_key")).alias("null_key_rows"),
        (F.col("with_key") - F.col("keys")).alias("superseded_rows"),
        (F.col("keys") - F.col("clean")).alias("invalid_rows"),
        F.col("clean").alias("clean_rows"),
        F.when(F.col("entity") == "subscriptions", F.col("active")).alias("active_rows"),
    )


# ---------------------------------------------------------------- jobs over the landing folder

def bronze_rows(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return to_bronze(read_landing(spark, source_dir, entity), entity)


def keep_table(rows: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Replace a table of the warehouse (the session's own by default) by these rows and return it as stored."""
    return replace_table(rows, warehouse or default_warehouse(rows.sparkSession), name)


def clean_customers_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored silver customers from the landing folder."""
    return keep_table(clean_customers(bronze_rows(spark, source_dir, "customers"), ctx), "silver_customers", warehouse)


def clean_subscriptions_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored silver subscriptions from the landing folder."""
    return keep_table(clean_subscriptions(bronze_rows(spark, source_dir, "subscriptions"), ctx), "silver_subscriptions", warehouse)


def clean_feedbacks_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(), warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored silver feedback from the landing folder."""
    return keep_table(clean_feedbacks(bronze_rows(spark, source_dir, "feedbacks"), ctx), "silver_feedbacks", warehouse)


def canonical_subscription_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw subscription id spellings and the canonical key deduplication uses."""
    return canonical_subscription_ids(bronze_rows(spark, source_dir, "subscriptions"))


def quarantine_customers_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the customer source lines that the cleaning drops, with the reason."""
    return keep_table(quarantine_customers(bronze_rows(spark, source_dir, "customers")), "quarantine_customers", warehouse)


def quarantine_subscriptions_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the subscription source lines that the cleaning drops, with the reason."""
    return keep_table(quarantine_subscriptions(bronze_rows(spark, source_dir, "subscriptions")), "quarantine_subscriptions", warehouse)


def quarantine_feedbacks_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the feedback source lines that the cleaning drops, with the reason."""
    return keep_table(quarantine_feedbacks(bronze_rows(spark, source_dir, "feedbacks")), "quarantine_feedbacks", warehouse)


def row_count_audit_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Where every source row went, per entity."""
    return row_count_audit(*(bronze_rows(spark, source_dir, e) for e in ("customers", "subscriptions", "feedbacks")), ctx)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STAMP_SQL = f"{duck.NOW} AS _ingested_at, {duck.NOW} AS _processed_at"

CLEAN_CUSTOMERS_CTE = f"""
SELECT customer_id, name, email, {duck.norm('plan')} AS plan, {duck.norm('segment')} AS segment,
       {duck.norm('status')} AS status, {duck.ts('created_at')} AS created_at,
       upper({duck.strip("coalesce(country, 'unknown')")}) AS country,
       {duck.days(duck.ts('created_at'))} AS customer_age_days, _source_file, {_STAMP_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _source_file DESC, _line_no DESC) AS rn
      FROM ({duck.bronze('customers')}) WHERE customer_id IS NOT NULL)
WHERE rn = 1"""

CLEAN_SUBSCRIPTIONS_CTE = f"""
SELECT * FROM (
  SELECT subscription_id, customer_id, {duck.norm('plan')} AS plan, {duck.norm('status')} AS status,
         {duck.num('mrr')} AS mrr, {duck.ts('start_date')} AS start_date, {duck.ts('end_date')} AS end_date,
         {duck.norm('billing_cycle')} AS billing_cycle,
         coalesce({duck.norm('status')} = 'active', false)
           AND coalesce({duck.ts('end_date')} IS NULL OR {duck.ts('end_date')} > {duck.AS_OF}, false) AS is_active,
         {duck.days(duck.ts('start_date'))} AS subscription_age_days, _source_file, {_STAMP_SQL}
  FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY _source_file DESC, _line_no DESC) AS rn
        FROM (SELECT * REPLACE ({duck.canon('subscription_id')} AS subscription_id)
              FROM ({duck.bronze('subscriptions')}) WHERE customer_id IS NOT NULL))
  WHERE rn = 1)
WHERE mrr IS NOT NULL AND mrr >= 0"""

CLEAN_FEEDBACKS_CTE = f"""
SELECT feedback_id, customer_id, {duck.norm('type')} AS type, {duck.norm('channel')} AS channel,
       {duck.norm('sentiment')} AS sentiment, message, {duck.ts('created_at')} AS created_at,
       CASE WHEN {duck.norm('channel')} = 'nps' AND NOT ({duck.num('nps_score')} BETWEEN 0 AND 10) THEN NULL
            ELSE {duck.num('nps_score')} END AS nps_score,
       {duck.truthy('resolved')} AS resolved, _source_file, {_STAMP_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY feedback_id ORDER BY _source_file DESC, _line_no DESC) AS rn
      FROM ({duck.bronze('feedbacks')}) WHERE feedback_id IS NOT NULL)
WHERE rn = 1 AND customer_id IS NOT NULL"""

CLEAN_CUSTOMERS_SQL = f"SELECT * FROM ({CLEAN_CUSTOMERS_CTE})"
CLEAN_SUBSCRIPTIONS_SQL = f"SELECT * FROM ({CLEAN_SUBSCRIPTIONS_CTE})"
CLEAN_FEEDBACKS_SQL = f"SELECT * FROM ({CLEAN_FEEDBACKS_CTE})"

CANONICAL_SUBSCRIPTION_IDS_SQL = f"""
SELECT raw_id, {duck.canon('raw_id')} AS canonical_id
FROM (SELECT DISTINCT subscription_id AS raw_id FROM ({duck.bronze('subscriptions')}) WHERE subscription_id IS NOT NULL)"""

QUARANTINE_CUSTOMERS_SQL = f"""
SELECT DISTINCT _source_file AS src_file, _line_no AS line_no, customer_id,
       CASE WHEN customer_id IS NULL THEN 'missing_customer_id' ELSE 'superseded' END AS reason
FROM (SELECT *, (_source_file, _line_no) = max((_source_file, _line_no)) OVER (PARTITION BY customer_id) AS latest
      FROM ({duck.bronze('customers')}))
WHERE customer_id IS NULL OR NOT latest"""

QUARANTINE_SUBSCRIPTIONS_SQL = f"""
WITH b AS ({duck.bronze('subscriptions')}),
v AS (SELECT *, {duck.canon('subscription_id')} AS canon FROM b WHERE customer_id IS NOT NULL),
m AS (SELECT *, (_source_file, _line_no) = max((_source_file, _line_no)) OVER (PARTITION BY canon) AS latest FROM v)
SELECT DISTINCT _source_file AS src_file, _line_no AS line_no, subscription_id, reason FROM (
  SELECT _source_file, _line_no, subscription_id, 'missing_customer' AS reason FROM b WHERE customer_id IS NULL
  UNION ALL
  SELECT _source_file, _line_no, subscription_id, CASE WHEN NOT latest THEN 'superseded' ELSE 'invalid_mrr' END
  FROM m WHERE NOT latest OR {duck.num('mrr')} IS NULL OR {duck.num('mrr')} < 0)"""

QUARANTINE_FEEDBACKS_SQL = f"""
WITH b AS ({duck.bronze('feedbacks')}),
m AS (SELECT *, (_source_file, _line_no) = max((_source_file, _line_no)) OVER (PARTITION BY feedback_id) AS latest
      FROM b WHERE feedback_id IS NOT NULL)
SELECT DISTINCT _source_file AS src_file, _line_no AS line_no, feedback_id, reason FROM (
  SELECT _source_file, _line_no, feedback_id, 'missing_feedback_id' AS reason FROM b WHERE feedback_id IS NULL
  UNION ALL
  SELECT _source_file, _line_no, feedback_id, CASE WHEN NOT latest THEN 'superseded' ELSE 'missing_customer' END
  FROM m WHERE NOT latest OR customer_id IS NULL)"""

ROW_COUNT_AUDIT_SQL = f"""
WITH c AS ({duck.bronze('customers')}), s AS ({duck.bronze('subscriptions')}), f AS ({duck.bronze('feedbacks')}),
sk AS (SELECT {duck.canon('subscription_id')} AS canon FROM s WHERE customer_id IS NOT NULL),
cs AS ({CLEAN_SUBSCRIPTIONS_CTE})
SELECT 'customers' AS entity, (SELECT count(*) FROM c)::BIGINT AS source_rows,
       (SELECT count(*) FROM c WHERE customer_id IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) - count(DISTINCT customer_id) FROM c WHERE customer_id IS NOT NULL)::BIGINT AS superseded_rows,
       0::BIGINT AS invalid_rows, (SELECT count(DISTINCT customer_id) FROM c)::BIGINT AS clean_rows,
       NULL::BIGINT AS active_rows
UNION ALL
SELECT 'subscriptions', (SELECT count(*) FROM s)::BIGINT, (SELECT count(*) FROM s WHERE customer_id IS NULL)::BIGINT,
       (SELECT count(*) - (count(DISTINCT canon) + max(CASE WHEN canon IS NULL THEN 1 ELSE 0 END)) FROM sk)::BIGINT,
       (SELECT count(DISTINCT canon) + max(CASE WHEN canon IS NULL THEN 1 ELSE 0 END) FROM sk)::BIGINT - (SELECT count(*) FROM cs)::BIGINT,
       (SELECT count(*) FROM cs)::BIGINT, (SELECT count(*) FILTER (WHERE is_active) FROM cs)::BIGINT
UNION ALL
SELECT 'feedbacks', (SELECT count(*) FROM f)::BIGINT, (SELECT count(*) FROM f WHERE feedback_id IS NULL)::BIGINT,
       (SELECT count(*) - count(DISTINCT feedback_id) FROM f WHERE feedback_id IS NOT NULL)::BIGINT,
       (SELECT count(*) FROM ({CLEAN_FEEDBACKS_CTE.replace('AND customer_id IS NOT NULL', '')}) WHERE customer_id IS NULL)::BIGINT,
       (SELECT count(*) FROM ({CLEAN_FEEDBACKS_CTE}))::BIGINT, NULL::BIGINT"""
