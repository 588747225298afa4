"""Continuous feedback jobs.

The feed is the feedback landing folder read as a file stream: each landed file is new
input, in arrival order. Every job keeps its progress in a checkpoint folder under the
shared state root, so a restart neither loses nor repeats rows. Batches append their own rows
to plain Parquet tables, and readers take the latest version of each key, so a repeated batch
changes nothing and no batch rewrites what earlier ones stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurra.context import RunContext
from recurra.functions import normalize_category, null_if_token, pct, r2, read_timestamp, whole_days_between
from recurra.operators import keep_latest
from recurra.plans.gold import feedback_kpis_by_dimension
from recurra.plans.silver import CLEANING, clean_customers, feedbacks_at
from recurra.session import source_state
from recurra.sources import read_landing, read_table, to_bronze, write_table

FEEDBACK_LANDING_SCHEMA = (
    "feedback_id string, customer_id string, type string, channel string, sentiment string, message string, "
    "created_at string, nps_score string, resolved string, src_file string, line_no bigint, landed_at timestamp_ntz")


def read_feedback_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feedback landing feed as a stream of landing rows (path: folder or glob)."""
    reader = spark.readStream.schema(FEEDBACK_LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_glob(source_dir: str, table: str = "feedback_entries") -> str:
    """Stream path of a landing table stored under source_dir (a file or a folder)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet*"


def _run(query_builder, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- maintained clean feedback

def load_feedback(batch: DataFrame, root: str) -> None:
    """Append the latest version of each feedback id in a batch of landing rows to the changes under
    root. A batch that is repeated after a stop appends the same rows again, which changes nothing."""
    CLEANING["feedbacks"].latest(to_bronze(batch, "feedbacks")).write.mode("append").parquet(root)


def read_feedback(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """The clean feedback table as streamed so far: the latest version of each id in source order,
    whatever the arrival order, without those whose latest version has no customer."""
    return feedbacks_at(keep_latest(spark.read.parquet(root), ["feedback_id"]), ctx)


def feedback_dedup_stream(stream: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the changes under root current from the feed; read_feedback gives the clean table. Each
    batch writes its own rows only."""
    return _run(stream.writeStream.foreachBatch(lambda batch, _: load_feedback(batch, root)), checkpoint, trigger_once)


def read_feedback_kpis(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """KPIs by channel, type, plan and segment of the feedback streamed so far."""
    return feedback_kpis_by_dimension(read_feedback(spark, root), customers)


# ---------------------------------------------------------------- running counts

def feedback_daily_counts_stream(stream: DataFrame, root: str, checkpoint: str,
                                 trigger_once: bool = True) -> StreamingQuery:
    """Running count of distinct source lines per (day written, channel). Redelivered
    copies are dropped by line identity; late lines update their day however late they
    arrive. The count table is small (days x channels), so each batch stores it whole."""
    lines = stream.dropDuplicates(["src_file", "line_no"])
    counts = lines.select(
        read_timestamp(to_bronze_value("created_at")).cast("date").alias("day"),
        normalize_category(to_bronze_value("channel")).alias("channel"),
    ).groupBy("day", "channel").agg(F.count("*").cast("long").alias("entries"))

    def store(batch: DataFrame, _: int) -> None:
        write_table(batch, root, "daily_counts")

    return _run(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint, trigger_once)


def to_bronze_value(c: str):
    """A landing column with null tokens made null, as bronze reads it."""
    return null_if_token(F.col(c))


# ---------------------------------------------------------------- late arrivals

LATE_SCHEMA = ("src_file string, line_no bigint, feedback_id string, created_at timestamp_ntz, "
               "landed_at timestamp_ntz, lateness_days bigint")


def late_lines(rows: DataFrame, late_days: int) -> DataFrame:
    """Rows whose created_at reads and is earlier than landed_at minus late_days days."""
    created = read_timestamp(to_bronze_value("created_at"))
    landed = F.col("landed_at").cast("timestamp_ntz")
    late = rows.where(created.isNotNull() & (created < landed - F.make_interval(days=F.lit(late_days))))
    return late.select("src_file", "line_no", to_bronze_value("feedback_id").alias("feedback_id"),
                       created.alias("created_at"), landed.alias("landed_at"),
                       whole_days_between(created, landed).alias("lateness_days"))


def late_feedback_stream(stream: DataFrame, late_root: str, feedback_root: str, checkpoint: str,
                         late_days: int = 7, trigger_once: bool = True) -> StreamingQuery:
    """Append lines that land more than late_days after they were written to a side table, and pass
    every line on unchanged to the regular feedback load."""
    def route(batch: DataFrame, _: int) -> None:
        load_feedback(batch, feedback_root)
        late_lines(batch, late_days).write.mode("append").parquet(late_root)

    return _run(stream.writeStream.foreachBatch(route), checkpoint, trigger_once)


def read_late_feedback(spark: SparkSession, late_root: str) -> DataFrame:
    """Every late line routed so far, once."""
    return spark.read.schema(LATE_SCHEMA).parquet(late_root).dropDuplicates(["src_file", "line_no"])


# ---------------------------------------------------------------- complaint spikes

ALERT_THRESHOLD = 3
ALERT_WINDOW = "1 day"


def complaint_alerts(stream: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Streaming count of distinct complaints per customer and day written; rows at or
    above threshold are alerts. Each feedback id counts once. Dates are what customers wrote, some
    of them in the future, so no date closes an earlier day: late complaints still count."""
    created = read_timestamp(to_bronze_value("created_at")).cast("timestamp")
    complaints = (stream.select(to_bronze_value("feedback_id").alias("feedback_id"),
                                to_bronze_value("customer_id").alias("customer_id"),
                                normalize_category(to_bronze_value("type")).alias("type"),
                                created.alias("event_time"))
                  .where((F.col("type") == "complaint") & F.col("event_time").isNotNull()
                         & F.col("feedback_id").isNotNull() & F.col("customer_id").isNotNull())
                  .dropDuplicates(["feedback_id"]))
    counts = complaints.groupBy(F.window("event_time", ALERT_WINDOW).alias("w"), "customer_id").agg(
        F.count("*").cast("long").alias("complaints"))
    return counts.select(F.col("w.start").cast("date").alias("day"), "customer_id", "complaints").where(
        F.col("complaints") >= threshold)


def complaint_alerts_stream(stream: DataFrame, root: str, checkpoint: str, threshold: int = ALERT_THRESHOLD,
                            trigger_once: bool = True) -> StreamingQuery:
    """Write complaint-spike alerts as they cross the threshold (update mode: an alert
    appears in the batch that crosses it and is updated while its day stays open)."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(root)

    return _run(complaint_alerts(stream, threshold).writeStream.outputMode("update").foreachBatch(store),
                checkpoint, trigger_once)


ALERT_SCHEMA = "day date, customer_id string, complaints long, batch long"


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts: the latest count written for each (day, customer)."""
    a = spark.read.schema(ALERT_SCHEMA).parquet(root)
    w = F.max(F.struct("batch", "complaints")).alias("m")
    return a.groupBy("day", "customer_id").agg(w).select("day", "customer_id", F.col("m.complaints").alias("complaints"))


# ---------------------------------------------------------------- complaint shares by segment and plan

# Percent of a day's feedback that may be complaints, by plan.
SHARE_LIMITS = {"starter": 30, "growth": 25, "enterprise": 20}
OTHER_LIMIT = 25
LEAST_ENTRIES = 20


def complaint_share_alerts(feedbacks: DataFrame, customers: DataFrame, limits: dict[str, float] = SHARE_LIMITS, other: float = OTHER_LIMIT,
                           least: int = LEAST_ENTRIES) -> DataFrame:
    """Days on which complaints made up more of a segment's and plan's feedback than the plan's limit
    allows, of at least so many entries. Feedback counts for the day it was written and meets the
    customers as one row for each customer and day."""
    counts = feedbacks.where(F.col("created_at").isNotNull()).groupBy("customer_id", F.col("created_at").cast("date").alias("day")).agg(
        F.count("*").alias("entries"), F.count_if(F.col("type") == "complaint").alias("complaints"))
    groups = counts.join(customers.select("customer_id", "segment", "plan"), "customer_id").groupBy("day", "segment", "plan").agg(
        F.sum("entries").alias("entries"), F.sum("complaints").alias("complaints"))
    limit = F.coalesce(*[F.when(F.col("plan") == plan, F.lit(float(x))) for plan, x in limits.items()], F.lit(float(other)))
    return groups.where((F.col("entries") >= least) & (F.col("complaints") * 100 > limit * F.col("entries"))).withColumn(
        "complaint_pct", r2(pct("complaints", "entries")))


def complaint_share_alerts_stream(stream: DataFrame, customers: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the table `alerts` under root current from the feed. After each batch it holds the alerts of
    all feedback so far, so late and corrected entries also withdraw alerts. Entries are appended; only
    the columns that the counts need are read again."""
    def update(batch: DataFrame, _: int) -> None:
        load_feedback(batch, f"{root}/changes")
        write_table(complaint_share_alerts(read_feedback(batch.sparkSession, f"{root}/changes"), customers), root, "alerts")

    return _run(stream.writeStream.foreachBatch(update), checkpoint, trigger_once)


# ---------------------------------------------------------------- jobs over the landing folder

def _drain(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def feedback_dedup_stream_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Stream what is new in the feed into the maintained clean table; return the table."""
    base = source_state(spark, source_dir, "feedback_dedup")
    _drain(feedback_dedup_stream(read_feedback_stream(spark, landing_glob(source_dir)), f"{base}/changes", f"{base}/progress"))
    return read_feedback(spark, f"{base}/changes", ctx)


def feedback_daily_counts_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries per day written and channel, after what is new in the feed."""
    base = source_state(spark, source_dir, "feedback_daily_counts")
    _drain(feedback_daily_counts_stream(read_feedback_stream(spark, landing_glob(source_dir)), base, f"{base}/progress"))
    return read_table(spark, base, "daily_counts")


def feedback_kpis_stream_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Feedback KPIs after what is new in the feed."""
    base = source_state(spark, source_dir, "feedback_kpis")
    customers = clean_customers(to_bronze(read_landing(spark, source_dir, "customers"), "customers"), ctx)
    _drain(feedback_dedup_stream(read_feedback_stream(spark, landing_glob(source_dir)), f"{base}/changes", f"{base}/progress"))
    return read_feedback_kpis(spark, f"{base}/changes", customers)


def late_feedback_stream_job(spark: SparkSession, source_dir: str, late_days: int = 7) -> DataFrame:
    """Late lines of the feed so far."""
    base = source_state(spark, source_dir, f"late_feedback_{late_days}")
    _drain(late_feedback_stream(read_feedback_stream(spark, landing_glob(source_dir)), f"{base}/late", f"{base}/changes", f"{base}/progress", late_days))
    return read_late_feedback(spark, f"{base}/late")


def complaint_alerts_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current complaint alerts of the feed so far."""
    base = source_state(spark, source_dir, "complaint_alerts")
    _drain(complaint_alerts_stream(read_feedback_stream(spark, landing_glob(source_dir)), f"{base}/alerts", f"{base}/progress"))
    return read_alerts(spark, f"{base}/alerts")


def complaint_share_alerts_stream_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Days of too many complaints by segment and plan, after what is new in the feed."""
    base = source_state(spark, source_dir, "complaint_shares")
    customers = clean_customers(to_bronze(read_landing(spark, source_dir, "customers"), "customers"), ctx)
    _drain(complaint_share_alerts_stream(read_feedback_stream(spark, landing_glob(source_dir)), customers, base, f"{base}/progress"))
    return read_table(spark, base, "alerts")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _reference_sql():
    from recurra.plans import duck
    created = duck.ts(duck.tok("created_at"))
    daily = (f"SELECT {created}::DATE AS day, {duck.norm(duck.tok('channel'))} AS channel, count(*)::BIGINT AS entries "
             f"FROM (SELECT DISTINCT ON (src_file, line_no) * FROM feedback_entries) GROUP BY 1, 2")
    late = (f"SELECT src_file, line_no, {duck.tok('feedback_id')} AS feedback_id, {created} AS created_at, "
            f"CAST(landed_at AS TIMESTAMP) AS landed_at, {duck.days(created, 'CAST(landed_at AS TIMESTAMP)')} AS lateness_days "
            f"FROM (SELECT DISTINCT ON (src_file, line_no) * FROM feedback_entries) "
            f"WHERE {created} < CAST(landed_at AS TIMESTAMP) - INTERVAL 7 DAY")
    return daily, late


FEEDBACK_DAILY_COUNTS_SQL, LATE_FEEDBACK_SQL = _reference_sql()
