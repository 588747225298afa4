"""Estimates that let someone act early: who is likely to leave, and how satisfied are those who gave no score."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import ntz_lit, r2
from recurra.functions.numeric import exact_sum
from recurra.operators.joins import shuffled_join
from recurra.plans.gold import silver_frames
from recurra.plans.models import churn_features, churn_pipeline, held_out
from recurra.plans.silver import bronze_rows, clean_customers, clean_feedbacks, clean_subscriptions, keep_table
from recurra.sources import read_extract_files

CUTOFF = dt.date(2024, 7, 1)
ENOUGH_SCORES = 20      # fewer scores than this say too little about feedback like them
MIDDLE_SCORE = 5.0      # where nobody gave a score


def known_frames(spark: SparkSession, source_dir: str, cutoff: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customers, subscriptions, feedbacks) as cleaning at cutoff made them: only from files that had landed."""
    landed = (read_extract_files(spark, source_dir).where(F.col("landed_at").cast("timestamp_ntz") < ntz_lit(cutoff))
              .select(F.col("file_name").alias("_source_file")))
    ctx = RunContext(as_of=cutoff)
    return tuple(clean(bronze_rows(spark, source_dir, entity).join(landed, "_source_file", "left_semi"), ctx) for entity, clean in (
        ("customers", clean_customers), ("subscriptions", clean_subscriptions), ("feedbacks", clean_feedbacks)))


def churn_early_warning(customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """For each active customer the risk of churning (0 to 1) and the revenue at stake.

    The model learns what sets churned customers apart from active ones in these same tables, so clean them
    as of the day in question. Without customers of both kinds there is nothing to learn: every risk is then
    the share of churned ones."""
    features, columns = churn_features(customers, subscriptions, feedbacks)
    # Stored once: training passes over these rows many times.
    features = keep_table(features.where(F.col("status").isin("active", "churned")).withColumn("__label", (F.col("status") == "churned").cast("double")), "early_warning_features")
    active = features.where("status = 'active'")
    share = features.agg(F.avg("__label")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = active.select("customer_id", F.lit(share).cast("double").alias("churn_risk"))
    else:
        scored = churn_pipeline(columns).fit(features).transform(active).select("customer_id", vector_to_array("probability")[1].alias("churn_risk"))
    at_stake = subscriptions.where("is_active").groupBy("customer_id").agg(r2(exact_sum("mrr")).alias("active_mrr"))
    return scored.join(at_stake, "customer_id", "left").select("customer_id", "churn_risk", F.coalesce("active_mrr", F.lit(0.0)).alias("active_mrr"))


def feedback_score_estimates(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """A score from 0 to 10 for all feedback, also where none was given: the median score of feedback of the
    same type from customers of the same status. Where that rests on fewer than ENOUGH_SCORES scores, all
    feedback from customers of that status decides, and then all feedback.

    Scores of held-out feedback are never used, so they can measure the estimates."""
    rows = (feedbacks.select("feedback_id", "customer_id", F.coalesce("type", F.lit("")).alias("type"), "nps_score")
            .transform(shuffled_join, customers.select("customer_id", "status"), "customer_id", "left").withColumn("status", F.coalesce("status", F.lit(""))))
    given = rows.where(~held_out("feedback_id") & F.col("nps_score").between(0, 10))
    median = F.percentile_approx("nps_score", 0.5, 10_000)
    enough = F.count("*") >= ENOUGH_SCORES
    alike = given.groupBy("status", "type").agg(F.when(enough, median).alias("__alike"))
    same_status = given.groupBy("status").agg(F.when(enough, median).alias("__same_status"))
    # A row for each status and type: sent to all tasks, as a shuffle would gather most feedback under a few keys.
    return rows.join(F.broadcast(alike), ["status", "type"], "left").join(F.broadcast(same_status), "status", "left").select(
        "feedback_id", F.coalesce("__alike", "__same_status", given.agg(median).scalar(), F.lit(MIDDLE_SCORE)).alias("estimated_score"))


# ---------------------------------------------------------------- jobs over the landing folder

def churn_early_warning_job(spark: SparkSession, source_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Who was likely to leave, as far as could be known on the cutoff date."""
    return churn_early_warning(*known_frames(spark, source_dir, cutoff))


def feedback_score_estimates_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Estimated scores of all feedback in a landing folder."""
    customers, _, feedbacks = silver_frames(spark, source_dir, ctx)
    return feedback_score_estimates(feedbacks, customers)
