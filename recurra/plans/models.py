"""Learned models on the cleaned tables, trained and scored with Spark MLlib.

Every model trains only on rows outside its held-out set (ids ending in 0 or 5), which
stay available for measuring it, and is saved as a PipelineModel so scoring can run again
without retraining. Features are built with DataFrame aggregations per customer or with
MLlib text transformers, so training data never passes through the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions.numeric import exact_sum
from recurra.plans.gold import silver_frames
from recurra.plans.silver import keep_table
from recurra.session import state_path

SENTIMENTS = ("positive", "neutral", "negative")
FEEDBACK_TYPES = ("complaint", "feature_request", "praise", "bug", "support")
TEXT_FEATURES = 1 << 16
HIGH_RISK = 0.5


def held_out(id_col: str) -> Column:
    """Rows whose id ends in the digit 0 or 5; never used for training."""
    return F.col(id_col).rlike("[05]$")


def _save(model: PipelineModel, path: str) -> PipelineModel:
    """Save to a path that must not exist yet (models are never overwritten), then load."""
    model.write().save(path)
    return PipelineModel.load(path)


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the training rows persisted: the stages make several passes over them and
    would otherwise recompute the cleaning each time."""
    train = train.persist()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


# ---------------------------------------------------------------- text classifiers

def text_classifier_pipeline(label_col: str) -> Pipeline:
    """Message words and word pairs, hashed to term counts, into multinomial naive Bayes:
    one pass over the training rows, and the model is a table of per-class term weights.
    Tokens are runs of letters or digits in any script, lower-cased."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="__text", outputCol="__words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="__words", outputCol="__pairs"),
        HashingTF(inputCol="__words", outputCol="__tf1", numFeatures=TEXT_FEATURES),
        HashingTF(inputCol="__pairs", outputCol="__tf2", numFeatures=TEXT_FEATURES),
        VectorAssembler(inputCols=["__tf1", "__tf2"], outputCol="__features"),
        StringIndexer(inputCol=label_col, outputCol="__label", handleInvalid="skip"),
        NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                   probabilityCol="__prob", rawPredictionCol="__raw", smoothing=1.0, modelType="multinomial"),
    ])


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("__text", F.coalesce(F.col("message"), F.lit("")))


def train_text_classifier(feedbacks: DataFrame, label_col: str, labels, model_path: str) -> PipelineModel:
    """Fit on clean feedback outside the held-out ids whose label is one of `labels`."""
    train = _with_text(feedbacks).where(~held_out("feedback_id") & F.col(label_col).isin(*labels))
    return _save(_fit(text_classifier_pipeline(label_col), train), model_path)


def score_text_classifier(model: PipelineModel, feedbacks: DataFrame, out_col: str) -> DataFrame:
    """(feedback_id, out_col) for every clean feedback row, labelled or not. The label
    indexer is skipped when scoring: it is not an input of the prediction."""
    stages = [s for s in model.stages if not hasattr(s, "labels")]
    labels = [s for s in model.stages if hasattr(s, "labels")][0].labels
    df = _with_text(feedbacks)
    for s in stages:
        df = s.transform(df)
    return IndexToString(inputCol="__pred", outputCol=out_col, labels=labels).transform(df).select("feedback_id", out_col)


def _model_path(spark, name, source_dir, ctx):
    """One place for each model, source folder and snapshot date, so that later calls for the same day
    score without training."""
    return state_path(spark, "models", name, hashlib.sha256(f"{source_dir} {ctx.as_of}".encode()).hexdigest()[:16])


def _saved_model(spark, path):
    """The model stored at path, or None if there is none yet."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return PipelineModel.load(path)


def _text_job(spark, source_dir, ctx, label_col, labels, out_col, name, model_path):
    f = silver_frames(spark, source_dir, ctx)[2]
    path = model_path or _model_path(spark, name, source_dir, ctx)
    model = _saved_model(spark, path) or train_text_classifier(f, label_col, labels, path)
    return score_text_classifier(model, f, out_col)


def sentiment_classifier_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                             model_path: str | None = None) -> DataFrame:
    """Predicted sentiment for every clean feedback from its message text. With model_path
    pointing at a saved model, scores without retraining; otherwise trains and saves."""
    return _text_job(spark, source_dir, ctx, "sentiment", SENTIMENTS, "predicted_sentiment",
                     "sentiment_classifier", model_path)


def feedback_type_classifier_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                                 model_path: str | None = None) -> DataFrame:
    """Predicted feedback type for every clean feedback from its message text, to route
    entries whose type is missing or invalid."""
    return _text_job(spark, source_dir, ctx, "type", FEEDBACK_TYPES, "predicted_type",
                     "feedback_type_classifier", model_path)


# ---------------------------------------------------------------- churn propensity

def churn_features(customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """One row per clean customer with numeric features from feedback and subscriptions.
    Nothing derived from customer status, subscription status, end dates or the active
    flag is used: those reveal the label."""
    f = feedbacks.groupBy("customer_id").agg(
        F.count("*").alias("fb_n"),
        *[F.count_if(F.col("type") == t).alias(f"fb_{t}") for t in FEEDBACK_TYPES],
        *[F.count_if(F.col("sentiment") == s).alias(f"fb_{s}") for s in SENTIMENTS],
        F.count("nps_score").alias("fb_scored"), F.avg("nps_score").alias("fb_avg_score"),
        F.count_if(F.col("nps_score") <= 6).alias("fb_detractors"),
        F.count_if(F.col("nps_score") >= 9).alias("fb_promoters"),
        F.count_if("resolved").alias("fb_resolved"))
    s = subscriptions.groupBy("customer_id").agg(
        F.count("*").alias("sub_n"), exact_sum("mrr").alias("sub_mrr"),
        F.max("mrr").alias("sub_max_mrr"),
        F.count_if(F.col("billing_cycle") == "annual").alias("sub_annual"),
        *[F.count_if(F.col("plan") == p).alias(f"sub_{p}") for p in ("starter", "growth", "enterprise")],
        F.avg("subscription_age_days").alias("sub_age"), F.min("subscription_age_days").alias("sub_min_age"))
    df = customers.select("customer_id", "status").join(f, "customer_id", "left").join(s, "customer_id", "left")
    n = F.col("fb_n").cast("double")
    scored = F.col("fb_scored").cast("double")
    shares = [F.try_divide(F.col(f"fb_{t}"), n).alias(f"share_{t}") for t in FEEDBACK_TYPES + SENTIMENTS]
    shares += [F.try_divide(F.col("fb_detractors"), scored).alias("share_detractors"),
               F.try_divide(F.col("fb_promoters"), scored).alias("share_promoters"),
               F.try_divide(F.col("fb_resolved"), n).alias("share_resolved")]
    out = df.select("*", *shares, F.log1p(F.col("sub_mrr")).alias("log_mrr"))
    feature_cols = [c for c in out.columns if c not in ("customer_id", "status")]
    return out.fillna(0.0, subset=feature_cols).fillna(0, subset=feature_cols), feature_cols


def churn_pipeline(feature_cols) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="__features", handleInvalid="keep"),
        GBTClassifier(featuresCol="__features", labelCol="__label", maxIter=40, maxDepth=4, seed=7),
    ])


def train_churn_model(features: DataFrame, feature_cols, model_path: str) -> PipelineModel:
    """Fit on churned (1) and active (0) customers outside the held-out ids. Pass stored features: every
    level of every tree is a pass over them, and each of its tasks reports to the driver, so their number
    has to follow the size of the features and not that of the tables behind them."""
    labelled = features.where(F.col("status").isin("churned", "active") & ~held_out("customer_id")).withColumn(
        "__label", F.when(F.col("status") == "churned", 1.0).otherwise(0.0))
    return _save(churn_pipeline(feature_cols).fit(labelled), model_path)


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))


def churn_propensity_model_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                               model_path: str | None = None) -> DataFrame:
    """Churn probability for every clean customer, from feedback and subscription
    features. With model_path pointing at a saved model, scores without retraining."""
    features, cols = churn_features(*silver_frames(spark, source_dir, ctx))
    features = keep_table(features, "churn_features")
    path = model_path or _model_path(spark, "churn_propensity", source_dir, ctx)
    model = _saved_model(spark, path) or train_churn_model(features, cols, path)
    return score_churn(model, features)


def churn_scores_by_segment(scores: DataFrame, customers: DataFrame, high_risk: float = HIGH_RISK) -> DataFrame:
    """Customers, mean churn score and share of scores from high_risk upwards, per segment and plan."""
    return customers.select("customer_id", "segment", "plan").join(scores, "customer_id").groupBy("segment", "plan").agg(
        F.count("*").alias("customers"), F.avg("churn_score").alias("mean_churn_score"),
        (F.count_if(F.col("churn_score") >= high_risk) / F.count("*") * 100).alias("high_risk_pct"))


def churn_scores_by_segment_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext(),
                                high_risk: float = HIGH_RISK) -> DataFrame:
    """Where the customers at risk are, by the churn propensity model."""
    return churn_scores_by_segment(churn_propensity_model_job(spark, source_dir, ctx), silver_frames(spark, source_dir, ctx)[0], high_risk)
