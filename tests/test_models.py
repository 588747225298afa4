"""Held-out quality of the learned models on the sf0.01 tables."""

import uuid

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recurra.plans import models
from recurra.plans.gold import silver_frames
from tests.test_joins import plan_of


def test_text_classifiers_held_out_accuracy_and_reuse(spark, sf001, scratch):
    _, _, f = silver_frames(spark, sf001)
    for job, label, out, bar in [(models.feedback_type_classifier_job, "type", "predicted_type", 0.90),
                                 (models.sentiment_classifier_job, "sentiment", "predicted_sentiment", 0.70)]:
        path = f"{scratch}/{label}"
        pred = job(spark, sf001)
        assert pred.count() == f.count()
        held = f.where(models.held_out("feedback_id") & F.col(label).isin(
            *(models.FEEDBACK_TYPES if label == "type" else models.SENTIMENTS)))
        acc = held.join(pred, "feedback_id").agg(F.avg((F.col(label) == F.col(out)).cast("double"))).first()[0]
        assert acc >= bar
    # a saved model scores again without retraining
    model = models.train_text_classifier(f, "type", models.FEEDBACK_TYPES, f"{scratch}/saved")
    again = models.feedback_type_classifier_job(spark, sf001, model_path=f"{scratch}/saved")
    assert again.count() == f.count()
    assert model is not None


def test_churn_model_auc(spark, sf001):
    c, _, _ = silver_frames(spark, sf001)
    scores = models.churn_propensity_model_job(spark, sf001)
    assert scores.count() == c.count()
    ev = (c.select("customer_id", "status").join(scores, "customer_id")
          .where(models.held_out("customer_id") & F.col("status").isin("churned", "active"))
          .withColumn("label", (F.col("status") == "churned").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(ev)
    assert auc >= 0.70
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_churn_model_learns_from_stored_features(spark, monkeypatch):
    """Made-up customers. Training reads plain files, so its tasks do not grow with the feedback."""
    frames = (spark.createDataFrame([("C1", "active"), ("C2", "churned")], "customer_id string, status string"),
              spark.createDataFrame([("C1", 10.0, "annual", "starter", 5)], "customer_id string, mrr double, billing_cycle string, plan string, subscription_age_days long"),
              spark.createDataFrame([("C2", "bug", "negative", 3.0, True)], "customer_id string, type string, sentiment string, nps_score double, resolved boolean"))
    seen = []
    monkeypatch.setattr(models, "silver_frames", lambda *_: frames)
    monkeypatch.setattr(models, "train_churn_model", lambda features, *_: seen.append(features))
    monkeypatch.setattr(models, "score_churn", lambda _, features: features)
    scored = models.churn_propensity_model_job(spark, uuid.uuid4().hex)
    for rows in (seen[0], scored):
        assert "Exchange" not in plan_of(rows)
    assert {(r.customer_id, r.fb_bug, r.sub_mrr) for r in seen[0].collect()} == {("C1", 0, 10.0), ("C2", 1, 0.0)}
