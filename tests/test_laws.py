"""Laws the results obey on the sf0.01 tables, and independence from partitioning."""

from pyspark.sql import functions as F

from recurra.plans import approx, gold, reports, silver


def test_quarantine_plus_clean_is_every_line(spark, sf001):
    b = silver.bronze_rows(spark, sf001, "subscriptions")
    lines = b.select("_source_file", "_line_no").distinct().count()
    assert silver.clean_subscriptions(b).count() + silver.quarantine_subscriptions(b).count() == lines
    f = silver.bronze_rows(spark, sf001, "feedbacks")
    lines = f.select("_source_file", "_line_no").distinct().count()
    assert silver.clean_feedbacks(f).count() + silver.quarantine_feedbacks(f).count() == lines


def test_dimension_counts_sum_to_rows(spark, sf001):
    wide = gold.wide_job(spark, sf001)
    n = wide.count()
    sums = gold.mrr_by_dimension(wide).groupBy("dimension").agg(F.sum("subscription_count").alias("s")).collect()
    assert len(sums) == 4 and all(r.s == n for r in sums)


def test_shares_sum_to_100(spark, sf001):
    for r in reports.feedback_mix_by_status_job(spark, sf001).groupBy("status").agg(F.sum("share_pct").alias("s")).collect():
        assert abs(r.s - 100) < 1e-9
    for r in reports.customer_overview_job(spark, sf001).groupBy("dimension").agg(F.sum("share_pct").alias("s")).collect():
        assert abs(r.s - 100) < 1e-9
    for r in reports.feedback_status_shares_job(spark, sf001).collect():
        assert r.active_pct + r.churned_pct + r.trial_pct <= 100 + 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, gold.feedback_kpis_job(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, gold.feedback_kpis_job(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_estimated_customers_never_exceed_their_feedback(spark):
    # Made-up feedback, each entry from a customer of its own, in twenty months.
    feedbacks = spark.range(80_000).select(F.concat(F.lit("C"), "id").alias("customer_id"), F.lit("email").alias("channel"),
                                           F.add_months(F.lit("2023-01-05").cast("date"), (F.col("id") % 20).cast("int")).cast("timestamp_ntz").alias("created_at"))
    got = approx.approx_customers_by_channel(feedbacks).collect()
    assert len(got) == 20 and all(3600 < r.customers <= r.feedback_count == 4000 for r in got)


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {(r.dimension, r.dimension_value): r for r in gold.churn_by_dimension_job(spark, sf001).collect()}
    for r in approx.approx_churn_by_dimension_job(spark, sf001).collect():
        e = exact[(r.dimension, r.dimension_value)]
        assert abs(r.total_customers - e.total_customers) <= 0.05 * e.total_customers
        assert (r.churned_customers, r.cancelled_subscriptions, r.avg_mrr_lost) == (
            e.churned_customers, e.cancelled_subscriptions, e.avg_mrr_lost)
    q = approx.mrr_quantiles_by_plan_job(spark, sf001).collect()
    subs = silver.clean_subscriptions_job(spark, sf001)
    for r in q:
        vals = sorted(x.mrr for x in subs.where(F.col("plan").eqNullSafe(r.plan)).select("mrr").collect())
        n = len(vals)
        assert n == r.subscription_count
        for p, v in ((0.5, r.p50_mrr), (0.9, r.p90_mrr), (0.99, r.p99_mrr)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)
