"""Physical plan properties: no Python in the hot path, filters and columns reach the scan,
heavy accounts are reduced before joins."""

from recurra.plans import gold, quality, reports, silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for df in (reports.feedback_by_status_job(spark, sf001), gold.churn_by_dimension(gold.wide_rows(spark, sf001))):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_preview_pushes_line_filter_to_scan(spark, sf001):
    text = plan_text(quality.source_preview_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), LessThanOrEqual(line_no,5)" in text


def test_feedback_aggregated_before_customer_join(spark, sf001):
    df = reports.feedback_by_status_job(spark, sf001)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = logical.find("Join Inner")
    assert join_at >= 0 and "Aggregate [customer_id" in logical[join_at:]


def test_no_cross_joins_in_any_query(spark, sf001):
    from tests.test_reference_sql import CASES
    from recurra.plans import approx, integrity, profiles
    skip = {"load_bronze_customers_job", "load_bronze_subscriptions_job", "load_bronze_feedbacks_job",
            "incremental_customer_upsert_job", "incremental_subscription_upsert_job", "feedback_dedup_stream_job",
            "feedback_daily_counts_stream_job", "feedback_kpis_stream_job", "late_feedback_stream_job"}
    jobs = [job for job, _ in CASES if job.__name__ not in skip]
    jobs += [approx.approx_churn_by_dimension_job, approx.mrr_quantiles_by_plan_job, quality.quality_report_job,
             profiles.customer_health_score_job, integrity.plan_mismatches_job]
    # Some jobs return their stored table: the rows behind it have a plan of their own.
    customers, subscriptions, feedbacks = gold.silver_frames(spark, sf001)
    wide = gold.customer_subscription_wide(subscriptions, customers)
    bronze = silver.bronze_rows(spark, sf001, "subscriptions")
    frames = [gold.mrr_by_dimension(wide), gold.churn_by_dimension(wide), gold.feedback_kpis_by_dimension(feedbacks, customers), silver.quarantine_subscriptions(bronze)]
    for frame in [*frames, *(job(spark, sf001) for job in jobs)]:
        text = plan_text(frame)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, frame.columns


def test_one_scan_of_each_table_per_kpi_table(spark, sf001):
    import re
    customers, _, feedbacks = gold.silver_frames(spark, sf001)
    wide = gold.wide_rows(spark, sf001)
    for kpis, tables in [(gold.feedback_kpis_by_dimension(feedbacks, customers), ("feedback_entries", "crm_customers")),
                         (gold.mrr_by_dimension(wide), ("billing_subscriptions", "crm_customers")),
                         (gold.churn_by_dimension(wide), ("billing_subscriptions", "crm_customers")),
                         (reports.feedback_status_matrix_job(spark, sf001), ("feedback_entries", "crm_customers")),
                         (reports.nps_by_channel_job(spark, sf001), ("feedback_entries",))]:
        text = plan_text(kpis)
        for t in tables:
            assert len(re.findall(rf"{t}\.parquet", text)) == 1, t
        assert ("crm_customers" in text) == ("crm_customers" in tables)
