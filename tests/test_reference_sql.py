"""Every query with reference SQL returns exactly what the SQL returns, on the sf0.01 tables
and on the small tables full of nulls, repeats and repeated keys."""

import os

import pytest

from recurra.plans import bronze, gold, integrity, movements, profiles, quality, incremental, reports, retention, silver, trends
from recurra.plans import approx
from recurra.streaming import feedback as streams
from tests.conftest import data_dir
from tests.helpers import assert_same, duck_over

CASES = [
    (silver.clean_customers_job, silver.CLEAN_CUSTOMERS_SQL),
    (silver.clean_subscriptions_job, silver.CLEAN_SUBSCRIPTIONS_SQL),
    (silver.clean_feedbacks_job, silver.CLEAN_FEEDBACKS_SQL),
    (silver.canonical_subscription_ids_job, silver.CANONICAL_SUBSCRIPTION_IDS_SQL),
    (silver.quarantine_customers_job, silver.QUARANTINE_CUSTOMERS_SQL),
    (movements.customer_history_job, movements.CUSTOMER_HISTORY_SQL),
    (movements.mrr_movements_monthly_job, movements.MRR_MOVEMENTS_MONTHLY_SQL),
    (movements.cancellations_after_feedback_job, movements.CANCELLATIONS_AFTER_FEEDBACK_SQL),
    (movements.open_feedback_revenue_job, movements.OPEN_FEEDBACK_REVENUE_SQL),
    (silver.quarantine_subscriptions_job, silver.QUARANTINE_SUBSCRIPTIONS_SQL),
    (silver.quarantine_feedbacks_job, silver.QUARANTINE_FEEDBACKS_SQL),
    (silver.row_count_audit_job, silver.ROW_COUNT_AUDIT_SQL),
    (gold.wide_job, gold.CUSTOMER_SUBSCRIPTION_WIDE_SQL),
    (gold.mrr_by_dimension_job, gold.MRR_BY_DIMENSION_SQL),
    (gold.churn_by_dimension_job, gold.CHURN_BY_DIMENSION_SQL),
    (gold.churn_by_customer_count_job, gold.CHURN_BY_CUSTOMER_COUNT_SQL),
    (gold.feedback_with_customer_job, gold.FEEDBACK_WITH_CUSTOMER_SQL),
    (gold.feedback_kpis_job, gold.FEEDBACK_KPIS_BY_DIMENSION_SQL),
    (reports.feedback_by_status_job, reports.FEEDBACK_BY_STATUS_SQL),
    (reports.feedback_status_matrix_job, reports.FEEDBACK_STATUS_MATRIX_SQL),
    (reports.feedback_status_shares_job, reports.FEEDBACK_STATUS_SHARES_SQL),
    (reports.feedback_mix_by_status_job, reports.FEEDBACK_MIX_BY_STATUS_SQL),
    (reports.churned_feedback_by_plan_job, reports.CHURNED_FEEDBACK_BY_PLAN_SQL),
    (reports.churned_feedback_matrix_job, reports.CHURNED_FEEDBACK_MATRIX_SQL),
    (reports.customer_overview_job, reports.CUSTOMER_OVERVIEW_SQL),
    (reports.mrr_ranking_job, reports.MRR_RANKING_SQL),
    (reports.churn_ranking_job, reports.CHURN_RANKING_SQL),
    (reports.lost_mrr_ranking_job, reports.LOST_MRR_RANKING_SQL),
    (reports.sentiment_by_channel_job, reports.SENTIMENT_BY_CHANNEL_SQL),
    (reports.resolution_by_type_job, reports.RESOLUTION_BY_TYPE_SQL),
    (reports.nps_by_channel_job, reports.NPS_BY_CHANNEL_SQL),
    (bronze.load_bronze_customers_job, bronze.LOAD_BRONZE_CUSTOMERS_SQL),
    (bronze.load_bronze_subscriptions_job, bronze.LOAD_BRONZE_SUBSCRIPTIONS_SQL),
    (bronze.load_bronze_feedbacks_job, bronze.LOAD_BRONZE_FEEDBACKS_SQL),
    (quality.check_source_files_job, quality.CHECK_SOURCE_FILES_SQL),
    (quality.source_preview_job, quality.SOURCE_PREVIEW_SQL),
    (quality.required_null_counts_job, quality.REQUIRED_NULL_COUNTS_SQL),
    (quality.optional_null_profile_job, quality.OPTIONAL_NULL_PROFILE_SQL),
    (quality.domain_violations_job, quality.DOMAIN_VIOLATIONS_SQL),
    (quality.negative_mrr_check_job, quality.NEGATIVE_MRR_CHECK_SQL),
    (quality.mrr_profile_job, quality.MRR_PROFILE_SQL),
    (quality.nps_range_check_job, quality.NPS_RANGE_CHECK_SQL),
    (quality.subscription_id_formats_job, quality.SUBSCRIPTION_ID_FORMATS_SQL),
    (quality.nps_fill_by_channel_job, quality.NPS_FILL_BY_CHANNEL_SQL),
    (quality.quality_gate_job, quality.QUALITY_GATE_SQL),
    (quality.category_value_profile_job, quality.CATEGORY_VALUE_PROFILE_SQL),
    (incremental.incremental_customer_upsert_job, silver.CLEAN_CUSTOMERS_SQL),
    (incremental.incremental_subscription_upsert_job, silver.CLEAN_SUBSCRIPTIONS_SQL),
    (integrity.orphan_subscriptions_job, integrity.ORPHAN_SUBSCRIPTIONS_SQL),
    (integrity.orphan_feedbacks_job, integrity.ORPHAN_FEEDBACKS_SQL),
    (integrity.customers_without_subscription_job, integrity.CUSTOMERS_WITHOUT_SUBSCRIPTION_SQL),
    (integrity.plan_mismatches_job, integrity.PLAN_MISMATCHES_SQL),
    (integrity.end_before_start_job, integrity.END_BEFORE_START_CHECK_SQL),
    (integrity.future_feedback_dates_job, integrity.FUTURE_FEEDBACK_DATES_SQL),
    (integrity.repair_feedback_customer_ids_job, integrity.REPAIR_FEEDBACK_CUSTOMER_IDS_SQL),
    (profiles.customer_feedback_profile_job, profiles.CUSTOMER_FEEDBACK_PROFILE_SQL),
    (profiles.top_feedback_customers_job, profiles.TOP_FEEDBACK_CUSTOMERS_SQL),
    (profiles.top_messages_by_type_job, profiles.TOP_MESSAGES_BY_TYPE_SQL),
    (trends.mrr_trend_monthly_job, trends.MRR_TREND_MONTHLY_SQL),
    (trends.churn_by_signup_cohort_job, trends.CHURN_BY_SIGNUP_COHORT_SQL),
    (retention.revenue_retention_by_cohort_job, retention.REVENUE_RETENTION_BY_COHORT_SQL),
    (trends.nps_trend_monthly_job, trends.NPS_TREND_MONTHLY_SQL),
    (approx.approx_customers_by_channel_job, approx.APPROX_CUSTOMERS_BY_CHANNEL_EXACT_SQL),
    (streams.feedback_dedup_stream_job, silver.CLEAN_FEEDBACKS_SQL),
    (streams.feedback_daily_counts_stream_job, streams.FEEDBACK_DAILY_COUNTS_SQL),
    (streams.feedback_kpis_stream_job, gold.FEEDBACK_KPIS_BY_DIMENSION_SQL),
    (streams.late_feedback_stream_job, streams.LATE_FEEDBACK_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = os.path.join(data_dir(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, path), duck_over(path), sql)
