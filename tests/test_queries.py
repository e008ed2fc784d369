"""Every job with a SQL statement of its result, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from plateflow.plans import analytics, log_jobs, reports
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (analytics.order_enrichment, analytics.ORDER_ENRICHMENT_SQL),
    (analytics.status_branch, analytics.STATUS_BRANCH_SQL),
    (analytics.restaurant_order_count, analytics.RESTAURANT_ORDER_COUNT_SQL),
    (analytics.restaurant_throughput, analytics.RESTAURANT_THROUGHPUT_SQL),
    (analytics.restaurant_revenue, analytics.RESTAURANT_REVENUE_SQL),
    (analytics.courier_pickups_sliding, analytics.COURIER_PICKUPS_SLIDING_SQL),
    (analytics.order_completion, analytics.ORDER_COMPLETION_SQL),
    (analytics.outcome_merge, analytics.OUTCOME_MERGE_SQL),
    (analytics.outcome_counts, analytics.OUTCOME_COUNTS_SQL),
    (analytics.customer_session_spend, analytics.CUSTOMER_SESSION_SPEND_SQL),
    (analytics.revenue_anomaly_windows, analytics.REVENUE_ANOMALY_WINDOWS_SQL),
    (analytics.late_data_drop, analytics.LATE_DATA_DROP_SQL),
    (log_jobs.order_forwarding, log_jobs.ORDER_FORWARDING_SQL),
    (log_jobs.text_messages, log_jobs.TEXT_MESSAGES_SQL),
    (log_jobs.idle_gaps, log_jobs.IDLE_GAPS_SQL),
    (log_jobs.request_reply_match, log_jobs.REQUEST_REPLY_MATCH_SQL),
    (log_jobs.log_replay, log_jobs.LOG_REPLAY_SQL),
    (log_jobs.retention_trim, log_jobs.RETENTION_TRIM_SQL),
    (log_jobs.latest_commit_per_partition, log_jobs.LATEST_COMMIT_PER_PARTITION_SQL),
    (log_jobs.consumer_lag, log_jobs.CONSUMER_LAG_SQL),
    (log_jobs.partition_skew_report, log_jobs.PARTITION_SKEW_REPORT_SQL),
    (log_jobs.hot_key_report, log_jobs.HOT_KEY_REPORT_SQL),
    (log_jobs.atomic_multi_write, log_jobs.ATOMIC_MULTI_WRITE_SQL),
    (reports.placed_dedup, reports.PLACED_DEDUP_SQL),
    (reports.status_dedup, reports.STATUS_DEDUP_SQL),
    (reports.restaurant_daily_kpis, reports.RESTAURANT_DAILY_KPIS_SQL),
    (reports.courier_daily_performance, reports.COURIER_DAILY_PERFORMANCE_SQL),
    (reports.top_restaurants_daily, reports.TOP_RESTAURANTS_DAILY_SQL),
    (reports.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL),
    (reports.menu_item_popularity, reports.MENU_ITEM_POPULARITY_SQL),
    (reports.item_pair_affinity, reports.ITEM_PAIR_AFFINITY_SQL),
    (reports.customer_lifetime_summary, reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (reports.customer_reorder_gap, reports.CUSTOMER_REORDER_GAP_SQL),
    (reports.funnel_daily, reports.FUNNEL_DAILY_SQL),
    (reports.late_deliveries, reports.LATE_DELIVERIES_SQL),
    (reports.referential_integrity_report, reports.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (reports.invalid_transition_report, reports.INVALID_TRANSITION_REPORT_SQL),
    (reports.clock_skew_report, reports.CLOCK_SKEW_REPORT_SQL),
    (reports.courier_vehicle_mix, reports.COURIER_VEHICLE_MIX_SQL),
    (reports.diner_email_duplicates, reports.DINER_EMAIL_DUPLICATES_SQL),
    (reports.step_dwell_stats, reports.STEP_DWELL_STATS_SQL),
    (reports.order_current_state, reports.ORDER_CURRENT_STATE_SQL),
    (reports.lifecycle_path, reports.LIFECYCLE_PATH_SQL),
    (reports.stuck_orders, reports.STUCK_ORDERS_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, tables), tables, sql)
