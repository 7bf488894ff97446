"""Every job with a plain-SQL statement agrees with it, on the smallest scale and
on the tables with nulls, repeated rows and repeated keys."""

import pytest
from compare import assert_same, data_dir

from turnstile.operators import analytics, audits, dimensions, history, members, models, quality, scenarios, staging, usage
from turnstile.plans import fact, jobs

CASES = {
    "register_first_wins": staging.REGISTER_FIRST_WINS_SQL,
    "stage_register": staging.STAGE_REGISTER_SQL,
    "stage_policies": staging.STAGE_POLICIES_SQL,
    "stage_venue_capacity": staging.STAGE_VENUE_CAPACITY_SQL,
    "stage_partner_capacity": staging.STAGE_PARTNER_CAPACITY_SQL,
    "dim_venues": dimensions.DIM_VENUES_SQL,
    "dim_partners": dimensions.DIM_PARTNERS_SQL,
    "revolving_allocated_usage": usage.REVOLVING_ALLOCATED_USAGE_SQL,
    "revolving_shared_usage": usage.REVOLVING_SHARED_USAGE_SQL,
    "non_revolving_allocated_usage": usage.NON_REVOLVING_ALLOCATED_USAGE_SQL,
    "non_revolving_shared_usage": usage.NON_REVOLVING_SHARED_USAGE_SQL,
    "fact_daily_usage": fact.FACT_DAILY_USAGE_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_venue_capacity_non_negative": quality.CHECK_VENUE_CAPACITY_NON_NEGATIVE_SQL,
    "check_partner_capacity_non_negative": quality.CHECK_PARTNER_CAPACITY_NON_NEGATIVE_SQL,
    "check_usage_non_negative": quality.CHECK_USAGE_NON_NEGATIVE_SQL,
    "check_revolving_has_policy": quality.CHECK_REVOLVING_HAS_POLICY_SQL,
    "check_revolving_has_capacity": quality.CHECK_REVOLVING_HAS_CAPACITY_SQL,
    "check_no_peak_when_non_revolving": quality.CHECK_NO_PEAK_WHEN_NON_REVOLVING_SQL,
    "check_excess_non_negative": quality.CHECK_EXCESS_NON_NEGATIVE_SQL,
    "check_utilization_non_negative": quality.CHECK_UTILIZATION_NON_NEGATIVE_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "events_without_policy": audits.EVENTS_WITHOUT_POLICY_SQL,
    "conflicting_policy_rows": audits.CONFLICTING_POLICY_ROWS_SQL,
    "conflicting_capacity_rows": audits.CONFLICTING_CAPACITY_ROWS_SQL,
    "duplicate_event_ids": audits.DUPLICATE_EVENT_IDS_SQL,
    "quarantine_register": audits.QUARANTINE_REGISTER_SQL,
    "late_arriving_events": audits.LATE_ARRIVING_EVENTS_SQL,
    "capacity_coverage_gaps": audits.CAPACITY_COVERAGE_GAPS_SQL,
    "venue_presence": audits.VENUE_PRESENCE_SQL,
    "cross_midnight_policy_mismatch": audits.CROSS_MIDNIGHT_POLICY_MISMATCH_SQL,
    "idle_capacity_days": audits.IDLE_CAPACITY_DAYS_SQL,
    "policy_history": history.POLICY_HISTORY_SQL,
    "capacity_change_log": history.CAPACITY_CHANGE_LOG_SQL,
    "event_occupancy_trace": analytics.EVENT_OCCUPANCY_TRACE_SQL,
    "hourly_occupancy_profile": analytics.HOURLY_OCCUPANCY_PROFILE_SQL,
    "shared_vs_venue_peaks": analytics.SHARED_VS_VENUE_PEAKS_SQL,
    "tie_sensitivity_report": analytics.TIE_SENSITIVITY_REPORT_SQL,
    "visit_sessions": analytics.VISIT_SESSIONS_SQL,
    "visit_duration_stats": analytics.VISIT_DURATION_STATS_SQL,
    "weekday_hour_heatmap": analytics.WEEKDAY_HOUR_HEATMAP_SQL,
    "new_vs_returning_visitors": analytics.NEW_VS_RETURNING_VISITORS_SQL,
    "member_activity": analytics.MEMBER_ACTIVITY_SQL,
    "monthly_partner_reach": analytics.MONTHLY_PARTNER_REACH_SQL,
    "cross_partner_members": analytics.CROSS_PARTNER_MEMBERS_SQL,
    "frequent_visitors_topk": analytics.FREQUENT_VISITORS_TOPK_SQL,
    "event_source_mix": analytics.EVENT_SOURCE_MIX_SQL,
    "venue_daily_flow": analytics.VENUE_DAILY_FLOW_SQL,
    "simultaneous_presence": members.SIMULTANEOUS_PRESENCE_SQL,
    "member_churn": members.MEMBER_CHURN_SQL,
    "member_cohort_retention": members.MEMBER_COHORT_RETENTION_SQL,
    "occupancy_as_of": scenarios.OCCUPANCY_AS_OF_SQL,
    "policy_what_if": scenarios.POLICY_WHAT_IF_SQL,
    "partner_daily_rollup": analytics.PARTNER_DAILY_ROLLUP_SQL,
    "denied_entries_daily": analytics.DENIED_ENTRIES_DAILY_SQL,
    "venue_monthly_summary": analytics.VENUE_MONTHLY_SUMMARY_SQL,
    "rolling_utilization_7d": analytics.ROLLING_UTILIZATION_7D_SQL,
    "top_venues_by_excess": analytics.TOP_VENUES_BY_EXCESS_SQL,
    "over_capacity_streaks": analytics.OVER_CAPACITY_STREAKS_SQL,
    "utilization_percentiles": analytics.UTILIZATION_PERCENTILES_SQL,
    "usage_anomaly_days": models.USAGE_ANOMALY_DAYS_SQL,
    "daily_refresh": quality.QUALITY_REPORT_SQL,
    "export_reporting_tables": fact.FACT_DAILY_USAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_job_matches_statement(spark, name, tables):
    folder = data_dir(tables)
    assert_same(getattr(jobs, name)(spark, folder), CASES[name], folder)
