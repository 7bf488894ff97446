"""Every pipeline step agrees with its plain-SQL statement on the tables with
nulls, repeated rows and repeated keys."""

import pytest
from compare import assert_same, data_dir

from turnstile.operators import quality
from turnstile.plans import steps

STEPS = {
    "event_delta": steps.event_delta_step,
    "enter_flag": steps.enter_flag_step,
    "to_local_time": steps.to_local_time_step,
    "event_dates": steps.event_dates_step,
    "date_plus_hours": steps.date_plus_hours_step,
    "typed_casts": steps.typed_casts_step,
    "attach_policy": steps.attach_policy,
    "policy_mode_filter": steps.policy_mode_filter,
    "enter_filter": steps.enter_filter,
    "venue_running_occupancy": steps.venue_running_occupancy,
    "partner_running_occupancy": steps.partner_running_occupancy,
    "venue_peak": steps.venue_peak,
    "partner_peak": steps.partner_peak,
    "venue_unique_visitors": steps.venue_unique_visitors,
    "partner_unique_visitors": steps.partner_unique_visitors,
    "branch_align": steps.branch_align,
    "union_modes": steps.union_modes,
    "attach_venue_capacity": steps.attach_venue_capacity,
    "attach_partner_capacity": steps.attach_partner_capacity,
    "capacity_utilization": steps.capacity_utilization_step,
    "excess_usage": steps.excess_usage_step,
    "zero_fill": steps.zero_fill_step,
    "attach_venue_name": steps.attach_venue_name,
    "attach_partner_name": steps.attach_partner_name,
    "fact_projection": steps.fact_projection,
    "union_venue_ids": steps.union_venue_ids,
    "venue_numbering": steps.venue_numbering,
    "partner_numbering": steps.partner_numbering,
    "ordinal_label": steps.ordinal_label_step,
    "latest_policy_date": steps.latest_policy_date,
    "last_policy_lookup": steps.last_policy_lookup,
    "distinct_rows": steps.distinct_rows,
    "distinct_keys": steps.distinct_keys,
    "missing_key_anti_join": steps.missing_key_anti_join,
}


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_matches_statement(spark, name):
    folder = data_dir("odd")
    assert_same(STEPS[name](spark, folder), getattr(steps, name.upper() + "_SQL"), folder)


def test_violation_count_is_the_report(spark):
    folder = data_dir("sf0.001")
    assert_same(steps.violation_count(spark, folder), quality.QUALITY_REPORT_SQL, folder)
