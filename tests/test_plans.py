"""The physical plans have the shape the jobs are designed for."""

import re

from compare import data_dir

from turnstile.operators import sketches
from turnstile.operators.staging import first_wins
from turnstile.plans import jobs, refresh
from turnstile.sources.tables import read_inputs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm_without_cartesian_products(spark):
    plan = _plan(jobs.fact_frame(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_event_key_is_limited_before_the_shuffle(spark):
    plan = _plan(first_wins(read_inputs(spark, data_dir("sf0.001")).register))
    # One group limit before the exchange and one after it.
    assert plan.count("WindowGroupLimit") == 2


def test_register_scan_reads_only_needed_columns(spark):
    ev = first_wins(read_inputs(spark, data_dir("sf0.001")).register)
    plan = _plan(sketches.approx_daily_unique_visitors(ev))
    scans = re.findall(r"Scan parquet\s*\[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        assert "created_at" not in cols and "event_triggered_by" not in cols


def test_running_peak_sorts_time_slices_not_whole_groups(spark):
    plan = _plan(jobs.revolving_allocated_usage(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("_bucket" in e for e in exchanges)


def _shuffles(df):
    """The shuffles that run once `df` has been computed, by what they deal rows out by."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    found = [re.sub(r"#\d+L?", "", line) for line in final.splitlines() if "ReusedExchange" not in line]
    return re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", "\n".join(found))


def test_visits_key_and_place_each_event_once(spark):
    shuffles = _shuffles(jobs.visit_sessions(spark, data_dir("sf0.001")))
    assert shuffles == ["user_id, venue_id, _hour", "_id, _solo", "user_id, venue_id"]


def test_presence_deals_each_stay_out_once(spark):
    shuffles = _shuffles(jobs.simultaneous_presence(spark, data_dir("sf0.001")))
    assert [s for s in shuffles if s.startswith("user_id, local_date, _hour")] == ["user_id, local_date, _hour"]


def test_visit_durations_key_and_place_each_event_once(spark):
    shuffles = _shuffles(jobs.visit_duration_stats(spark, data_dir("sf0.001")))
    assert shuffles.count("_id, _solo") == shuffles.count("user_id, venue_id, _hour") == 1


def test_running_peak_deals_pairs_out_once(spark):
    shuffles = _shuffles(jobs.policy_what_if(spark, data_dir("sf0.001")))
    assert len([s for s in shuffles if "_bucket" in s]) == 1


def test_merge_deals_the_upload_out_once(spark):
    register = read_inputs(spark, data_dir("sf0.001")).register
    merged = refresh.new_register_rows(first_wins(register.filter("file_row % 2 = 0")), register)
    # Once for the stored half, which is keyed here, and once for the merge.
    assert [s for s in _shuffles(merged) if s.startswith("_id")] == ["_id, _solo"] * 2
