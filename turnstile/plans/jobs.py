"""Runnable jobs: each takes a Spark session and the folder holding the four raw
input tables (`<input_dir>/<table>.parquet`) and returns a DataFrame.

Jobs that publish tables write them to the warehouse below the session's shared
checkpoint folder (see `turnstile.sources.store`) and return what they wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import ACROSS_LOCATIONS, PER_VENUE
from turnstile.operators import analytics as R
from turnstile.operators import audits as A
from turnstile.operators import history as H
from turnstile.operators import members as P
from turnstile.operators import models as M
from turnstile.operators import quality as Q
from turnstile.operators import scenarios as W
from turnstile.operators import sketches as K
from turnstile.operators import staging
from turnstile.operators.dimensions import dim_partners as _dim_partners
from turnstile.operators.dimensions import dim_venues as _dim_venues
from turnstile.operators.usage import daily_usage
from turnstile.plans import refresh
from turnstile.plans.fact import build_fact
from turnstile.sources import jdbc
from turnstile.sources.schemas import FACT_SCHEMA
from turnstile.sources.store import TableStore, checkpoint_root, workspace
from turnstile.sources.tables import RawTables, read_inputs


def warehouse(spark: SparkSession) -> TableStore:
    """The default warehouse of published tables."""
    return TableStore(spark, workspace(spark, "warehouse"))


def _publish_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    with warehouse(spark).begin() as pub:
        stored = pub.write(name, df)
    return stored


def _raw(spark: SparkSession, input_dir: str) -> RawTables:
    return read_inputs(spark, input_dir)


# --- staging -----------------------------------------------------------------


def register_first_wins(spark: SparkSession, input_dir: str) -> DataFrame:
    return staging.first_wins(_raw(spark, input_dir).register)


def stage_register(spark: SparkSession, input_dir: str) -> DataFrame:
    return _publish_one(spark, "stg_fct_venue_register", staging.stage_register(_raw(spark, input_dir).register))


def stage_policies(spark: SparkSession, input_dir: str) -> DataFrame:
    return _publish_one(spark, "stg_fct_venue_daily_policies", staging.stage_policies(_raw(spark, input_dir).policies))


def stage_venue_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    staged = staging.stage_venue_capacity(_raw(spark, input_dir).venue_capacity)
    return _publish_one(spark, "stg_fct_venue_daily_capacity", staged)


def stage_partner_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    staged = staging.stage_partner_capacity(_raw(spark, input_dir).partner_capacity)
    return _publish_one(spark, "stg_fct_partner_daily_capacity", staged)


# --- dimensions and usage ------------------------------------------------------


def dim_venues(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    dim = _dim_venues(staging.first_wins(raw.register), raw.policies, raw.venue_capacity)
    return _publish_one(spark, "dim_venues", dim)


def dim_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    return _publish_one(spark, "dim_partners", _dim_partners(_raw(spark, input_dir).policies))


def _mode_usage(spark: SparkSession, input_dir: str, revolving: bool, distribution: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return daily_usage(
        staging.first_wins(raw.register),
        raw.policies,
        raw.venue_capacity,
        raw.partner_capacity,
        revolving=revolving,
        distribution=distribution,
    )


def revolving_allocated_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    return _mode_usage(spark, input_dir, True, PER_VENUE)


def revolving_shared_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    return _mode_usage(spark, input_dir, True, ACROSS_LOCATIONS)


def non_revolving_allocated_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    return _mode_usage(spark, input_dir, False, PER_VENUE)


def non_revolving_shared_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    return _mode_usage(spark, input_dir, False, ACROSS_LOCATIONS)


def fact_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """The labelled fact as a lazy DataFrame, without publishing it."""
    return build_fact(_raw(spark, input_dir)).fact


def fact_daily_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and publish the fact table (replacing the previous one); return it."""
    return _publish_one(spark, "fact_daily_usage", fact_frame(spark, input_dir))


# --- data checks -----------------------------------------------------------------


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return Q.check_not_null(raw, staging.first_wins(raw.register))


def check_accepted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return Q.check_accepted_values(staging.first_wins(raw.register), raw.policies)


def check_venue_capacity_non_negative(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.check_venue_capacity_non_negative(staging.stage_venue_capacity(_raw(spark, input_dir).venue_capacity))


def check_partner_capacity_non_negative(spark: SparkSession, input_dir: str) -> DataFrame:
    staged = staging.stage_partner_capacity(_raw(spark, input_dir).partner_capacity)
    return Q.check_partner_capacity_non_negative(staged)


def check_usage_non_negative(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.check_usage_non_negative(fact_frame(spark, input_dir))


def check_revolving_has_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return Q.check_revolving_has_policy(build_fact(raw).fact, raw.policies)


def check_revolving_has_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return Q.check_revolving_has_capacity(build_fact(raw).fact, raw.venue_capacity)


def check_no_peak_when_non_revolving(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.check_no_peak_when_non_revolving(fact_frame(spark, input_dir))


def check_excess_non_negative(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.check_excess_non_negative(fact_frame(spark, input_dir))


def check_utilization_non_negative(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.check_utilization_non_negative(fact_frame(spark, input_dir))


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fact, then run all checks on the stored fact and publish the
    report with it (each replacing its previous version)."""
    raw = _raw(spark, input_dir)
    checkpoint_root(spark)
    keyed = staging.first_wins(raw.register).checkpoint(eager=True)
    build = build_fact(raw, keyed=keyed)
    with warehouse(spark).begin() as pub:
        fact = pub.write("fact_daily_usage", build.fact)
        report = pub.write(
            "quality_report",
            Q.quality_report(
                raw,
                build.events,
                staging.stage_venue_capacity(raw.venue_capacity),
                staging.stage_partner_capacity(raw.partner_capacity),
                fact,
            ),
        )
    return report


# --- audits ----------------------------------------------------------------------


def events_without_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return A.events_without_policy(staging.first_wins(raw.register), raw.policies)


def conflicting_policy_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return A.conflicting_policy_rows(_raw(spark, input_dir).policies)


def conflicting_capacity_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return A.conflicting_capacity_rows(raw.venue_capacity, raw.partner_capacity)


def duplicate_event_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    return A.duplicate_event_ids(_raw(spark, input_dir).register)


def quarantine_register(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the clean register and the quarantine table together; return the
    quarantined rows' (file_row, _id, reason)."""
    checkpoint_root(spark)
    # Tag every row once; both tables are split from the materialised tags.
    tagged = A.quarantine_reason(_raw(spark, input_dir).register).checkpoint(eager=True)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    with warehouse(spark).begin() as pub:
        pub.write("venue_register_clean", clean)
        stored = pub.write("venue_register_quarantine", bad)
    return stored.select("file_row", "_id", "reason")


def late_arriving_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return A.late_arriving_events(staging.first_wins(_raw(spark, input_dir).register))


def capacity_coverage_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return A.capacity_coverage_gaps(raw.policies, raw.venue_capacity, raw.partner_capacity)


def venue_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return A.venue_presence(staging.first_wins(raw.register), raw.policies, raw.venue_capacity)


def cross_midnight_policy_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return A.cross_midnight_policy_mismatch(staging.first_wins(raw.register), raw.policies)


def idle_capacity_days(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    build = build_fact(raw)
    return A.idle_capacity_days(raw.venue_capacity, build.fact, raw.policies, build.events)


def policy_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return _publish_one(spark, "policy_history", H.policy_history(_raw(spark, input_dir).policies))


def capacity_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return H.capacity_change_log(raw.venue_capacity, raw.partner_capacity)


# --- reports ---------------------------------------------------------------------


def _keyed(spark: SparkSession, input_dir: str) -> tuple[RawTables, DataFrame]:
    raw = _raw(spark, input_dir)
    return raw, staging.first_wins(raw.register)


def event_occupancy_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.event_occupancy_trace(ev, raw.policies)


def hourly_occupancy_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.hourly_occupancy_profile(ev, raw.policies)


def shared_vs_venue_peaks(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.shared_vs_venue_peaks(ev, raw.policies)


def tie_sensitivity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.tie_sensitivity_report(ev, raw.policies)


def visit_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.visit_sessions(_keyed(spark, input_dir)[1])


def visit_duration_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.visit_duration_stats(R.visit_sessions(_keyed(spark, input_dir)[1]))


def weekday_hour_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.weekday_hour_heatmap(_keyed(spark, input_dir)[1])


def new_vs_returning_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.new_vs_returning_visitors(_keyed(spark, input_dir)[1])


def member_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.member_activity(ev, raw.policies)


def monthly_partner_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.monthly_partner_reach(ev, raw.policies)


def cross_partner_members(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return R.cross_partner_members(ev, raw.policies)


def frequent_visitors_topk(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.frequent_visitors_topk(_keyed(spark, input_dir)[1])


def event_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.event_source_mix(_keyed(spark, input_dir)[1])


def venue_daily_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.venue_daily_flow(_keyed(spark, input_dir)[1])


def denied_entries_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.denied_entries_daily(_keyed(spark, input_dir)[1])


def simultaneous_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.simultaneous_presence(R.visit_sessions(_keyed(spark, input_dir)[1]))


def member_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return P.member_churn(ev, raw.policies)


def member_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.member_cohort_retention(_keyed(spark, input_dir)[1])


def occupancy_as_of(spark: SparkSession, input_dir: str, as_of: dt.datetime = dt.datetime(2024, 11, 15, 18)) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return W.occupancy_as_of(ev, raw.policies, as_of)


def policy_what_if(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, ev = _keyed(spark, input_dir)
    return W.policy_what_if(ev, raw.policies, raw.venue_capacity, raw.partner_capacity)


def partner_daily_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.partner_daily_rollup(fact_frame(spark, input_dir))


def venue_monthly_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.venue_monthly_summary(fact_frame(spark, input_dir))


def rolling_utilization_7d(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.rolling_utilization_7d(fact_frame(spark, input_dir))


def top_venues_by_excess(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_venues_by_excess(fact_frame(spark, input_dir))


def over_capacity_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.over_capacity_streaks(fact_frame(spark, input_dir))


def utilization_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.utilization_percentiles(fact_frame(spark, input_dir))


# --- refresh jobs and export --------------------------------------------------------

# An embedded database that lives in this process only, for exports that must not
# start a server; pass another JDBC URL to `export_reporting_tables` for a real one.
IN_PROCESS_DATABASE = "jdbc:derby:memory:turnstile_reporting;create=true"


def daily_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild every table in full, publish them together and return the report."""
    return refresh.daily_refresh(_raw(spark, input_dir), warehouse(spark))


def _input_version(spark: SparkSession, input_dir: str) -> str:
    """A digest of the input folder and of the names, sizes and times of its files."""
    files = None
    for name in ("venue_register", "venue_daily_policies", "venue_daily_capacity", "partner_daily_capacity"):
        found = spark.read.parquet(f"{input_dir}/{name}.parquet").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = found if files is None else files.union(found)
    total = files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(f"{input_dir.rstrip('/')} {total}".encode()).hexdigest()[:32]


def backfill_daily_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the fact day by day, resuming finished days of the same input files."""
    store = TableStore(spark, workspace(spark, "backfill", _input_version(spark, input_dir)))
    return refresh.backfill_daily_facts(_raw(spark, input_dir), store)


def export_reporting_tables(spark: SparkSession, input_dir: str, url: str = IN_PROCESS_DATABASE) -> DataFrame:
    """Write the fact and both dimensions to a reporting database (replacing their
    contents) and read the fact back with a partitioned read."""
    build = build_fact(_raw(spark, input_dir))
    jdbc.write_tables(
        {"fact_daily_usage": build.fact, "dim_venues": build.dim_venues, "dim_partners": build.dim_partners}, url
    )
    back = jdbc.lower_case_columns(jdbc.read_table(spark, url, "fact_daily_usage", "local_date"))
    return back.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields])


# --- approximate counts and learned demand --------------------------------------------


def approx_daily_unique_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.approx_daily_unique_visitors(_keyed(spark, input_dir)[1])


def approx_monthly_partner_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store daily partner sketches, then roll months up from the stored sketches."""
    raw, ev = _keyed(spark, input_dir)
    store = warehouse(spark)
    with store.begin() as pub:
        sketches = pub.write("partner_daily_member_sketches", K.daily_partner_sketches(ev, raw.policies))
        days = pub.write(
            "partner_enter_days", R.enter_pairs(ev, raw.policies).select("partner_id", "local_date").distinct()
        )
    return K.approx_monthly_partner_reach(sketches, days)


def approx_utilization_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.approx_utilization_quantiles(fact_frame(spark, input_dir))


def approx_heavy_hitter_members(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.approx_heavy_hitter_members(_keyed(spark, input_dir)[1])


def usage_anomaly_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return M.usage_anomaly_days(fact_frame(spark, input_dir))


def capacity_recommendation(spark: SparkSession, input_dir: str) -> DataFrame:
    return M.capacity_recommendation(fact_frame(spark, input_dir))
