"""The usage fact, dimensions and checks on the hand-worked fixture and its
one-change variants."""

import datetime as dt

from fixture import REGISTER, expected_fact, raw_tables, register_rows, sorted_rows

from turnstile.operators import quality as Q
from turnstile.operators.staging import first_wins, stage_partner_capacity, stage_venue_capacity
from turnstile.plans.fact import build_fact
from turnstile.sources.schemas import FACT_COLUMNS


def test_fact_matches_hand_worked_rows(spark):
    fact = build_fact(raw_tables(spark)).fact
    assert tuple(fact.columns) == FACT_COLUMNS
    assert sorted_rows(fact) == expected_fact()


def test_dimensions(spark):
    b = build_fact(raw_tables(spark))
    venues = {r.venue_id: r for r in b.dim_venues.collect()}
    assert sorted(venues) == ["va", "vb", "vc", "vd", "ve", "vf", "vg", "vh"]
    assert [venues[v].venue_dummy_name for v in sorted(venues)] == [f"Venue {i}" for i in range(1, 9)]
    assert venues["va"].last_policy_date_utc == dt.date(2024, 10, 3)
    assert venues["va"].last_policy_date_local == dt.datetime(2024, 10, 3, 4, 0, 0)
    assert venues["vg"].last_policy_date_utc is None and venues["vh"].last_policy_date_local is None
    assert {r.timezone_offset_hours for r in venues.values()} == {4}
    partners = sorted((r.partner_id, r.partner_dummy_name) for r in b.dim_partners.collect())
    assert partners == [("p1", "Partner 1"), ("p2", "Partner 2"), ("p3", "Partner 3")]


def test_checks_on_fixture(spark):
    raw = raw_tables(spark)
    b = build_fact(raw)
    report = {
        (r.table_name, r.check_name): r.violations
        for r in Q.quality_report(
            raw,
            first_wins(raw.register),
            stage_venue_capacity(raw.venue_capacity),
            stage_partner_capacity(raw.partner_capacity),
            b.fact,
        ).collect()
    }
    assert len(report) == 31
    flagged = {k: v for k, v in report.items() if v}
    assert flagged == {
        ("fact_daily_usage", "usage_non_negative"): 1,
        ("fact_daily_usage", "utilization_non_negative"): 1,
        ("fact_daily_usage", "revolving_has_policy"): 1,
        ("fact_daily_usage", "revolving_has_capacity"): 1,
    }


def test_conflicting_policy_multiplies_events(spark):
    extra = [("2024-10-01", "p1", "va", "per-venue", "spa", True)]
    from fixture import POLICIES

    fact = build_fact(raw_tables(spark, policies=POLICIES + extra)).fact
    rows = {(r.local_date, r.venue_id): r for r in fact.collect() if r.venue_id == "va"}
    assert (rows[(dt.date(2024, 10, 1), "va")].total_checkins, rows[(dt.date(2024, 10, 1), "va")].peak_usage) == (8, 6)
    assert (rows[(dt.date(2024, 10, 2), "va")].total_checkins, rows[(dt.date(2024, 10, 2), "va")].peak_usage) == (2, 2)


def test_conflicting_capacity_splits_row(spark):
    from fixture import VENUE_CAPACITY

    fact = build_fact(raw_tables(spark, venue_capacity=VENUE_CAPACITY + [("2024-10-01", "va", 9)])).fact
    caps = sorted(r.capacity for r in fact.collect() if r.venue_id == "va" and r.local_date == dt.date(2024, 10, 1))
    assert caps == [2, 9]


def test_unknown_event_name_counts_zero(spark):
    reg = [r if r[0] != "e07" else (r[0], r[1], r[2], r[3], "denied") for r in REGISTER]
    fact = build_fact(raw_tables(spark, register=register_rows(reg))).fact
    row = [r for r in fact.collect() if r.local_date == dt.date(2024, 10, 3)]
    assert len(row) == 1 and row[0].peak_usage == 0


def test_null_user_not_counted(spark):
    reg = [r if r[0] != "e17" else (r[0], None, r[2], r[3], r[4]) for r in REGISTER]
    fact = build_fact(raw_tables(spark, register=register_rows(reg))).fact
    p3 = [r for r in fact.collect() if r.partner_id == "p3"][0]
    assert (p3.unique_checkins, p3.total_checkins) == (1, 3)


def test_null_flag_drops_rows(spark):
    from fixture import POLICIES

    pol = [r if r[2] != "vb" else (r[0], r[1], r[2], r[3], r[4], None) for r in POLICIES]
    fact = build_fact(raw_tables(spark, policies=pol)).fact
    assert not [r for r in fact.collect() if r.venue_id == "vb"]


def test_null_venue_gets_last_label(spark):
    reg = [r if r[0] != "e18" else (r[0], r[1], None, r[3], r[4]) for r in REGISTER]
    b = build_fact(raw_tables(spark, register=register_rows(reg)))
    names = {r.venue_id: r.venue_dummy_name for r in b.dim_venues.collect()}
    assert names[None] == "Venue 8"
    shared = [r for r in b.fact.collect() if r.venue_id is None]
    assert shared and all(r.venue_dummy_name is None for r in shared)


def test_empty_register_gives_empty_fact(spark):
    fact = build_fact(raw_tables(spark, register=[])).fact
    assert fact.count() == 0 and tuple(fact.columns) == FACT_COLUMNS


def test_independent_of_time_zone_and_partitions(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        raw = raw_tables(spark)
        raw = raw.replace(register=raw.register.repartition(5))
        assert sorted_rows(build_fact(raw).fact) == expected_fact()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_first_row_in_file_wins(spark):
    ev = {r._id: r for r in first_wins(raw_tables(spark).register).collect()}
    assert ev["e01"].user_id == "u1" and len(ev) == 18


def test_tie_order_sensitivity_on_fixture(spark):
    from turnstile.operators.analytics import tie_sensitivity_report

    raw = raw_tables(spark)
    rows = [tuple(r) for r in tie_sensitivity_report(first_wins(raw.register), raw.policies).collect()]
    # The p2 group has an enter and a leave at 06:00: peak 2 leaving first, 3 entering first.
    assert rows == [(dt.date(2024, 10, 1), "p2", None, "across-locations", 2, 3, 1)]


def test_occupancy_trace_peaks_equal_usage_peaks(spark):
    from turnstile.operators.analytics import event_occupancy_trace

    raw = raw_tables(spark)
    trace = event_occupancy_trace(first_wins(raw.register), raw.policies)
    peaks = {
        (r.local_date, r.partner_id, r.group_venue_id): r.m
        for r in trace.groupBy("local_date", "partner_id", "group_venue_id").agg({"occupancy": "max"})
        .withColumnRenamed("max(occupancy)", "m").collect()
    }
    fact = {(r.local_date, r.partner_id, r.venue_id): r.peak_usage for r in build_fact(raw).fact.collect() if r.is_revolving}
    assert peaks == fact
