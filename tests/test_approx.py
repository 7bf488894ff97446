"""Approximate and learned queries against exact brute-force answers."""

import datetime as dt
import math

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from turnstile.operators import models, sketches
from turnstile.operators.analytics import enter_pairs, keyed_enters
from turnstile.operators.staging import first_wins
from turnstile.plans import jobs
from turnstile.sources.tables import read_inputs

TABLES = ["odd", "sf0.01"]


@pytest.mark.parametrize("tables", TABLES)
def test_daily_visitor_estimates_within_ten_percent(spark, tables):
    ev = first_wins(read_inputs(spark, data_dir(tables)).register)
    exact = {
        (r.venue_id, r.local_date): (r.n, r.enters)
        for r in keyed_enters(ev).groupBy("venue_id", "local_date")
        .agg(F.count_distinct("user_id").alias("n"), F.count("*").alias("enters"))
        .collect()
    }
    got = {(r.venue_id, r.local_date): r for r in sketches.approx_daily_unique_visitors(ev).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        n, enters = exact[k]
        assert r.enters == enters
        assert abs(r.visitors_estimate - n) <= 0.1 * n


@pytest.mark.parametrize("tables", TABLES)
def test_monthly_reach_from_daily_sketches_within_five_percent(spark, tables):
    raw = read_inputs(spark, data_dir(tables))
    ev = first_wins(raw.register)
    pairs = enter_pairs(ev, raw.policies).withColumn("month", F.trunc("local_date", "month"))
    exact = {
        (r.month, r.partner_id): r.n
        for r in pairs.groupBy("month", "partner_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    days = enter_pairs(ev, raw.policies).select("partner_id", "local_date").distinct()
    got = sketches.approx_monthly_partner_reach(sketches.daily_partner_sketches(ev, raw.policies), days).collect()
    assert {(r.month, r.partner_id) for r in got} == set(exact)
    for r in got:
        assert abs(r.members_estimate - exact[(r.month, r.partner_id)]) <= 0.05 * exact[(r.month, r.partner_id)]


@pytest.mark.parametrize("tables", TABLES)
def test_utilization_quantiles_rank_error(spark, tables):
    fact = jobs.fact_frame(spark, data_dir(tables))
    values = {}
    for r in fact.filter(F.col("capacity_utilization").isNotNull()).collect():
        key = (dt.date(r.local_date.year, r.local_date.month, 1), r.is_revolving, r.access_distribution)
        values.setdefault(key, []).append(r.capacity_utilization)
    for r in sketches.approx_utilization_quantiles(fact).collect():
        vals = values[(r.month, r.is_revolving, r.access_distribution)]
        assert r.rows == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (p - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (p + 0.01) * len(vals)


@pytest.mark.parametrize("tables", TABLES)
def test_heavy_hitters_bounds(spark, tables):
    ev = first_wins(read_inputs(spark, data_dir(tables)).register)
    enters = ev.filter((F.col("event_name") == "enter") & F.col("user_id").isNotNull())
    counts = {r.user_id: r.c for r in enters.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    n = sum(counts.values())
    got = {r.user_id: r.enters_estimate for r in sketches.approx_heavy_hitter_members(ev).collect()}
    for u, f in counts.items():
        if f >= 0.001 * n:
            assert u in got
    for u, est in got.items():
        assert counts[u] >= 0.0005 * n
        assert counts[u] <= est <= counts[u] + 0.0005 * n


def test_heavy_hitters_bound_holds_with_tiny_summaries(spark):
    # Made-up members: one heavy account among many light ones, spread over
    # partitions, with summaries far smaller than the number of members.
    rows = [("heavy",)] * 300 + [(f"m{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id string").repartition(7).withColumn("event_name", F.lit("enter"))
    got = {r.user_id: r.enters_estimate for r in sketches.approx_heavy_hitter_members(df, 0.05, 0.01).collect()}
    assert set(got) == {"heavy"} and 300 <= got["heavy"] <= 300 + math.ceil(0.01 * 3300)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_beats_seasonal_naive(spark, tables):
    fact = jobs.fact_frame(spark, data_dir(tables)).cache()
    train_end, horizon_end = dt.date(2024, 12, 17), dt.date(2024, 12, 31)
    fc = models.forecast_daily_usage(fact, train_end, horizon_end)
    assert fc.filter(F.col("predicted_usage") < 0).count() == 0
    assert fc.filter((F.col("local_date") <= F.lit(train_end)) | (F.col("local_date") > F.lit(horizon_end))).count() == 0
    err = models.forecast_errors(fact, fc, train_end, horizon_end).collect()[0]
    assert err.rows > 0 and err.model_mae <= err.naive_mae


def test_forecast_uses_training_days_only(spark):
    fact = jobs.fact_frame(spark, data_dir("sf0.01"))
    train_end, horizon_end = dt.date(2024, 12, 17), dt.date(2024, 12, 31)
    # Changing every value after the training cut leaves the forecast unchanged.
    altered = fact.withColumn(
        "peak_usage", F.when(F.col("local_date") > F.lit(train_end), F.lit(999)).otherwise(F.col("peak_usage"))
    )
    a = sorted(tuple(r) for r in models.forecast_daily_usage(fact, train_end, horizon_end).collect())
    b = sorted(tuple(r) for r in models.forecast_daily_usage(altered, train_end, horizon_end).collect())
    assert a == b


def test_capacity_recommendation_is_demand_quantile(spark):
    fact = jobs.fact_frame(spark, data_dir("sf0.01"))
    rec = models.capacity_recommendation(fact, turned_away_cost=1.0, unused_cost=1.0).collect()
    assert rec
    for r in rec:
        assert r.recommended_capacity >= 0 and r.days > 0
        assert r.avg_turned_away >= 0 and r.avg_unused >= 0


def test_capacity_recommendation_matches_brute_force_quantile(spark):
    fact = jobs.fact_frame(spark, data_dir("odd")).cache()
    days = {}
    for r in fact.collect():
        owner = ("venue", r.venue_id) if r.venue_id is not None else ("partner", r.partner_id)
        if owner[1] is None:
            continue
        usage = r.peak_usage if r.is_revolving else r.unique_checkins
        key = (*owner, r.is_revolving)
        day = days.setdefault(key, {})
        day[r.local_date] = max(day.get(r.local_date, usage), usage)
    got = {(r.owner_kind, r.owner_id, r.is_revolving): r for r in models.capacity_recommendation(fact, 3.0, 1.0).collect()}
    assert set(got) == set(days)
    for key, per_day in days.items():
        demand = sorted(max(v, 0) for v in per_day.values())
        rank = math.ceil(0.75 * len(demand))  # critical ratio 3 / (3 + 1)
        rec = got[key]
        assert rec.days == len(demand) and rec.recommended_capacity == demand[rank - 1]
        assert abs(rec.avg_turned_away - sum(max(d - demand[rank - 1], 0) for d in demand) / len(demand)) < 1e-9
