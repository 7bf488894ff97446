"""Incremental, resumable and merging jobs end in the same state as a full run."""

import datetime as dt
import os

import pytest
from compare import assert_same, data_dir
from fixture import expected_fact, raw_tables, sorted_rows
from pyspark.sql import functions as F

from turnstile.operators.staging import first_wins
from turnstile.plans import jobs, refresh
from turnstile.plans.fact import FACT_DAILY_USAGE_SQL, build_fact
from turnstile.sources.store import TableStore
from turnstile.sources.tables import read_inputs


def test_backfill_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    store = TableStore(spark, os.path.join(tmp_path, "backfill"))
    raw = raw_tables(spark)
    usual, calls = refresh.daily_usage, []

    def failing(*args, **options):
        calls.append(1)
        if len(calls) > 1:
            raise RuntimeError("stopped")
        return usual(*args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "daily_usage", failing)
        with pytest.raises(RuntimeError):
            refresh.backfill_daily_facts(raw, store, parallel_days=1)
    done = sorted(n for n in store.versions() if n.startswith("fact_day_"))
    assert done == ["fact_day_20241001"]
    everything = refresh.backfill_daily_facts(raw, store)
    assert sorted_rows(everything) == expected_fact()
    # A rerun finds every day done and changes nothing.
    again = refresh.backfill_daily_facts(raw, store)
    assert sorted_rows(again) == expected_fact()


def test_backfill_matches_fact_on_odd_tables(spark, tmp_path):
    folder = data_dir("odd")
    store = TableStore(spark, os.path.join(tmp_path, "odd"))
    out = refresh.backfill_daily_facts(read_inputs(spark, folder), store, parallel_days=8)
    assert_same(out, FACT_DAILY_USAGE_SQL, folder)


def test_incremental_refresh_equals_full_rebuild(spark):
    folder = data_dir("odd")
    raw = read_inputs(spark, folder)
    cutoff = dt.datetime(2024, 11, 20)
    early = refresh.arrived_before(raw.register, cutoff)
    stored = build_fact(raw.replace(register=early)).fact.checkpoint()
    new_events = raw.register.join(early.select("file_row"), "file_row", "left_anti")
    assert_same(refresh.refresh_fact_days(stored, raw, new_events), FACT_DAILY_USAGE_SQL, folder)


def test_register_merge_is_insert_only_and_repeatable(spark, tmp_path):
    reg = read_inputs(spark, data_dir("odd")).register
    path = os.path.join(tmp_path, "register")
    first_wins(reg.filter(F.col("file_row") < 15000)).write.parquet(path)
    upload = reg.filter(F.col("file_row") >= 15000)
    def by_row(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: r[-1])

    once = by_row(refresh.append_register(spark, path, upload))
    twice = by_row(refresh.append_register(spark, path, upload))
    assert once == twice
    expected = by_row(first_wins(reg))
    assert once == expected


def test_policy_upsert_replaces_whole_venue_days(spark):
    # Made-up policy rows: one stored day replaced by a delivery with another row.
    schema = "date date, partner_id string, venue_id string, access_distribution string, venue_type string, is_revolving boolean"
    d1, d2 = dt.date(2024, 10, 1), dt.date(2024, 10, 2)
    stored = spark.createDataFrame(
        [(d1, "p1", "va", "per-venue", "pool", True), (d1, "p1", "va", "per-venue", "gym", True),
         (d2, "p1", "va", "per-venue", "pool", True), (d1, "p2", None, "per-venue", "pool", True)],
        schema,
    )
    delivery = spark.createDataFrame(
        [(d1, "p1", "va", "per-venue", "spa", False), (d1, "p9", None, "per-venue", "spa", False)], schema
    )
    out = sorted(tuple(r) for r in refresh.upsert_policies(stored, delivery).collect())
    assert out == sorted(
        [(d1, "p1", "va", "per-venue", "spa", False), (d2, "p1", "va", "per-venue", "pool", True),
         (d1, "p9", None, "per-venue", "spa", False)]
    )
    again = sorted(tuple(r) for r in refresh.upsert_policies(refresh.upsert_policies(stored, delivery), delivery).collect())
    assert again == out


def test_late_data_diff_is_empty_when_nothing_arrives_late(spark):
    raw = raw_tables(spark)
    assert refresh.late_data_fact_diff(raw, dt.datetime(2030, 1, 1)).count() == 0
    diff = refresh.late_data_fact_diff(raw, dt.datetime(2024, 10, 1, 7, 0, 0))
    assert {r.change for r in diff.collect()} <= {"added", "changed", "removed"} and diff.count() > 0


def test_daily_refresh_rerun_gives_identical_tables(spark, tmp_path):
    store = TableStore(spark, os.path.join(tmp_path, "wh"))
    raw = raw_tables(spark)
    a = sorted(tuple(r) for r in refresh.daily_refresh(raw, store).collect())
    fact_a = sorted_rows(store.read("fact_daily_usage"))
    b = sorted(tuple(r) for r in refresh.daily_refresh(raw, store).collect())
    assert a == b and sorted_rows(store.read("fact_daily_usage")) == fact_a == expected_fact()
    assert len(a) == 31


def test_backfill_keeps_folders_with_the_same_name_apart(spark, tmp_path):
    raw = raw_tables(spark)
    for folder, register in (("a", raw.register), ("b", raw.register.repartition(1).limit(1))):
        tables = {"venue_register": register, "venue_daily_policies": raw.policies, "venue_daily_capacity": raw.venue_capacity, "partner_daily_capacity": raw.partner_capacity}
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{folder}/day/{name}.parquet")
    assert sorted_rows(jobs.backfill_daily_facts(spark, f"{tmp_path}/a/day")) == expected_fact()
    assert jobs.backfill_daily_facts(spark, f"{tmp_path}/b/day").count() <= 1


def test_rows_without_an_id_stay_without_row_numbers(spark):
    rows = [(None, "x", None)] * 3 + [("1", "y", None)] * 2
    assert first_wins(spark.createDataFrame(rows, "_id string, v string, file_row long")).count() == 4


def test_incremental_refresh_finds_new_events_once(spark):
    raw = read_inputs(spark, data_dir("sf0.001"))
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    new = raw.register.filter("file_row % 50 = 0")
    stored = build_fact(raw).fact.checkpoint()
    refreshed = refresh.refresh_fact_days(stored, raw, new.mapInArrow(count, new.schema))
    assert refreshed.exceptAll(stored).isEmpty() and stored.exceptAll(refreshed).isEmpty()
    assert seen.value == new.count()
