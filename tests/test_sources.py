"""CSV ingest, published tables and the reporting export."""

import os

import pytest
from compare import assert_same, data_dir

from turnstile.operators.staging import REGISTER_FIRST_WINS_SQL
from turnstile.plans import refresh
from turnstile.sources.csv import read_raw_csv
from turnstile.sources.store import TableStore, workspace
from turnstile.sources.tables import read_inputs


def _write(tmp_path, name, text):
    p = os.path.join(tmp_path, name)
    with open(p, "w") as f:
        f.write(text)
    return p


def test_csv_binds_by_header_name_and_keeps_text(spark, tmp_path):
    path = _write(
        tmp_path,
        "p.csv",
        "venue_id,date,is_revolving,partner_id,access_distribution\n"
        "va,2024-10-01,TRUE, p1,Per-Venue\n"
        "vb,2024-10-02,false,,across-locations\n",
    )
    rows = sorted(tuple(r) for r in read_raw_csv(spark, path, "venue_daily_policies").collect())
    assert [r[2] for r in rows] == ["va", "vb"]
    assert rows[0][1] == " p1" and rows[0][3] == "Per-Venue" and rows[0][5] is True
    assert rows[1][1] is None and rows[1][4] is None and rows[1][5] is False


@pytest.mark.parametrize(
    "text",
    [
        "date,venue_id,capacity_adults\n2024-10-01,va,80.0\n",
        "date,venue_id,capacity_adults\n2024-10-01,va,eighty\n",
        "date,venue_id,capacity_adults\n01/10/2024,va,80\n",
        "date,venue_id,capacity_adults,colour\n2024-10-01,va,80,red\n",
    ],
)
def test_csv_rejects_bad_cells_and_unknown_columns(spark, tmp_path, text):
    path = _write(tmp_path, "c.csv", text)
    store = TableStore(spark, os.path.join(tmp_path, "store"))
    with pytest.raises(Exception):
        refresh.ingest_csv(spark, path, "venue_daily_capacity", store)
    assert not store.exists("venue_daily_capacity")


def test_failed_load_leaves_previous_snapshot(spark, tmp_path):
    good = {
        "venue_register": _write(
            tmp_path,
            "r.csv",
            "_id,user_id,venue_id,created_at,event_timestamp,event_name,event_triggered_by,event_type,file_row\n"
            "e1,u1,va,2024-10-01 05:00:00,2024-10-01 05:00:00,enter,user,scan,0\n"
            "e1,u2,va,2024-10-01 06:00:00,2024-10-01 06:00:00,enter,user,scan,1\n",
        ),
        "venue_daily_policies": _write(
            tmp_path, "p.csv", "date,partner_id,venue_id,access_distribution,venue_type,is_revolving\n"
            "2024-10-01,p1,va,per-venue,pool,true\n"
        ),
        "venue_daily_capacity": _write(tmp_path, "v.csv", "date,venue_id,capacity_adults\n2024-10-01,va,2\n"),
        "partner_daily_capacity": _write(tmp_path, "pc.csv", "date,partner_id,capacity_adults\n2024-10-01,p1,4\n"),
    }
    store = TableStore(spark, os.path.join(tmp_path, "raw"))
    counts = {r.table_name: r.rows_loaded for r in refresh.load_snapshot(spark, good, store).collect()}
    assert counts == {
        "venue_register": 1,
        "venue_daily_policies": 1,
        "venue_daily_capacity": 1,
        "partner_daily_capacity": 1,
    }
    bad = dict(good, partner_daily_capacity=_write(tmp_path, "bad.csv", "date,partner_id,capacity_adults\nx,p1,4\n"))
    with pytest.raises(Exception):
        refresh.load_snapshot(spark, bad, store)
    assert store.read("venue_register").count() == 1
    assert store.read("partner_daily_capacity").count() == 1


def test_export_round_trip_through_in_process_database(spark):
    from turnstile.plans import fact, jobs

    folder = data_dir("odd")
    assert_same(jobs.export_reporting_tables(spark, folder), fact.FACT_DAILY_USAGE_SQL, folder)


def test_register_csv_round_trip(spark):
    folder = data_dir("sf0.001")
    out = workspace(spark, "test-csv")
    reg = read_inputs(spark, folder).register
    reg.select(*reversed(reg.columns)).coalesce(1).write.option("header", True).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).mode("overwrite").csv(out)
    store = TableStore(spark, out + "-store")
    assert_same(refresh.ingest_csv(spark, out, "venue_register", store), REGISTER_FIRST_WINS_SQL, folder)
