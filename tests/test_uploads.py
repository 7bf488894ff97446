"""Uploads without row numbers, and the job that goes from uploads to the check report."""

import csv
import os

import pytest
from compare import assert_same, data_dir
from fixture import expected_fact, sorted_rows

from turnstile.operators.quality import QUALITY_REPORT_SQL
from turnstile.operators.staging import first_wins
from turnstile.plans import refresh
from turnstile.sources.csv import POSITION, read_csv, read_unnumbered_register
from turnstile.sources.schemas import RAW_TABLES, REGISTER, UNNUMBERED_REGISTER_SCHEMA
from turnstile.sources.store import TableStore
from turnstile.sources.tables import read_inputs

COLUMNS = [f.name for f in UNNUMBERED_REGISTER_SCHEMA.fields]


def _upload(folder, name, columns, rows, files=1):
    """Rows as CSV files below `folder`/`name`, in order, with the columns reversed."""
    path = os.path.join(folder, name)
    os.makedirs(path)
    size = -(-len(rows) // files) or 1
    for k in range(files):
        with open(os.path.join(path, f"part-{k:03d}.csv"), "w", newline="") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(reversed(columns))
            out.writerows([("" if v is None else v) for v in reversed(r)] for r in rows[k * size : (k + 1) * size])
    return path


def _events(n=400):
    """Made-up events whose ids come again later with other content, some without an id,
    and text with commas, quotes, line breaks and outer spaces."""
    odd = ["a,b", 'say "hi"', "two\nlines", "two\r\nlines", " outer ", "back\\slash", "x\n\n,\"y\"\n"]
    return [
        (None if k % 11 == 0 else f"e{k * 7 % 150}", f"u{k}", "va", "2024-10-01 05:00:00.000001", None, "enter", odd[k % len(odd)], "scan")
        for k in range(n)
    ]


def _expected(rows):
    seen, kept = set(), []
    for r in rows:
        if r[0] is None or r[0] not in seen:
            kept.append((r[0], r[1], r[6]))
            seen.add(r[0])
    return sorted(kept, key=str)


@pytest.mark.parametrize("files", [1, 3, 17])
def test_first_row_in_the_upload_wins(spark, tmp_path, files):
    rows = _events()
    store = TableStore(spark, f"{tmp_path}/store")
    out = refresh.ingest_unnumbered_register(spark, _upload(tmp_path, "register", COLUMNS, rows, files), store)
    assert out.columns == COLUMNS
    assert sorted(((r._id, r.user_id, r.event_triggered_by) for r in out.collect()), key=str) == _expected(rows)


def test_first_row_does_not_depend_on_how_files_are_split(spark, tmp_path):
    rows = [(*r[:6], "user", r[7]) for r in _events()]
    path = _upload(tmp_path, "register", COLUMNS, rows, 3)
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("700b", "5k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            upload = read_csv(spark, path, UNNUMBERED_REGISTER_SCHEMA, positions=True)
            assert upload.rdd.getNumPartitions() > 3
            kept = first_wins(upload, order=POSITION).collect()
            assert sorted(((r._id, r.user_id, r.event_triggered_by) for r in kept), key=str) == _expected(rows)
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)


def test_files_with_different_headers_fail(spark, tmp_path):
    path = _upload(tmp_path, "register", COLUMNS, _events(9))
    with open(os.path.join(path, "part-9.csv"), "w") as f:
        f.write(",".join(COLUMNS) + "\n" + "e1,u1,va,,,enter,user,scan\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_unnumbered_register(spark, path).collect()


def _table_uploads(spark, folder, out):
    tables, files = read_inputs(spark, folder).by_name(), {}
    for name in RAW_TABLES:
        rows = [tuple(r) for r in (tables[name].orderBy("file_row") if name == REGISTER else tables[name]).collect()]
        columns = tables[name].columns
        if name == REGISTER:
            columns, rows = COLUMNS, [r[:-1] for r in rows]
        files[name] = _upload(out, name, columns, rows, 3)
    return files


def test_refresh_from_uploads_equals_the_checks_on_the_tables(spark, tmp_path):
    folder, store = data_dir("odd"), TableStore(spark, f"{tmp_path}/store")
    assert_same(refresh.refresh_from_uploads(spark, _table_uploads(spark, folder, tmp_path), store), QUALITY_REPORT_SQL, folder)
    from turnstile.plans.fact import FACT_DAILY_USAGE_SQL

    assert_same(store.read("fact_daily_usage"), FACT_DAILY_USAGE_SQL, folder)


def test_a_stopped_refresh_leaves_everything_as_it_was(spark, tmp_path, monkeypatch):
    from fixture import raw_tables

    tables, files = raw_tables(spark).by_name(), {}
    for name in RAW_TABLES:
        columns = COLUMNS if name == REGISTER else tables[name].columns
        rows = (tables[name].orderBy("file_row") if name == REGISTER else tables[name]).select(*columns).collect()
        files[name] = _upload(tmp_path, name, columns, [tuple(r) for r in rows])
    store = TableStore(spark, f"{tmp_path}/store")
    report = sorted_rows(refresh.refresh_from_uploads(spark, files, store))
    before = store.versions()
    assert len(before) == 12 and sorted_rows(store.read("fact_daily_usage")) == expected_fact()

    def stopped(*args, **kw):
        raise RuntimeError("stopped")

    for step in ("label_usage", "dim_partners"):
        with monkeypatch.context() as patch:
            patch.setattr(refresh, step, stopped)
            with pytest.raises(RuntimeError):
                refresh.refresh_from_uploads(spark, files, store)
    bad = files | {"partner_daily_capacity": _upload(tmp_path, "bad", ["date", "partner_id", "capacity_adults"], [("2024-10-01", "p1", "80.0")])}
    for broken in (bad, files | {REGISTER: f"{tmp_path}/absent"}):
        with pytest.raises(Exception):
            refresh.refresh_from_uploads(spark, broken, store)
    assert store.versions() == before and sorted_rows(store.read("quality_report")) == report
