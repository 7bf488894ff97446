"""Streaming jobs, run over landed files with a stop and restart in the middle,
end with the batch results; late lower file_row rows replace earlier winners."""

import datetime as dt
import os

import pytest
from fixture import  register_rows
from pyspark.sql import functions as F
from turnstile.operators.staging import first_wins
from turnstile.sources.schemas import REGISTER_SCHEMA
from turnstile.streaming import batch_log
from turnstile.streaming.register import arrivals, event_winners, register_stream


def _land(spark, rows, folder, chunk):
    df = spark.createDataFrame(rows, REGISTER_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, f"chunk-{chunk:03d}"))


def _split_runs(spark, tmp_path, job, batches, **kw):
    landing, work = os.path.join(tmp_path, "landing"), os.path.join(tmp_path, "work")
    result = None
    for i, rows in enumerate(batches):
        _land(spark, rows, landing, i)
        result = job(spark, landing + "/*", work, **kw)
    return result


def _arrival_batches():
    rows = register_rows()
    # The late duplicate of e01 (file_row 18) lands first; the true first row later.
    return [rows[10:], rows[:10]]


def test_merged_segments_equal_single_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = batch_log.BatchLog(spark, f"{tmp_path}/log", "k long, n long", lambda r: r.groupBy("k", "day").sum("n").select("k", F.col("sum(n)").alias("n"), "day"))
    for batch in range(7):
        log.append(batch, spark.createDataFrame([(k, 1, f"d{k % 2}") for k in range(batch + 1)], "k long, n long, day string"))
        assert sorted((r.k, r.n) for r in log.read(batch).collect()) == [(k, batch + 1 - k) for k in range(batch + 1)]
    assert {r.k for r in log.read(6, ["d1"]).collect()} == {1, 3, 5}
    assert log.read(-1).count() == 0


def test_winners_are_kept_without_python(spark, tmp_path):
    _land(spark, register_rows(), f"{tmp_path}/in", 0)
    for first_arrival in (True, False):
        winners = event_winners(register_stream(spark, f"{tmp_path}/in/*"), first_arrival)
        plan = winners._jdf.queryExecution().toString()
        assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_rows_are_checked_without_python(spark, tmp_path):
    _land(spark, register_rows(), f"{tmp_path}/in", 0)
    plan = arrivals(register_stream(spark, f"{tmp_path}/in/*"))._jdf.queryExecution().toString()
    assert "Deduplicate" in plan and "Python" not in plan and "Pandas" not in plan
