"""Helpers to compare a Spark result with a plain-SQL statement run on DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("venue_register", "venue_daily_policies", "venue_daily_capacity", "partner_daily_capacity")


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (e.g. 'sf0.001' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, input_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, input_dir: str, float_cols=()):
    """The Spark result and the statement agree as multisets of rows (doubles to
    nine decimals) and in column names."""
    cols, expected = duckdb_rows(sql, input_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got), normalise(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
