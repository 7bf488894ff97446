"""A small hand-worked input: venues va..vh, partners p1..p4, 1-3 October 2024.

All ids and events are made up for the tests. Expected values were worked out by
hand from the rules of the usage fact.
"""

from __future__ import annotations

import datetime as dt

from turnstile.sources.schemas import (
    PARTNER_CAPACITY_SCHEMA,
    POLICIES_SCHEMA,
    REGISTER_SCHEMA,
    VENUE_CAPACITY_SCHEMA,
)
from turnstile.sources.tables import RawTables

# _id, user_id, venue_id, event_timestamp, event_name (file_row = position)
REGISTER = [
    ("e01", "u1", "va", "2024-10-01 05:00:00", "enter"),
    ("e02", "u2", "va", "2024-10-01 05:10:00", "enter"),
    ("e03", "u3", "va", "2024-10-01 05:20:00", "enter"),
    ("e04", "u1", "va", "2024-10-01 06:00:00", "leave"),
    ("e05", "u1", "va", "2024-10-01 19:59:59", "enter"),
    ("e06", "u4", "va", "2024-10-01 20:00:00", "enter"),
    ("e07", "u4", "va", "2024-10-03 04:00:00", "leave"),
    ("e08", "u1", "vb", "2024-10-01 05:00:00", "enter"),
    ("e09", "u1", "vb", "2024-10-01 06:00:00", "leave"),
    ("e10", "u1", "vb", "2024-10-01 08:00:00", "enter"),
    ("e11", "u5", "vc", "2024-10-01 05:00:00", "enter"),
    ("e12", "u6", "vd", "2024-10-01 05:30:00", "enter"),
    ("e13", "u7", "vd", "2024-10-01 06:00:00", "enter"),
    ("e14", "u5", "vc", "2024-10-01 06:00:00", "leave"),
    ("e15", "u8", "ve", "2024-10-01 05:00:00", "enter"),
    ("e16", "u8", "vf", "2024-10-01 09:00:00", "enter"),
    ("e17", "u9", "vf", "2024-10-01 10:00:00", "enter"),
    ("e18", "u9", "vh", "2024-10-01 11:00:00", "enter"),
    ("e01", "u9", "va", "2024-10-01 05:05:00", "enter"),
]

POLICIES = [
    ("2024-10-01", "p1", "va", "per-venue", "pool", True),
    ("2024-10-01", "p1", "va", "per-venue", "pool", True),
    ("2024-10-03", "p1", "va", "per-venue", "pool", True),
    ("2024-10-01", "p1", "vb", "per-venue", "gym", False),
    ("2024-10-01", "p2", "vc", "across-locations", "beach", True),
    ("2024-10-01", "p2", "vd", "across-locations", "beach", True),
    ("2024-10-01", "p3", "ve", "across-locations", "gym", False),
    ("2024-10-01", "p3", "vf", "across-locations", "gym", False),
]

VENUE_CAPACITY = [
    ("2024-10-01", "va", 2),
    ("2024-10-01", "va", 2),
    ("2024-10-03", "va", 2),
    ("2024-10-01", "vb", 0),
    ("2024-10-01", "vg", 5),
]

PARTNER_CAPACITY = [
    ("2024-10-01", "p2", 4),
    ("2024-10-01", "p3", 1),
    ("2024-10-01", "p4", 9),
]

# local_date, partner_id, partner_dummy_name, venue_id, venue_dummy_name, is_revolving,
# access_distribution, unique_checkins, total_checkins, peak_usage, capacity,
# capacity_utilization, excess_usage
EXPECTED_FACT = [
    ("2024-10-01", "p1", "Partner 1", "va", "Venue 1", True, "per-venue", 0, 4, 3, 2, 1.5, 1),
    ("2024-10-02", "p1", "Partner 1", "va", "Venue 1", True, "per-venue", 0, 1, 1, None, None, 0),
    ("2024-10-03", "p1", "Partner 1", "va", "Venue 1", True, "per-venue", 0, 0, -1, 2, -0.5, 0),
    ("2024-10-01", "p1", "Partner 1", "vb", "Venue 2", False, "per-venue", 1, 2, None, 0, None, 1),
    ("2024-10-01", "p2", "Partner 2", None, None, True, "across-locations", 0, 3, 2, 4, 0.5, 0),
    ("2024-10-01", "p3", "Partner 3", None, None, False, "across-locations", 2, 3, None, 1, 2.0, 1),
]


def _d(s):
    return dt.date.fromisoformat(s) if s is not None else None


def _ts(s):
    return dt.datetime.fromisoformat(s) if s is not None else None


def register_rows(rows=REGISTER):
    out = []
    for i, (eid, user, venue, ts, name) in enumerate(rows):
        t = _ts(ts)
        out.append((eid, user, venue, t, t, name, "user", "scan", i))
    return out


def raw_tables(spark, register=None, policies=None, venue_capacity=None, partner_capacity=None) -> RawTables:
    reg = register if register is not None else register_rows()
    pol = [(_d(r[0]),) + tuple(r[1:]) for r in (policies if policies is not None else POLICIES)]
    vc = [(_d(r[0]),) + tuple(r[1:]) for r in (venue_capacity if venue_capacity is not None else VENUE_CAPACITY)]
    pc = [(_d(r[0]),) + tuple(r[1:]) for r in (partner_capacity if partner_capacity is not None else PARTNER_CAPACITY)]
    return RawTables(
        register=spark.createDataFrame(reg, REGISTER_SCHEMA),
        policies=spark.createDataFrame(pol, POLICIES_SCHEMA),
        venue_capacity=spark.createDataFrame(vc, VENUE_CAPACITY_SCHEMA),
        partner_capacity=spark.createDataFrame(pc, PARTNER_CAPACITY_SCHEMA),
    )


def expected_fact(rows=EXPECTED_FACT):
    return sorted(
        [(_d(r[0]),) + tuple(r[1:]) for r in rows], key=lambda r: tuple("" if v is None else str(v) for v in r)
    )


def sorted_rows(df):
    return sorted([tuple(r) for r in df.collect()], key=lambda r: tuple("" if v is None else str(v) for v in r))
