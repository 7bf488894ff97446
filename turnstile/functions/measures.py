"""Event encoding and usage measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted values of the raw tables (compared exactly: case and spaces count).
EVENT_NAMES = ("enter", "leave")
EVENT_TYPES = ("scan", "venue", "manual", "auto", "location", "system")
PER_VENUE = "per-venue"
ACROSS_LOCATIONS = "across-locations"
ACCESS_DISTRIBUTIONS = (PER_VENUE, ACROSS_LOCATIONS)


def event_delta(event_name: Column | str = "event_name") -> Column:
    """+1 for an exact 'enter', -1 for an exact 'leave', 0 for anything else or NULL."""
    c = F.col(event_name) if isinstance(event_name, str) else event_name
    return (
        F.when(c == F.lit("enter"), F.lit(1))
        .when(c == F.lit("leave"), F.lit(-1))
        .otherwise(F.lit(0))
    )


def enter_flag(delta: Column | str = "delta") -> Column:
    c = F.col(delta) if isinstance(delta, str) else delta
    return F.when(c == 1, F.lit(1)).otherwise(F.lit(0))


def capacity_utilization(usage: Column, capacity: Column) -> Column:
    """usage / capacity as double; NULL when capacity is NULL or 0 (never raises)."""
    return F.try_divide(usage.cast("double"), capacity.cast("double"))


def excess_usage(usage: Column, capacity: Column) -> Column:
    """usage - capacity when positive, else 0; a NULL capacity gives 0."""
    return F.greatest(usage - capacity, F.lit(0)).cast("bigint")


def zero_fill(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def ordinal_label(prefix: str, n: Column) -> Column:
    """'<prefix> <n>', e.g. 'Venue 3'."""
    return F.concat(F.lit(prefix + " "), n.cast("string"))
