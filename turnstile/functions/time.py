"""Local-time arithmetic.

Event times are stored as UTC wall-clock `timestamp_ntz` values. Every venue's
business day is UTC shifted by a fixed number of hours, so the local day changes at
(24 - offset):00 UTC. Everything here stays in `timestamp_ntz`/`date`, which makes
results independent of the session time zone: `date + interval` and
`from_utc_timestamp` would return zoned timestamps instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours added to UTC to get the venues' local wall clock.
DEFAULT_OFFSET_HOURS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_time(ts: Column | str, hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Shift a `timestamp_ntz` by a fixed number of hours (NULL stays NULL)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return _col(ts).cast("date")


def local_date(ts: Column | str, hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Calendar date of the local wall clock."""
    return to_local_time(ts, hours).cast("date")


def local_hour(ts: Column | str, hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Hour of day (0-23) on the local wall clock."""
    return F.hour(to_local_time(ts, hours))


def date_plus_hours(d: Column | str, hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """A date at `hours`:00, as `timestamp_ntz` (cast first, then shift)."""
    return to_local_time(_col(d).cast("timestamp_ntz"), hours)


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")
