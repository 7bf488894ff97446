"""Column expressions shared by every job.

All helpers return `pyspark.sql.Column` objects built from built-in functions, so
they stay inside whole-stage code generation and never evaluate Python per row.
"""

from turnstile.functions.measures import (
    ACCESS_DISTRIBUTIONS,
    ACROSS_LOCATIONS,
    EVENT_NAMES,
    EVENT_TYPES,
    PER_VENUE,
    capacity_utilization,
    enter_flag,
    event_delta,
    excess_usage,
    ordinal_label,
    zero_fill,
)
from turnstile.functions.time import (
    DEFAULT_OFFSET_HOURS,
    date_plus_hours,
    local_date,
    local_hour,
    month_start,
    to_local_time,
    utc_date,
)

__all__ = [
    "ACCESS_DISTRIBUTIONS",
    "ACROSS_LOCATIONS",
    "DEFAULT_OFFSET_HOURS",
    "EVENT_NAMES",
    "EVENT_TYPES",
    "PER_VENUE",
    "capacity_utilization",
    "date_plus_hours",
    "enter_flag",
    "event_delta",
    "excess_usage",
    "local_date",
    "local_hour",
    "month_start",
    "ordinal_label",
    "to_local_time",
    "utc_date",
    "zero_fill",
]
