"""Declared schemas of the four raw inputs and of the published tables.

Every field is nullable on purpose: bad rows must reach the data checks instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

REGISTER = "venue_register"
POLICIES = "venue_daily_policies"
VENUE_CAPACITY = "venue_daily_capacity"
PARTNER_CAPACITY = "partner_daily_capacity"
RAW_TABLES = (REGISTER, POLICIES, VENUE_CAPACITY, PARTNER_CAPACITY)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, TS, D, I, L, B, DBL = (
    T.StringType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.DoubleType(),
)

REGISTER_SCHEMA = _schema(
    ("_id", S),
    ("user_id", S),
    ("venue_id", S),
    ("created_at", TS),
    ("event_timestamp", TS),
    ("event_name", S),
    ("event_triggered_by", S),
    ("event_type", S),
    ("file_row", L),
)
# The register as uploaded: the position in the file takes the place of file_row.
UNNUMBERED_REGISTER_SCHEMA = T.StructType(REGISTER_SCHEMA.fields[:-1])
POLICIES_SCHEMA = _schema(
    ("date", D),
    ("partner_id", S),
    ("venue_id", S),
    ("access_distribution", S),
    ("venue_type", S),
    ("is_revolving", B),
)
VENUE_CAPACITY_SCHEMA = _schema(("date", D), ("venue_id", S), ("capacity_adults", I))
PARTNER_CAPACITY_SCHEMA = _schema(("date", D), ("partner_id", S), ("capacity_adults", I))

RAW_SCHEMAS = {
    REGISTER: REGISTER_SCHEMA,
    POLICIES: POLICIES_SCHEMA,
    VENUE_CAPACITY: VENUE_CAPACITY_SCHEMA,
    PARTNER_CAPACITY: PARTNER_CAPACITY_SCHEMA,
}

# The seven content columns of the register (every declared column but _id).
REGISTER_CONTENT_COLUMNS = (
    "user_id",
    "venue_id",
    "created_at",
    "event_timestamp",
    "event_name",
    "event_triggered_by",
    "event_type",
)
REGISTER_SOURCE_COLUMNS = ("_id",) + REGISTER_CONTENT_COLUMNS

USAGE_SCHEMA = _schema(
    ("local_date", D),
    ("partner_id", S),
    ("venue_id", S),
    ("is_revolving", B),
    ("access_distribution", S),
    ("unique_checkins", L),
    ("total_checkins", L),
    ("peak_usage", L),
    ("capacity", L),
    ("capacity_utilization", DBL),
    ("excess_usage", L),
)
FACT_SCHEMA = _schema(
    ("local_date", D),
    ("partner_id", S),
    ("partner_dummy_name", S),
    ("venue_id", S),
    ("venue_dummy_name", S),
    ("is_revolving", B),
    ("access_distribution", S),
    ("unique_checkins", L),
    ("total_checkins", L),
    ("peak_usage", L),
    ("capacity", L),
    ("capacity_utilization", DBL),
    ("excess_usage", L),
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
USAGE_COLUMNS = tuple(f.name for f in USAGE_SCHEMA.fields)
FACT_KEY = ("local_date", "partner_id", "venue_id", "is_revolving", "access_distribution", "capacity")
