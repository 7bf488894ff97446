"""The raw key and the staging layer.

`first_wins` enforces the register's event-id key the way the raw table does:
the first uploaded row of an id wins, whatever the later rows hold. The staging
functions rename, derive local time and drop exact copies, nothing more; in
particular conflicting snapshot rows stay, because the usage fact depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import DEFAULT_OFFSET_HOURS, local_date, to_local_time, utc_date


def first_wins(register: DataFrame, key: str = "_id", order: str = "file_row") -> DataFrame:
    """One row per non-NULL key, the one with the lowest `order`; NULL keys all kept.

    Written as `row_number() == 1` over the key: Catalyst turns the filter into a
    window group limit that also runs before the shuffle, so repeats are thinned
    map-side and only one row per key and partition crosses the network. A row
    with a NULL key forms a group of its own, whatever it holds, so it is kept and
    never merged.
    """
    solo = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    w = Window.partitionBy(F.col(key), F.col("_solo")).orderBy(F.col(order).asc_nulls_last())
    ranked = register.withColumn("_solo", solo).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank", "_solo")


def stage_register(register: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Key the log by event id and add local time and both calendar dates."""
    return stage_keyed_register(first_wins(register), offset_hours)


def stage_keyed_register(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Add local time and both calendar dates to a log already keyed by event id."""
    return events.select(
        "_id",
        "user_id",
        "venue_id",
        "event_name",
        "event_triggered_by",
        "event_type",
        F.col("created_at").alias("created_at_utc"),
        F.col("event_timestamp").alias("event_timestamp_utc"),
        to_local_time("event_timestamp", offset_hours).alias("event_timestamp_local"),
        utc_date("event_timestamp").alias("event_date_utc"),
        local_date("event_timestamp", offset_hours).alias("event_date_local"),
        "file_row",
    )


def stage_policies(policies: DataFrame) -> DataFrame:
    """Rename the date and drop exact copies; conflicting rows all stay."""
    return policies.select(
        F.col("date").alias("policy_date_utc"),
        "partner_id",
        "venue_id",
        "access_distribution",
        "venue_type",
        "is_revolving",
    ).distinct()


def stage_venue_capacity(capacity: DataFrame) -> DataFrame:
    """Rename the date and drop exact copies; the `_utc` name is kept although the
    date is compared with local dates downstream."""
    return capacity.select(
        F.col("date").alias("capacity_date_utc"), "venue_id", "capacity_adults"
    ).distinct()


def stage_partner_capacity(capacity: DataFrame) -> DataFrame:
    return capacity.select(
        F.col("date").alias("capacity_date_utc"), "partner_id", "capacity_adults"
    ).distinct()


# Plain-SQL statements of the staging steps, for tests (see turnstile.duckdb_sql).
REGISTER_FIRST_WINS_SQL = S.with_ctes(S.KEYED_EVENTS, "SELECT * FROM keyed")
STAGE_REGISTER_SQL = S.with_ctes(
    S.KEYED_EVENTS,
    """SELECT _id, user_id, venue_id, event_name, event_triggered_by, event_type,
              created_at AS created_at_utc, event_timestamp AS event_timestamp_utc,
              event_timestamp + INTERVAL 4 HOUR AS event_timestamp_local,
              CAST(event_timestamp AS DATE) AS event_date_utc,
              CAST(event_timestamp + INTERVAL 4 HOUR AS DATE) AS event_date_local, file_row
       FROM keyed""",
)
STAGE_POLICIES_SQL = """SELECT DISTINCT date AS policy_date_utc, partner_id, venue_id, access_distribution,
       venue_type, is_revolving FROM venue_daily_policies"""
STAGE_VENUE_CAPACITY_SQL = """SELECT DISTINCT date AS capacity_date_utc, venue_id, capacity_adults
FROM venue_daily_capacity"""
STAGE_PARTNER_CAPACITY_SQL = """SELECT DISTINCT date AS capacity_date_utc, partner_id, capacity_adults
FROM partner_daily_capacity"""
