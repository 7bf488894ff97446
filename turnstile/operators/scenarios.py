"""Occupancy at a single moment, and usage under other policies than the real ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import ACCESS_DISTRIBUTIONS, ACROSS_LOCATIONS, DEFAULT_OFFSET_HOURS, PER_VENUE
from turnstile.operators.usage import daily_usage, policy_pairs, usable_policies

OWNER_KEYS = ("partner_id", "venue_id", "is_revolving", "access_distribution")


def occupancy_as_of(
    events: DataFrame, policies: DataFrame, as_of: dt.datetime, offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Places taken at the local time `as_of` for every venue or partner with a policy or
    an event that day: enters minus leaves since midnight where places free up on
    leaving, else distinct members who entered.

    `events` must be keyed by event id. Only the day's events meet the policies.
    """
    until = as_of - dt.timedelta(hours=offset_hours)
    since = dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(hours=offset_hours)
    today = events.filter(F.col("event_timestamp").between(F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz")))
    pairs = policy_pairs(today, policies, offset_hours=offset_hours)
    member = F.when(F.col("event_name") == "enter", F.col("user_id"))
    owners = usable_policies(policies).filter((F.col("utc_date") == F.lit(until.date())) & F.col("venue_id").isNotNull())
    venue = F.when(F.col("access_distribution") == PER_VENUE, F.col("venue_id"))
    rows = pairs.select(*OWNER_KEYS, "delta", member.alias("_member")).unionByName(
        owners.select("partner_id", venue.alias("venue_id"), "is_revolving", "access_distribution", F.lit(0).alias("delta"), F.lit(None).cast("string").alias("_member"))
    )
    taken = rows.groupBy(*OWNER_KEYS).agg(F.sum("delta").alias("_inside"), F.count_distinct("_member").alias("_members"))
    return taken.select(*OWNER_KEYS, F.when(F.col("is_revolving"), F.col("_inside")).otherwise(F.col("_members")).cast("long").alias("occupancy"))


def policy_what_if(
    events: DataFrame,
    policies: DataFrame,
    venue_capacity: DataFrame,
    partner_capacity: DataFrame,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Each partner's usage against capacity if all its venues had been run under each of the
    four policy modes.

    Usage is grouped by mode anyway, so every policy row is given all four modes at
    once and the log is read and joined only once.
    """
    modes = F.array(*(F.struct(F.lit(r).alias("is_revolving"), F.lit(d).alias("access_distribution")) for r in (True, False) for d in ACCESS_DISTRIBUTIONS))
    real = usable_policies(policies).withColumnRenamed("utc_date", "date").drop("is_revolving", "access_distribution")
    usage = daily_usage(events, real.select("*", F.inline(modes)), venue_capacity, partner_capacity, offset_hours=offset_hours)
    return usage.groupBy("is_revolving", "access_distribution", "partner_id").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count("capacity").alias("capacity_rows"),
        F.count_if(F.col("excess_usage") > 0).alias("over_capacity_rows"),
        F.sum("excess_usage").alias("excess_usage"),
        F.avg("capacity_utilization").alias("mean_utilization"),
    )


# Plain-SQL statements, for tests (see turnstile.duckdb_sql).
OCCUPANCY_AS_OF_SQL = S.with_ctes(
    S.PAIRS,
    """, t AS (
        SELECT partner_id, CASE WHEN access_distribution = 'per-venue' THEN venue_id END AS venue_id,
               is_revolving, access_distribution, event_name, user_id
        FROM pairs WHERE local_date = DATE '2024-11-15' AND ts + INTERVAL 4 HOUR <= TIMESTAMP '2024-11-15 18:00:00'
        UNION ALL
        SELECT partner_id, CASE WHEN access_distribution = 'per-venue' THEN venue_id END, is_revolving,
               access_distribution, NULL, NULL
        FROM pol WHERE date = DATE '2024-11-15' AND venue_id IS NOT NULL AND is_revolving IS NOT NULL
             AND access_distribution IN ('per-venue', 'across-locations')
    )
    SELECT partner_id, venue_id, is_revolving, access_distribution,
           CAST(CASE WHEN is_revolving
                THEN count(*) FILTER (WHERE event_name = 'enter') - count(*) FILTER (WHERE event_name = 'leave')
                ELSE count(DISTINCT user_id) FILTER (WHERE event_name = 'enter') END AS BIGINT) AS occupancy
    FROM t GROUP BY partner_id, venue_id, is_revolving, access_distribution""",
)


def _scenario_sql(revolving: str, distribution: str) -> str:
    """The fact's own statement over policies that all have one mode."""
    policies = f"""venue_daily_policies AS (
        SELECT DISTINCT date, partner_id, venue_id, '{distribution}' AS access_distribution, venue_type, {revolving} AS is_revolving
        FROM real_policies WHERE is_revolving IS NOT NULL AND access_distribution IN ('per-venue', 'across-locations')),"""
    return f"""SELECT {revolving} AS is_revolving, '{distribution}' AS access_distribution, partner_id,
        CAST(count(*) AS BIGINT) AS usage_rows, CAST(count(capacity) AS BIGINT) AS capacity_rows,
        CAST(count(*) FILTER (WHERE excess_usage > 0) AS BIGINT) AS over_capacity_rows,
        CAST(sum(excess_usage) AS BIGINT) AS excess_usage, avg(capacity_utilization) AS mean_utilization
        FROM (WITH {policies} {S.FACT.strip()} SELECT * FROM fact) GROUP BY partner_id"""


POLICY_WHAT_IF_SQL = "WITH real_policies AS (SELECT * FROM venue_daily_policies)\n" + "\nUNION ALL\n".join(
    _scenario_sql(r, d) for r in ("TRUE", "FALSE") for d in (PER_VENUE, ACROSS_LOCATIONS)
)
