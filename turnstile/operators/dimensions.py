"""Venue and partner dimensions with ordinal labels.

Labels are 'Venue n' and 'Partner n', numbered by id in ascending byte order with
NULL last, so a new id can renumber the others. Venues come from the keyed event
log, the policies and the venue capacities; partners from the policies only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import DEFAULT_OFFSET_HOURS, date_plus_hours, ordinal_label
from turnstile.operators.numbering import ordinal_number


def dim_venues(
    events: DataFrame,
    policies: DataFrame,
    venue_capacity: DataFrame,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """One row per venue id (NULL included) with label, offset and last policy date.

    `events` must already be keyed by event id.
    """
    ids = (
        events.select("venue_id")
        .unionByName(policies.select("venue_id"))
        .unionByName(venue_capacity.select("venue_id"))
    )
    numbered = ordinal_number(ids, "venue_id", "n")
    last = (
        policies.filter(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.max("date").alias("last_policy_date_utc"))
    )
    return numbered.join(last, "venue_id", "left").select(
        "venue_id",
        ordinal_label("Venue", F.col("n")).alias("venue_dummy_name"),
        F.lit(offset_hours).cast("int").alias("timezone_offset_hours"),
        "last_policy_date_utc",
        date_plus_hours("last_policy_date_utc", offset_hours).alias("last_policy_date_local"),
    )


def dim_partners(policies: DataFrame) -> DataFrame:
    """One row per partner id found in the policies (NULL included), labelled."""
    numbered = ordinal_number(policies.select("partner_id"), "partner_id", "n")
    return numbered.select("partner_id", ordinal_label("Partner", F.col("n")).alias("partner_dummy_name"))


# Plain-SQL statements of both dimensions, for tests (see turnstile.duckdb_sql).
DIM_VENUES_SQL = S.with_ctes(
    S.KEYED_EVENTS + "," + S.DIMENSIONS,
    """SELECT venue_id, venue_dummy_name, CAST(timezone_offset_hours AS INTEGER) AS timezone_offset_hours,
              last_policy_date_utc, CAST(last_policy_date_utc AS TIMESTAMP) + INTERVAL 4 HOUR AS last_policy_date_local
       FROM dim_v""",
)
DIM_PARTNERS_SQL = S.with_ctes(S.KEYED_EVENTS + "," + S.DIMENSIONS, "SELECT partner_id, partner_dummy_name FROM dim_p")
