"""Daily usage per venue or partner under the four policy modes.

Pipeline (all DataFrame operations, no Python per row):

1. Events keyed by event id (`first_wins`) are paired with every distinct policy
   row of the same UTC date and venue (an inner equi-join; Spark broadcasts the
   policy side when its measured size is below the broadcast threshold and
   otherwise sort-merge joins, splitting skewed partitions adaptively). Only
   policies with a known flag and distribution are usable.
2. Pairs are grouped on the local date (events after 20:00 UTC count on the next
   day, still under the earlier day's policy), the partner, the venue (NULL for
   shared policies), the flag and the distribution.
3. Revolving groups: the peak of the running sum of +1/-1/0, ordered by time and
   then delta (leaves first on ties). To stay safe when one venue-day holds a
   large share of all events, the group is cut into time slices: each slice is
   sorted on its own to get its sum and its highest running sum, then the slices
   of a group (one per `bucket_seconds`) are ordered to get each slice's opening
   balance, and the peak is max(opening + slice peak). A hot venue-day is spread
   over as many tasks as it has slices.
4. Non-revolving groups: exact distinct members among enters. Spark plans the
   distinct count as two aggregations, first on (group, member), so one hot
   group is also spread over many tasks.
5. Capacity is attached last by a left join on (local date, owner), using the
   venue table for per-venue rows and the partner table for shared rows; two
   distinct capacity rows give two usage rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import (
    ACCESS_DISTRIBUTIONS,
    ACROSS_LOCATIONS,
    DEFAULT_OFFSET_HOURS,
    PER_VENUE,
    capacity_utilization,
    event_delta,
    excess_usage,
    local_date,
    utc_date,
    zero_fill,
)
from turnstile.sources.schemas import FACT_COLUMNS, USAGE_COLUMNS

GROUP_KEYS = ("local_date", "partner_id", "venue_id", "is_revolving", "access_distribution")
# Width of the time slices a group's running sum is cut into. It bounds what one
# window task sorts: a venue-day is sorted in slices of this many seconds.
DEFAULT_BUCKET_SECONDS = 300


def event_columns(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """The columns the usage jobs need from keyed events, with dates and delta."""
    return events.select(
        "_id",
        "file_row",
        "user_id",
        "venue_id",
        "event_name",
        F.col("event_timestamp").alias("ts"),
        utc_date("event_timestamp").alias("utc_date"),
        local_date("event_timestamp", offset_hours).alias("local_date"),
        event_delta("event_name").alias("delta"),
    )


def usable_policies(policies: DataFrame) -> DataFrame:
    """Distinct policy rows with a known flag and distribution, keyed for the join."""
    return (
        policies.select(
            F.col("date").alias("utc_date"),
            "venue_id",
            "partner_id",
            "access_distribution",
            "venue_type",
            "is_revolving",
        )
        .distinct()
        .filter(F.col("is_revolving").isNotNull() & F.col("access_distribution").isin(*ACCESS_DISTRIBUTIONS))
    )


def policy_pairs(
    events: DataFrame,
    policies: DataFrame,
    revolving: bool | None = None,
    distribution: str | None = None,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Each keyed event paired with every usable distinct policy row of its UTC
    date and venue, optionally restricted to one mode.

    `venue_id` of the result is the grouping venue: the event's venue for
    per-venue policies and NULL for shared ones; `event_venue_id` keeps the
    event's own venue.
    """
    pol = usable_policies(policies)
    if revolving is not None:
        pol = pol.filter(F.col("is_revolving") == F.lit(revolving))
    if distribution is not None:
        pol = pol.filter(F.col("access_distribution") == F.lit(distribution))
    ev = event_columns(events, offset_hours)
    pairs = ev.join(pol, ["utc_date", "venue_id"], "inner")
    return pairs.select(
        "local_date",
        "partner_id",
        F.when(F.col("access_distribution") == PER_VENUE, F.col("venue_id"))
        .cast("string")
        .alias("venue_id"),
        "is_revolving",
        "access_distribution",
        F.col("venue_id").alias("event_venue_id"),
        "venue_type",
        "_id",
        "file_row",
        "user_id",
        "event_name",
        "ts",
        "utc_date",
        "delta",
    )


def time_bucket(ts: Column, seconds: int) -> Column:
    """Slice number of a `timestamp_ntz` in slices of `seconds` from the epoch,
    computed from calendar fields so that it is free of the session time zone."""
    day = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    second = day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor(second / F.lit(seconds)).cast("long")


def bucket_summaries(
    pairs: DataFrame,
    keys: tuple[str, ...] = GROUP_KEYS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    descending_ties: bool = False,
) -> DataFrame:
    """Per group of `keys` and time slice: the slice's sum of `delta`, its highest
    running sum counted from the slice start (`_peak`), its enters and leaves,
    and the running sum at the slice start (`_opening`).

    Pairs are ordered by `ts` then delta (ascending, i.e. leaves first on ties;
    `descending_ties=True` puts enters first). They are dealt out by slice, once, and
    each slice is sorted on its own; only the slice summaries (one per slice) are
    ordered per group.
    """
    tie = F.col("delta").desc() if descending_ties else F.col("delta").asc()
    bkeys = [*keys, "_bucket"]
    in_bucket = Window.partitionBy(*bkeys).orderBy(F.col("ts"), tie).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    buckets = (
        pairs.withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds))
        .withColumn("_end", F.sum("delta").over(in_bucket))
        .groupBy(*bkeys)
        .agg(
            F.sum("delta").alias("_sum"),
            F.max("_end").alias("_peak"),
            F.count_if(F.col("delta") == 1).alias("_enters"),
            F.count_if(F.col("delta") == -1).alias("_leaves"),
        )
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.withColumn("_opening", F.coalesce(F.sum("_sum").over(before), F.lit(0)))


def running_peaks(
    pairs: DataFrame,
    keys: tuple[str, ...] = GROUP_KEYS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    descending_ties: bool = False,
) -> DataFrame:
    """Per group of `keys`: peak_usage (largest running sum of `delta` after each
    pair, ordered by `ts` then delta) and enters (pairs with delta +1).

    The peak is max(opening + bucket peak) over the group's buckets.
    """
    return (
        bucket_summaries(pairs, keys, bucket_seconds, descending_ties)
        .groupBy(*keys)
        .agg(
            F.max(F.col("_opening") + F.col("_peak")).cast("long").alias("peak_usage"),
            F.sum("_enters").cast("long").alias("enters"),
        )
    )


def unique_visitors(pairs: DataFrame, keys: tuple[str, ...] = GROUP_KEYS) -> DataFrame:
    """Per group: distinct non-NULL members among enter pairs and the number of
    enter pairs."""
    return (
        pairs.filter(F.col("event_name") == "enter")
        .groupBy(*keys)
        .agg(
            F.count_distinct("user_id").cast("long").alias("unique_checkins"),
            F.count(F.lit(1)).cast("long").alias("total_checkins"),
        )
    )


def attach_capacity(usage: DataFrame, venue_capacity: DataFrame, partner_capacity: DataFrame) -> DataFrame:
    """Left join the day's capacity rows of the owner: the venue for per-venue rows,
    the partner for shared rows. Exact dates only, no fallback between the two."""
    caps = (
        venue_capacity.select(
            F.col("date").alias("local_date"),
            F.lit(PER_VENUE).alias("access_distribution"),
            F.col("venue_id").alias("_owner"),
            "capacity_adults",
        )
        .unionByName(
            partner_capacity.select(
                F.col("date").alias("local_date"),
                F.lit(ACROSS_LOCATIONS).alias("access_distribution"),
                F.col("partner_id").alias("_owner"),
                "capacity_adults",
            )
        )
        .distinct()
    )
    owner = F.when(F.col("access_distribution") == PER_VENUE, F.col("venue_id")).otherwise(F.col("partner_id"))
    joined = usage.withColumn("_owner", owner).join(caps, ["local_date", "access_distribution", "_owner"], "left")
    measured = F.when(F.col("is_revolving"), F.col("peak_usage")).otherwise(F.col("unique_checkins"))
    cap = F.col("capacity_adults").cast("long")
    return joined.select(
        *[c for c in GROUP_KEYS],
        "unique_checkins",
        "total_checkins",
        "peak_usage",
        cap.alias("capacity"),
        capacity_utilization(measured, cap).alias("capacity_utilization"),
        excess_usage(measured, cap).alias("excess_usage"),
    ).select(*USAGE_COLUMNS)


def daily_usage(
    events: DataFrame,
    policies: DataFrame,
    venue_capacity: DataFrame,
    partner_capacity: DataFrame,
    revolving: bool | None = None,
    distribution: str | None = None,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Usage rows of the selected modes (all four by default), before labels.

    `events` must already be keyed by event id (`first_wins`). Revolving rows have
    NULL unique_checkins and non-revolving rows NULL peak_usage.
    """
    parts = []
    if revolving in (None, True):
        rev = policy_pairs(events, policies, True, distribution, offset_hours)
        peaks = running_peaks(rev, GROUP_KEYS, bucket_seconds)
        parts.append(
            peaks.select(
                *GROUP_KEYS,
                F.lit(None).cast("long").alias("unique_checkins"),
                F.col("enters").alias("total_checkins"),
                "peak_usage",
            )
        )
    if revolving in (None, False):
        nonrev = policy_pairs(events, policies, False, distribution, offset_hours)
        visitors = unique_visitors(nonrev, GROUP_KEYS)
        parts.append(
            visitors.select(
                *GROUP_KEYS,
                "unique_checkins",
                "total_checkins",
                F.lit(None).cast("long").alias("peak_usage"),
            )
        )
    usage = parts[0]
    for p in parts[1:]:
        usage = usage.unionByName(p)
    return attach_capacity(usage, venue_capacity, partner_capacity)


def label_usage(usage: DataFrame, dim_venues: DataFrame, dim_partners: DataFrame) -> DataFrame:
    """Add dimension labels by equal non-NULL id and give the fact's final shape:
    NULL counts shown as 0, peak left NULL on non-revolving rows."""
    v = dim_venues.select("venue_id", "venue_dummy_name").filter(F.col("venue_id").isNotNull())
    p = dim_partners.select("partner_id", "partner_dummy_name").filter(F.col("partner_id").isNotNull())
    out = usage.join(p, "partner_id", "left").join(v, "venue_id", "left")
    return out.select(
        "local_date",
        "partner_id",
        "partner_dummy_name",
        "venue_id",
        "venue_dummy_name",
        "is_revolving",
        "access_distribution",
        zero_fill(F.col("unique_checkins")).alias("unique_checkins"),
        zero_fill(F.col("total_checkins")).alias("total_checkins"),
        "peak_usage",
        "capacity",
        "capacity_utilization",
        "excess_usage",
    ).select(*FACT_COLUMNS)


# Plain-SQL statements of the four modes, for tests (see turnstile.duckdb_sql).
def _mode_sql(cte: str, name: str, caps: str) -> str:
    return S.with_ctes(S.PAIRS + "," + caps + "," + cte, f"SELECT * FROM {name}")


REVOLVING_ALLOCATED_USAGE_SQL = _mode_sql(S.REVOLVING_ALLOCATED, "ra", S.VENUE_CAPACITY)
REVOLVING_SHARED_USAGE_SQL = _mode_sql(S.REVOLVING_SHARED, "rs", S.PARTNER_CAPACITY)
NON_REVOLVING_ALLOCATED_USAGE_SQL = _mode_sql(S.NON_REVOLVING_ALLOCATED, "na", S.VENUE_CAPACITY)
NON_REVOLVING_SHARED_USAGE_SQL = _mode_sql(S.NON_REVOLVING_SHARED, "ns", S.PARTNER_CAPACITY)
