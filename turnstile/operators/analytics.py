"""Reports built on the keyed event log, the policy pairs and the usage fact:
occupancy curves, visit sessions, visitor loyalty, reach, roll-ups, rankings and
distributions.

Skew notes. Occupancy curves reuse the bucketed running sums of
`turnstile.operators.usage`, so a hot venue-day is sorted in many small pieces.
Visits are paired per member, venue and UTC day, and only the last event of a day
looks up the first event of the member's next day at that venue, so a heavy
shared account is also cut into days. Top-k rankings use `row_number() <= k`,
which Spark pre-limits in every partition before the shuffle. Medians and
percentiles come from value counts (`turnstile.operators.ranks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import (
    DEFAULT_OFFSET_HOURS,
    PER_VENUE,
    local_date,
    local_hour,
    month_start,
    to_local_time,
    utc_date,
)
from turnstile.operators.ranks import median_of, nearest_rank, value_at_ranks
from turnstile.sources.store import checkpoint_root
from turnstile.operators.usage import (
    GROUP_KEYS,
    bucket_summaries,
    policy_pairs,
    running_peaks,
    time_bucket,
)

_HOUR = 3600


def _usage(fact: DataFrame):
    return F.when(F.col("is_revolving"), F.col("peak_usage")).otherwise(F.col("unique_checkins"))


def keyed_enters(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Keyed enters with member, venue and time, and their local date."""
    return placed_enters(events, offset_hours).filter(F.col("user_id").isNotNull())


def placed_enters(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Keyed enters with venue and time, known member or not, and their local date."""
    return events.filter(
        (F.col("event_name") == "enter")
        & F.col("venue_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    ).withColumn("local_date", local_date("event_timestamp", offset_hours))


def shared_input(df: DataFrame) -> DataFrame:
    """Materialise a frame that several aggregations read, so that the work below
    it (keying, policy join) runs once; stored in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL; the result keeps the left keys."""
    r = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r["_r_" + k]) for k in keys]
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


# --- occupancy curves -------------------------------------------------------------


def event_occupancy_trace(
    events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS, bucket_seconds: int = 300
) -> DataFrame:
    """One row per revolving pair with the group's running occupancy after it.

    Pairs are ordered by time, delta, file_row and the policy's venue type (which
    also numbers an event's pairs within a group as `seq`). The running sum is
    taken within each time slice and offset by the slice's opening balance, so no
    group is sorted in one piece. The group is carried as one struct column
    (struct equality treats NULL fields as equal), so the pairs keep their
    partitioning by (group, slice) through the join with the slice openings and
    only the small openings side is shuffled.
    """
    keys = list(GROUP_KEYS)
    pairs = (
        policy_pairs(events, policies, True, None, offset_hours)
        .withColumn("_g", F.struct(*keys))
        .withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds))
        .repartition("_g", "_bucket")
    )
    vt = F.col("venue_type").asc_nulls_first()
    in_bucket = (
        Window.partitionBy("_g", "_bucket")
        .orderBy(F.col("ts"), F.col("delta"), F.col("file_row"), vt)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    checkpoint_root(events.sparkSession)
    # Both the per-pair rows and the slice openings come from this one
    # materialisation, which keeps its (group, slice) partitioning.
    local = (
        pairs.withColumn("_run", F.sum("delta").over(in_bucket))
        .withColumn("seq", F.row_number().over(Window.partitionBy("_g", "_bucket", "file_row").orderBy(vt)))
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("_g").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    openings = (
        local.groupBy("_g", "_bucket")
        .agg(F.sum("delta").alias("_sum"))
        .select("_g", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_opening"))
    )
    joined = local.join(openings, ["_g", "_bucket"])
    return joined.select(
        "local_date",
        "partner_id",
        F.col("venue_id").alias("group_venue_id"),
        "access_distribution",
        "_id",
        "file_row",
        F.col("seq").cast("int").alias("seq"),
        F.col("event_venue_id").alias("venue_id"),
        F.col("ts").alias("event_timestamp"),
        F.col("delta").cast("int").alias("delta"),
        (F.col("_opening") + F.col("_run")).cast("long").alias("occupancy"),
    )


def hourly_occupancy_profile(
    events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Per revolving per-venue group and local hour: enters, leaves, the hour's
    peak and the closing occupancy. Hour buckets are the whole-hour buckets of
    the running sum, so each hour is sorted on its own."""
    pairs = policy_pairs(events, policies, True, PER_VENUE, offset_hours)
    hours = bucket_summaries(pairs, GROUP_KEYS, _HOUR)
    # A UTC hour slice is a local hour: the offset is a whole number of hours.
    hour_of_bucket = (F.col("_bucket") + F.lit(offset_hours)) % 24
    return hours.select(
        "local_date",
        "partner_id",
        "venue_id",
        hour_of_bucket.cast("int").alias("local_hour"),
        F.col("_enters").cast("long").alias("enters"),
        F.col("_leaves").cast("long").alias("leaves"),
        (F.col("_opening") + F.col("_peak")).cast("long").alias("hour_peak"),
        (F.col("_opening") + F.col("_sum")).cast("long").alias("closing_occupancy"),
    )


def shared_vs_venue_peaks(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """A partner's pooled peak against the sum of its venues' separate peaks,
    under revolving shared policies."""
    pairs = shared_input(
        policy_pairs(events, policies, True, "across-locations", offset_hours).select(
            "local_date", "partner_id", "event_venue_id", "ts", "delta"
        )
    )
    partner = running_peaks(pairs, ("local_date", "partner_id")).select(
        "local_date", "partner_id", F.col("peak_usage").alias("partner_peak")
    )
    per_venue = (
        running_peaks(pairs, ("local_date", "partner_id", "event_venue_id"))
        .groupBy("local_date", "partner_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("venues"),
            F.sum("peak_usage").cast("long").alias("sum_venue_peaks"),
        )
    )
    return join_null_safe(partner, per_venue, ["local_date", "partner_id"]).select(
        "local_date",
        "partner_id",
        "partner_peak",
        "venues",
        "sum_venue_peaks",
        F.when(F.col("partner_peak") > 0, F.col("sum_venue_peaks") / F.col("partner_peak"))
        .cast("double")
        .alias("pooling_ratio"),
    )


def tie_sensitivity_report(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Revolving groups whose peak changes when simultaneous enters go before
    leaves, with the number of timestamps holding both."""
    keys = list(GROUP_KEYS)
    pairs = shared_input(policy_pairs(events, policies, True, None, offset_hours).select(*keys, "ts", "delta"))
    leave_first = running_peaks(pairs, GROUP_KEYS).select(*keys, F.col("peak_usage").alias("peak_leave_first"))
    enter_first = running_peaks(pairs, GROUP_KEYS, descending_ties=True).select(
        *keys, F.col("peak_usage").alias("peak_enter_first")
    )
    ties = (
        pairs.groupBy(*keys, "ts")
        .agg(F.count_distinct("delta").alias("_deltas"))
        .groupBy(*keys)
        .agg(F.count_if(F.col("_deltas") >= 2).cast("long").alias("tied_timestamps"))
    )
    differ = join_null_safe(leave_first, enter_first, keys).filter(
        F.col("peak_leave_first") != F.col("peak_enter_first")
    )
    return join_null_safe(differ, ties, keys).select(
        "local_date",
        "partner_id",
        "venue_id",
        "access_distribution",
        "peak_leave_first",
        "peak_enter_first",
        "tied_timestamps",
    )


# --- visits ----------------------------------------------------------------------------


def visit_sessions(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """One visit per enter: the leave that directly follows it for the same member
    and venue (ordered by time, then file_row), else an open visit.

    The next event is looked up within the member's hour at the venue (UTC clock
    hours). Only the first event of an hour and an enter that ends one are then put in
    order over all hours, so even a heavily shared account is cut into hours.
    """
    ev = events.filter(
        F.col("user_id").isNotNull()
        & F.col("venue_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & F.col("event_name").isin("enter", "leave")
    ).select(
        "user_id",
        "venue_id",
        "file_row",
        "event_name",
        F.col("event_timestamp").alias("ts"),
        time_bucket(F.col("event_timestamp"), 3600).alias("_hour"),
    )
    following = F.lead(F.struct("ts", "event_name"))
    in_hour = Window.partitionBy("user_id", "venue_id", "_hour").orderBy("ts", "file_row")
    over_hours = Window.partitionBy("user_id", "venue_id").orderBy("ts", "file_row")
    placed = ev.select("*", following.over(in_hour).alias("_next"), (F.row_number().over(in_hour) == 1).alias("_first"))
    entered, ends = F.col("event_name") == "enter", F.col("_next").isNull()
    last = (
        placed.filter(F.col("_first") | (entered & ends))
        .select("user_id", "venue_id", "file_row", "event_name", "ts", (entered & ends).alias("_open"))
        .withColumn("_next", following.over(over_hours))
        .filter("_open")
    )
    columns = ["user_id", "venue_id", "file_row", "ts", "_next"]
    # Named anew, so that both parts have the same plan up to the hours and share its shuffles.
    inner = placed.filter(entered & ~ends).select(*(F.col(c).alias(c) for c in columns))
    visits = inner.unionByName(last.select(*columns))
    leave_at = F.when(F.col("_next.event_name") == "leave", F.col("_next.ts"))
    return visits.select(
        "user_id",
        "venue_id",
        F.col("file_row").alias("enter_file_row"),
        F.col("ts").alias("enter_at"),
        leave_at.alias("leave_at"),
        F.floor(F.expr("timestampdiff(MICROSECOND, ts, _next.ts)") / F.lit(1_000_000))
        .cast("long")
        .alias("_dur"),
        local_date("ts", offset_hours).alias("local_date"),
    ).select(
        "user_id",
        "venue_id",
        "enter_file_row",
        "enter_at",
        "leave_at",
        F.when(F.col("leave_at").isNotNull(), F.col("_dur")).alias("duration_seconds"),
        "local_date",
    )


def visit_duration_stats(visits: DataFrame) -> DataFrame:
    """Per venue and local day: visits, open visits and duration statistics in
    minutes over closed visits (exact median from value counts)."""
    keys = ["venue_id", "local_date"]
    base = visits.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_if(F.col("leave_at").isNull()).cast("long").alias("open_visits"),
        F.avg(F.col("duration_seconds") / 60.0).alias("mean_minutes"),
        (F.max("duration_seconds") / 60.0).alias("max_minutes"),
        F.count_distinct("user_id").cast("long").alias("distinct_visitors"),
    )
    med = median_of(visits.filter(F.col("leave_at").isNotNull()), keys, "duration_seconds", "_med").select(
        *keys, (F.col("_med") / 60.0).alias("median_minutes")
    )
    return base.join(med, keys, "left").select(
        *keys,
        "visits",
        "open_visits",
        (F.col("visits") - F.col("open_visits")).cast("long").alias("closed"),
        F.col("mean_minutes").cast("double"),
        F.col("median_minutes").cast("double"),
        F.col("max_minutes").cast("double"),
        "distinct_visitors",
    )


# --- members and reach --------------------------------------------------------------


def weekday_hour_heatmap(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Average enters per venue, local weekday (1 = Monday) and local hour."""
    ev = placed_enters(events, offset_hours).select(
        "venue_id",
        "local_date",
        (F.weekday("local_date") + 1).alias("weekday"),
        local_hour("event_timestamp", offset_hours).alias("local_hour"),
    )
    cells = ev.groupBy("venue_id", "weekday", "local_hour").agg(F.count(F.lit(1)).cast("long").alias("enters"))
    days = ev.groupBy("venue_id", "weekday").agg(F.count_distinct("local_date").cast("long").alias("active_days"))
    return cells.join(days, ["venue_id", "weekday"]).select(
        "venue_id",
        F.col("weekday").cast("int"),
        F.col("local_hour").cast("int"),
        "enters",
        "active_days",
        (F.col("enters") / F.col("active_days")).cast("double").alias("avg_enters"),
    )


def new_vs_returning_visitors(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per venue and local day: distinct visitors, split into those on their first
    day at that venue and returning ones."""
    days = keyed_enters(events, offset_hours).select("venue_id", "user_id", "local_date").distinct()
    first = days.withColumn("_first", F.min("local_date").over(Window.partitionBy("venue_id", "user_id")))
    return (
        first.groupBy("venue_id", "local_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("visitors"),
            F.count_if(F.col("_first") == F.col("local_date")).cast("long").alias("new_visitors"),
        )
        .withColumn("returning_visitors", (F.col("visitors") - F.col("new_visitors")).cast("long"))
    )


def member_activity(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per member: enters, active days, venues, partners (through the policies of
    the enters' UTC day and venue), first and last local day."""
    ev = keyed_enters(events, offset_hours).withColumn("utc_date", utc_date("event_timestamp"))
    stats = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("enters"),
        F.count_distinct("local_date").cast("long").alias("active_days"),
        F.count_distinct("venue_id").cast("long").alias("venues"),
        F.min("local_date").alias("first_local_date"),
        F.max("local_date").alias("last_local_date"),
    )
    pol = policies.filter(F.col("partner_id").isNotNull()).select(
        F.col("date").alias("utc_date"), "venue_id", "partner_id"
    ).distinct()
    partners = (
        ev.select("user_id", "utc_date", "venue_id")
        .join(pol, ["utc_date", "venue_id"])
        .groupBy("user_id")
        .agg(F.count_distinct("partner_id").cast("long").alias("partners"))
    )
    return stats.join(partners, "user_id", "left").select(
        "user_id",
        "enters",
        "active_days",
        "venues",
        F.coalesce(F.col("partners"), F.lit(0)).cast("long").alias("partners"),
        "first_local_date",
        "last_local_date",
    )


def enter_pairs(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Enters paired with every usable distinct policy row of their UTC day and venue."""
    return policy_pairs(events, policies, None, None, offset_hours).filter(F.col("event_name") == "enter")


def monthly_partner_reach(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Exact distinct members and distinct enter events per partner and month."""
    return (
        enter_pairs(events, policies, offset_hours)
        .withColumn("month", month_start("local_date"))
        .groupBy("month", "partner_id")
        .agg(
            F.count_distinct("user_id").cast("long").alias("members"),
            F.count_distinct("file_row").cast("long").alias("enters"),
        )
    )


def cross_partner_members(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per local day: members, and those using venues of two or more partners or
    two or more venues. Days with enters of unknown members only have zeros."""
    per_member = (
        enter_pairs(events, policies, offset_hours)
        .groupBy("local_date", "user_id")
        .agg(
            F.count_distinct("partner_id").alias("_partners"),
            F.count_distinct("event_venue_id").alias("_venues"),
        )
    )
    known = F.col("user_id").isNotNull()
    return per_member.groupBy("local_date").agg(
        F.count("user_id").cast("long").alias("members"),
        F.count_if(known & (F.col("_partners") >= 2)).cast("long").alias("multi_partner_members"),
        F.count_if(known & (F.col("_venues") >= 2)).cast("long").alias("multi_venue_members"),
    )


def frequent_visitors_topk(events: DataFrame, k: int = 5, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """The k members of each venue with the most distinct visit days (then enters,
    then id)."""
    per_member = (
        keyed_enters(events, offset_hours)
        .groupBy("venue_id", "user_id")
        .agg(
            F.count_distinct("local_date").cast("long").alias("visit_days"),
            F.count(F.lit(1)).cast("long").alias("enters"),
        )
    )
    w = Window.partitionBy("venue_id").orderBy(F.desc("visit_days"), F.desc("enters"), F.asc("user_id"))
    return (
        per_member.withColumn("visit_rank", F.row_number().over(w))
        .filter(F.col("visit_rank") <= k)
        .select("venue_id", F.col("visit_rank").cast("int"), "user_id", "visit_days", "enters")
    )


def event_source_mix(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Events per venue, local day, name, type and trigger, values kept as stored."""
    return (
        events.filter(F.col("event_timestamp").isNotNull())
        .withColumn("local_date", local_date("event_timestamp", offset_hours))
        .groupBy("venue_id", "local_date", "event_name", "event_type", "event_triggered_by")
        .agg(F.count(F.lit(1)).cast("long").alias("events"))
    )


def venue_daily_flow(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per venue and local day from the keyed log, without policies."""
    ev = events.filter(F.col("venue_id").isNotNull() & F.col("event_timestamp").isNotNull())
    enters = F.col("event_name") == "enter"
    leaves = F.col("event_name") == "leave"
    return (
        ev.withColumn("local_date", local_date("event_timestamp", offset_hours))
        .groupBy("venue_id", "local_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            F.count_if(enters).cast("long").alias("enters"),
            F.count_if(leaves).cast("long").alias("leaves"),
            F.count_if(~F.coalesce(enters | leaves, F.lit(False))).cast("long").alias("other_events"),
            F.count_distinct("user_id").cast("long").alias("members"),
            to_local_time(F.min("event_timestamp"), offset_hours).alias("first_event_local"),
            to_local_time(F.max("event_timestamp"), offset_hours).alias("last_event_local"),
        )
    )


def denied_entries_daily(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per venue and local day: enters, denied check-ins (event name exactly
    'denied') and the share of attempts that were denied, a direct signal of
    members turned away. Days without enters or denials have no row."""
    ev = events.filter(F.col("venue_id").isNotNull() & F.col("event_timestamp").isNotNull())
    enters = F.count_if(F.col("event_name") == "enter")
    denied = F.count_if(F.col("event_name") == "denied")
    return (
        ev.withColumn("local_date", local_date("event_timestamp", offset_hours))
        .groupBy("venue_id", "local_date")
        .agg(enters.cast("long").alias("enters"), denied.cast("long").alias("denied"))
        .filter((F.col("enters") + F.col("denied")) > 0)
        .withColumn("denial_rate", (F.col("denied") / (F.col("enters") + F.col("denied"))).cast("double"))
    )


# --- reports on the usage fact ---------------------------------------------------------


def partner_daily_rollup(fact: DataFrame) -> DataFrame:
    """One row per partner and local day."""
    return fact.groupBy("local_date", "partner_id").agg(
        F.max("partner_dummy_name").alias("partner_dummy_name"),
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.count_distinct("venue_id").cast("long").alias("venues"),
        F.sum("total_checkins").cast("long").alias("total_checkins"),
        F.sum("unique_checkins").cast("long").alias("unique_checkins"),
        F.max("peak_usage").cast("long").alias("max_peak"),
        F.sum("excess_usage").cast("long").alias("excess_usage"),
        F.count_if(F.col("excess_usage") > 0).cast("long").alias("over_capacity_rows"),
    )


def venue_monthly_summary(fact: DataFrame) -> DataFrame:
    """Per venue and month of its per-venue rows."""
    rows = fact.filter(F.col("venue_id").isNotNull()).withColumn("month", month_start("local_date"))
    return rows.groupBy("venue_id", "month").agg(
        F.count_distinct("local_date").cast("long").alias("active_days"),
        F.sum("total_checkins").cast("long").alias("total_checkins"),
        F.max(_usage(rows)).cast("long").alias("max_usage"),
        F.avg("capacity_utilization").cast("double").alias("mean_utilization"),
        F.count_distinct(F.when(F.col("excess_usage") > 0, F.col("local_date"))).cast("long").alias("over_capacity_days"),
    )


SERIES_KEYS = ["partner_id", "venue_id", "is_revolving", "access_distribution"]


def rolling_utilization_7d(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of utilization over the series' rows of the last `days`
    calendar days (same-day rows included)."""
    day_no = F.datediff(F.col("local_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("_day").rangeBetween(-(days - 1), 0)
    return fact.withColumn("_day", day_no).select(
        "local_date",
        "partner_id",
        "venue_id",
        "is_revolving",
        "access_distribution",
        "capacity",
        "capacity_utilization",
        F.avg("capacity_utilization").over(w).cast("double").alias("rolling_utilization"),
        F.count("capacity_utilization").over(w).cast("long").alias("window_rows"),
    )


def top_venues_by_excess(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k venues with the most excess usage per month."""
    per_venue = (
        fact.filter(F.col("venue_id").isNotNull())
        .withColumn("month", month_start("local_date"))
        .groupBy("month", "venue_id")
        .agg(
            F.sum("excess_usage").cast("long").alias("total_excess"),
            F.count_distinct(F.when(F.col("excess_usage") > 0, F.col("local_date")))
            .cast("long")
            .alias("over_capacity_days"),
        )
        .filter(F.col("total_excess") > 0)
    )
    w = Window.partitionBy("month").orderBy(F.desc("total_excess"), F.desc("over_capacity_days"), F.asc("venue_id"))
    return (
        per_venue.withColumn("excess_rank", F.row_number().over(w))
        .filter(F.col("excess_rank") <= k)
        .select("month", F.col("excess_rank").cast("int"), "venue_id", "total_excess", "over_capacity_days")
    )


def over_capacity_streaks(fact: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive local days on which a venue was over capacity."""
    daily = (
        fact.filter(F.col("venue_id").isNotNull())
        .groupBy("venue_id", "local_date")
        .agg(
            F.max(F.when(F.col("excess_usage") > 0, 1).otherwise(0)).alias("_over"),
            F.sum("excess_usage").alias("_excess"),
        )
        .filter(F.col("_over") == 1)
    )
    w = Window.partitionBy("venue_id").orderBy("local_date")
    island = F.date_sub(F.col("local_date"), F.row_number().over(w).cast("int"))
    return (
        daily.withColumn("_island", island)
        .groupBy("venue_id", "_island")
        .agg(
            F.min("local_date").alias("streak_start"),
            F.max("local_date").alias("streak_end"),
            F.count(F.lit(1)).cast("long").alias("days"),
            F.sum("_excess").cast("long").alias("total_excess"),
        )
        .filter(F.col("days") >= min_days)
        .select("venue_id", "streak_start", "streak_end", "days", "total_excess")
    )


MODE_KEYS = ["month", "is_revolving", "access_distribution"]


def utilization_percentiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of utilization per month and mode."""
    rows = fact.filter(F.col("capacity_utilization").isNotNull()).withColumn("month", month_start("local_date"))
    picked = value_at_ranks(
        rows,
        MODE_KEYS,
        "capacity_utilization",
        {"p50": nearest_rank(50), "p90": nearest_rank(90), "p99": nearest_rank(99)},
        width=0.01,
    )
    top = rows.groupBy(*MODE_KEYS).agg(F.max("capacity_utilization").alias("max_utilization"))
    return join_null_safe(picked, top, MODE_KEYS).select(
        *MODE_KEYS,
        F.col("n").alias("rows"),
        F.col("p50").cast("double"),
        F.col("p90").cast("double"),
        F.col("p99").cast("double"),
        F.col("max_utilization").cast("double"),
    )


# Plain-SQL statements of the reports, for tests (see turnstile.duckdb_sql).
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
EVENT_OCCUPANCY_TRACE_SQL = S.with_ctes(
    S.PAIRS,
    f""", g AS (
        SELECT *, CASE WHEN access_distribution = 'per-venue' THEN venue_id END AS group_venue_id
        FROM pairs WHERE is_revolving
    ),
    s AS (
        SELECT *, row_number() OVER (PARTITION BY local_date, partner_id, group_venue_id, access_distribution, file_row
                                     ORDER BY venue_type NULLS FIRST) AS seq
        FROM g
    )
    SELECT local_date, partner_id, group_venue_id, access_distribution, _id, file_row, CAST(seq AS INTEGER) AS seq,
           venue_id, ts AS event_timestamp, CAST(delta AS INTEGER) AS delta,
           CAST(sum(delta) OVER (PARTITION BY local_date, partner_id, group_venue_id, access_distribution
                                 ORDER BY ts, delta, file_row, seq {_RUN}) AS BIGINT) AS occupancy
    FROM s""",
)
HOURLY_OCCUPANCY_PROFILE_SQL = S.with_ctes(
    S.PAIRS,
    f""", r AS (
        SELECT *, sum(delta) OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY ts, delta {_RUN}) AS run,
               hour(ts + INTERVAL 4 HOUR) AS local_hour
        FROM pairs WHERE is_revolving AND access_distribution = 'per-venue'
    ),
    h AS (
        SELECT local_date, partner_id, venue_id, local_hour,
               count(*) FILTER (WHERE delta = 1) AS enters, count(*) FILTER (WHERE delta = -1) AS leaves,
               max(run) AS hour_peak, sum(delta) AS s
        FROM r GROUP BY local_date, partner_id, venue_id, local_hour
    )
    SELECT local_date, partner_id, venue_id, CAST(local_hour AS INTEGER) AS local_hour,
           CAST(enters AS BIGINT) AS enters, CAST(leaves AS BIGINT) AS leaves, CAST(hour_peak AS BIGINT) AS hour_peak,
           CAST(sum(s) OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY local_hour {_RUN}) AS BIGINT)
               AS closing_occupancy
    FROM h""",
)
SHARED_VS_VENUE_PEAKS_SQL = S.with_ctes(
    S.PAIRS,
    f""", sp AS (SELECT * FROM pairs WHERE is_revolving AND access_distribution = 'across-locations'),
    pp AS (
        SELECT local_date, partner_id, max(run) AS partner_peak FROM (
            SELECT *, sum(delta) OVER (PARTITION BY local_date, partner_id ORDER BY ts, delta {_RUN}) AS run FROM sp
        ) GROUP BY local_date, partner_id
    ),
    vp AS (
        SELECT local_date, partner_id, venue_id, max(run) AS peak FROM (
            SELECT *, sum(delta) OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY ts, delta {_RUN}) AS run
            FROM sp
        ) GROUP BY local_date, partner_id, venue_id
    ),
    vs AS (SELECT local_date, partner_id, count(*) AS venues, sum(peak) AS s FROM vp GROUP BY local_date, partner_id)
    SELECT pp.local_date, pp.partner_id, CAST(pp.partner_peak AS BIGINT) AS partner_peak,
           CAST(vs.venues AS BIGINT) AS venues, CAST(vs.s AS BIGINT) AS sum_venue_peaks,
           CASE WHEN pp.partner_peak > 0 THEN CAST(vs.s AS DOUBLE) / pp.partner_peak END AS pooling_ratio
    FROM pp JOIN vs ON vs.local_date = pp.local_date AND vs.partner_id IS NOT DISTINCT FROM pp.partner_id""",
)
TIE_SENSITIVITY_REPORT_SQL = S.with_ctes(
    S.PAIRS,
    f""", g AS (
        SELECT *, CASE WHEN access_distribution = 'per-venue' THEN venue_id END AS gv FROM pairs WHERE is_revolving
    ),
    r AS (
        SELECT local_date, partner_id, gv, access_distribution, ts, delta,
               sum(delta) OVER (PARTITION BY local_date, partner_id, gv, access_distribution
                                ORDER BY ts, delta {_RUN}) AS run_lf,
               sum(delta) OVER (PARTITION BY local_date, partner_id, gv, access_distribution
                                ORDER BY ts, delta DESC {_RUN}) AS run_ef
        FROM g
    ),
    peaks AS (
        SELECT local_date, partner_id, gv, access_distribution, max(run_lf) AS lf, max(run_ef) AS ef
        FROM r GROUP BY ALL
    ),
    ties AS (
        SELECT local_date, partner_id, gv, access_distribution,
               count(*) FILTER (WHERE nd >= 2) AS tied
        FROM (SELECT local_date, partner_id, gv, access_distribution, ts, count(DISTINCT delta) AS nd
              FROM g GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT p.local_date, p.partner_id, p.gv AS venue_id, p.access_distribution,
           CAST(p.lf AS BIGINT) AS peak_leave_first, CAST(p.ef AS BIGINT) AS peak_enter_first,
           CAST(t.tied AS BIGINT) AS tied_timestamps
    FROM peaks p JOIN ties t ON t.local_date = p.local_date AND t.partner_id IS NOT DISTINCT FROM p.partner_id
         AND t.gv IS NOT DISTINCT FROM p.gv AND t.access_distribution = p.access_distribution
    WHERE p.lf <> p.ef""",
)
VISITS_CTES = (
    S.EVENTS
    + """,
e AS (
    SELECT user_id, venue_id, file_row, event_name, ts, local_date,
           lead(event_name) OVER w AS nname, lead(ts) OVER w AS nts
    FROM ev
    WHERE user_id IS NOT NULL AND venue_id IS NOT NULL AND ts IS NOT NULL AND event_name IN ('enter', 'leave')
    WINDOW w AS (PARTITION BY user_id, venue_id ORDER BY ts, file_row)
),
visits AS (
    SELECT user_id, venue_id, file_row AS enter_file_row, ts AS enter_at,
           CASE WHEN nname = 'leave' THEN nts END AS leave_at,
           CASE WHEN nname = 'leave' THEN CAST((epoch_us(nts) - epoch_us(ts)) // 1000000 AS BIGINT) END
               AS duration_seconds,
           local_date
    FROM e WHERE event_name = 'enter'
)"""
)
VISIT_SESSIONS_SQL = S.with_ctes(VISITS_CTES, "SELECT * FROM visits")
VISIT_DURATION_STATS_SQL = S.with_ctes(
    VISITS_CTES,
    """SELECT venue_id, local_date, CAST(count(*) AS BIGINT) AS visits,
              CAST(count(*) FILTER (WHERE leave_at IS NULL) AS BIGINT) AS open_visits,
              CAST(count(*) FILTER (WHERE leave_at IS NOT NULL) AS BIGINT) AS closed,
              avg(duration_seconds / 60.0) AS mean_minutes,
              median(duration_seconds) / 60.0 AS median_minutes,
              max(duration_seconds) / 60.0 AS max_minutes,
              CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_visitors
       FROM visits GROUP BY venue_id, local_date""",
)
_ENTERS = (
    S.EVENTS
    + """,
en AS (
    SELECT * FROM ev
    WHERE event_name = 'enter' AND user_id IS NOT NULL AND venue_id IS NOT NULL AND ts IS NOT NULL
)"""
)
WEEKDAY_HOUR_HEATMAP_SQL = S.with_ctes(
    _ENTERS.replace("user_id IS NOT NULL AND ", ""),
    """, c AS (
        SELECT venue_id, isodow(local_date) AS weekday, hour(ts + INTERVAL 4 HOUR) AS local_hour, count(*) AS enters
        FROM en GROUP BY ALL
    ),
    d AS (SELECT venue_id, isodow(local_date) AS weekday, count(DISTINCT local_date) AS active_days FROM en GROUP BY ALL)
    SELECT c.venue_id, CAST(c.weekday AS INTEGER) AS weekday, CAST(c.local_hour AS INTEGER) AS local_hour,
           CAST(c.enters AS BIGINT) AS enters, CAST(d.active_days AS BIGINT) AS active_days,
           CAST(c.enters AS DOUBLE) / d.active_days AS avg_enters
    FROM c JOIN d USING (venue_id, weekday)""",
)
NEW_VS_RETURNING_VISITORS_SQL = S.with_ctes(
    _ENTERS,
    """, f AS (SELECT venue_id, user_id, min(local_date) AS first_date FROM en GROUP BY ALL)
    SELECT en.venue_id, en.local_date, CAST(count(DISTINCT en.user_id) AS BIGINT) AS visitors,
           CAST(count(DISTINCT en.user_id) FILTER (WHERE f.first_date = en.local_date) AS BIGINT) AS new_visitors,
           CAST(count(DISTINCT en.user_id) - count(DISTINCT en.user_id) FILTER (WHERE f.first_date = en.local_date)
                AS BIGINT) AS returning_visitors
    FROM en JOIN f USING (venue_id, user_id) GROUP BY en.venue_id, en.local_date""",
)
MEMBER_ACTIVITY_SQL = S.with_ctes(
    _ENTERS,
    """, pol AS (SELECT DISTINCT date, venue_id, partner_id FROM venue_daily_policies WHERE partner_id IS NOT NULL),
    pp AS (
        SELECT en.user_id, count(DISTINCT p.partner_id) AS partners
        FROM en JOIN pol p ON p.date = en.utc_date AND p.venue_id = en.venue_id GROUP BY en.user_id
    )
    SELECT en.user_id, CAST(count(*) AS BIGINT) AS enters, CAST(count(DISTINCT local_date) AS BIGINT) AS active_days,
           CAST(count(DISTINCT venue_id) AS BIGINT) AS venues, CAST(coalesce(max(pp.partners), 0) AS BIGINT) AS partners,
           min(local_date) AS first_local_date, max(local_date) AS last_local_date
    FROM en LEFT JOIN pp USING (user_id) GROUP BY en.user_id""",
)
MONTHLY_PARTNER_REACH_SQL = S.with_ctes(
    S.PAIRS,
    """SELECT CAST(date_trunc('month', local_date) AS DATE) AS month, partner_id,
              CAST(count(DISTINCT user_id) AS BIGINT) AS members,
              CAST(count(DISTINCT (_id, file_row)) AS BIGINT) AS enters
       FROM pairs WHERE event_name = 'enter' GROUP BY ALL""",
)
CROSS_PARTNER_MEMBERS_SQL = S.with_ctes(
    S.PAIRS,
    """, m AS (
        SELECT local_date, user_id, count(DISTINCT partner_id) AS np, count(DISTINCT venue_id) AS nv
        FROM pairs WHERE event_name = 'enter' GROUP BY ALL
    )
    SELECT local_date, CAST(count(user_id) AS BIGINT) AS members,
           CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND np >= 2) AS BIGINT) AS multi_partner_members,
           CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND nv >= 2) AS BIGINT) AS multi_venue_members
    FROM m GROUP BY local_date""",
)
FREQUENT_VISITORS_TOPK_SQL = S.with_ctes(
    _ENTERS,
    """, m AS (
        SELECT venue_id, user_id, count(DISTINCT local_date) AS visit_days, count(*) AS enters FROM en GROUP BY ALL
    )
    SELECT venue_id, CAST(rk AS INTEGER) AS visit_rank, user_id, CAST(visit_days AS BIGINT) AS visit_days,
           CAST(enters AS BIGINT) AS enters
    FROM (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY visit_days DESC, enters DESC, user_id) AS rk
          FROM m)
    WHERE rk <= 5""",
)
EVENT_SOURCE_MIX_SQL = S.with_ctes(
    S.KEYED_EVENTS,
    """SELECT venue_id, CAST(event_timestamp + INTERVAL 4 HOUR AS DATE) AS local_date, event_name, event_type,
              event_triggered_by, CAST(count(*) AS BIGINT) AS events
       FROM keyed WHERE event_timestamp IS NOT NULL GROUP BY ALL""",
)
VENUE_DAILY_FLOW_SQL = S.with_ctes(
    S.EVENTS,
    """SELECT venue_id, local_date, CAST(count(*) AS BIGINT) AS events,
              CAST(count(*) FILTER (WHERE event_name = 'enter') AS BIGINT) AS enters,
              CAST(count(*) FILTER (WHERE event_name = 'leave') AS BIGINT) AS leaves,
              CAST(count(*) FILTER (WHERE event_name IS NULL OR event_name NOT IN ('enter', 'leave')) AS BIGINT)
                  AS other_events,
              CAST(count(DISTINCT user_id) AS BIGINT) AS members,
              min(ts) + INTERVAL 4 HOUR AS first_event_local, max(ts) + INTERVAL 4 HOUR AS last_event_local
       FROM ev WHERE venue_id IS NOT NULL AND ts IS NOT NULL GROUP BY venue_id, local_date""",
)
PARTNER_DAILY_ROLLUP_SQL = S.with_ctes(
    S.FACT,
    """SELECT local_date, partner_id, max(partner_dummy_name) AS partner_dummy_name,
              CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT venue_id) AS BIGINT) AS venues,
              CAST(sum(total_checkins) AS BIGINT) AS total_checkins,
              CAST(sum(unique_checkins) AS BIGINT) AS unique_checkins,
              CAST(max(peak_usage) AS BIGINT) AS max_peak, CAST(sum(excess_usage) AS BIGINT) AS excess_usage,
              CAST(count(*) FILTER (WHERE excess_usage > 0) AS BIGINT) AS over_capacity_rows
       FROM fact GROUP BY local_date, partner_id""",
)
VENUE_MONTHLY_SUMMARY_SQL = S.with_ctes(
    S.FACT,
    """SELECT venue_id, CAST(date_trunc('month', local_date) AS DATE) AS month,
              CAST(count(DISTINCT local_date) AS BIGINT) AS active_days,
              CAST(sum(total_checkins) AS BIGINT) AS total_checkins,
              CAST(max(CASE WHEN is_revolving THEN peak_usage ELSE unique_checkins END) AS BIGINT) AS max_usage,
              avg(capacity_utilization) AS mean_utilization,
              CAST(count(DISTINCT local_date) FILTER (WHERE excess_usage > 0) AS BIGINT) AS over_capacity_days
       FROM fact WHERE venue_id IS NOT NULL GROUP BY ALL""",
)
ROLLING_UTILIZATION_7D_SQL = S.with_ctes(
    S.FACT,
    """SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, capacity, capacity_utilization,
              avg(capacity_utilization) OVER w AS rolling_utilization,
              CAST(count(capacity_utilization) OVER w AS BIGINT) AS window_rows
       FROM fact
       WINDOW w AS (PARTITION BY partner_id, venue_id, is_revolving, access_distribution ORDER BY local_date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""",
)
TOP_VENUES_BY_EXCESS_SQL = S.with_ctes(
    S.FACT,
    """, m AS (
        SELECT CAST(date_trunc('month', local_date) AS DATE) AS month, venue_id, sum(excess_usage) AS total_excess,
               count(DISTINCT local_date) FILTER (WHERE excess_usage > 0) AS over_capacity_days
        FROM fact WHERE venue_id IS NOT NULL GROUP BY ALL HAVING sum(excess_usage) > 0
    )
    SELECT month, CAST(rk AS INTEGER) AS excess_rank, venue_id, CAST(total_excess AS BIGINT) AS total_excess,
           CAST(over_capacity_days AS BIGINT) AS over_capacity_days
    FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_excess DESC, over_capacity_days DESC,
                                       venue_id) AS rk FROM m)
    WHERE rk <= 10""",
)
OVER_CAPACITY_STREAKS_SQL = S.with_ctes(
    S.FACT,
    """, d AS (
        SELECT venue_id, local_date, sum(excess_usage) AS ex FROM fact WHERE venue_id IS NOT NULL
        GROUP BY ALL HAVING max(excess_usage) > 0
    ),
    i AS (SELECT *, local_date - CAST(row_number() OVER (PARTITION BY venue_id ORDER BY local_date) AS INTEGER) AS isl
          FROM d)
    SELECT venue_id, min(local_date) AS streak_start, max(local_date) AS streak_end, CAST(count(*) AS BIGINT) AS days,
           CAST(sum(ex) AS BIGINT) AS total_excess
    FROM i GROUP BY venue_id, isl HAVING count(*) >= 2""",
)
UTILIZATION_PERCENTILES_SQL = S.with_ctes(
    S.FACT,
    """, r AS (
        SELECT CAST(date_trunc('month', local_date) AS DATE) AS month, is_revolving, access_distribution,
               capacity_utilization AS u,
               row_number() OVER (PARTITION BY date_trunc('month', local_date), is_revolving, access_distribution
                                  ORDER BY capacity_utilization) AS rn,
               count(*) OVER (PARTITION BY date_trunc('month', local_date), is_revolving, access_distribution) AS n
        FROM fact WHERE capacity_utilization IS NOT NULL
    )
    SELECT month, is_revolving, access_distribution, CAST(max(n) AS BIGINT) AS rows,
           max(u) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
           max(u) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90,
           max(u) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99,
           max(u) AS max_utilization
    FROM r GROUP BY month, is_revolving, access_distribution""",
)
DENIED_ENTRIES_DAILY_SQL = S.with_ctes(
    S.EVENTS,
    """SELECT venue_id, local_date, CAST(count(*) FILTER (WHERE event_name = 'enter') AS BIGINT) AS enters,
              CAST(count(*) FILTER (WHERE event_name = 'denied') AS BIGINT) AS denied,
              CAST(count(*) FILTER (WHERE event_name = 'denied') AS DOUBLE)
                  / (count(*) FILTER (WHERE event_name = 'enter') + count(*) FILTER (WHERE event_name = 'denied'))
                  AS denial_rate
       FROM ev WHERE venue_id IS NOT NULL AND ts IS NOT NULL GROUP BY venue_id, local_date
       HAVING count(*) FILTER (WHERE event_name IN ('enter', 'denied')) > 0""",
)
