"""The individual steps of the usage pipeline as runnable jobs.

Each function takes a Spark session and the folder of the four raw tables and
returns the intermediate result of one step over the whole tables: the keyed
events with their encodings, the event-policy pairs, the per-mode groups and
running sums, the capacity joins, the labels and the small helpers the checks
use. They let a user inspect or test any stage of the fact on its own; every one
is the same library function the fact build uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import (
    ACROSS_LOCATIONS,
    PER_VENUE,
    capacity_utilization,
    date_plus_hours,
    enter_flag,
    event_delta,
    excess_usage,
    local_date,
    ordinal_label,
    to_local_time,
    utc_date,
    zero_fill,
)
from turnstile.operators import staging
from turnstile.operators.dimensions import dim_partners as _dim_partners
from turnstile.operators.dimensions import dim_venues as _dim_venues
from turnstile.operators.numbering import ordinal_number
from turnstile.operators.usage import (
    DEFAULT_BUCKET_SECONDS,
    GROUP_KEYS,
    attach_capacity,
    policy_pairs,
    running_peaks,
    time_bucket,
    unique_visitors,
)
from turnstile.sources.schemas import USAGE_COLUMNS
from turnstile.sources.tables import RawTables, read_inputs

VENUE_KEYS = ("local_date", "partner_id", "venue_id")
PARTNER_KEYS = ("local_date", "partner_id")


def _raw(spark: SparkSession, input_dir: str) -> RawTables:
    return read_inputs(spark, input_dir)


def _keyed(spark: SparkSession, input_dir: str) -> DataFrame:
    return staging.first_wins(_raw(spark, input_dir).register)


# --- scalar encodings of events -------------------------------------------------------


def event_delta_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """+1 / -1 / 0 per keyed event."""
    return _keyed(spark, input_dir).select("_id", "file_row", "event_name", event_delta("event_name").alias("delta"))


def enter_flag_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """1 for an enter, else 0, per keyed event."""
    ev = _keyed(spark, input_dir).select("_id", "file_row", event_delta("event_name").alias("delta"))
    return ev.select("_id", "file_row", "delta", enter_flag("delta").alias("is_enter"))


def to_local_time_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """Local wall-clock time of every keyed event."""
    return _keyed(spark, input_dir).select(
        "_id", "file_row", F.col("event_timestamp").alias("event_timestamp_utc"),
        to_local_time("event_timestamp").alias("event_timestamp_local"),
    )


def event_dates_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """UTC and local calendar date of every keyed event."""
    return _keyed(spark, input_dir).select(
        "_id", "file_row", utc_date("event_timestamp").alias("event_date_utc"),
        local_date("event_timestamp").alias("event_date_local"),
    )


def date_plus_hours_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct policy date at 04:00 local, as a timestamp."""
    dates = _raw(spark, input_dir).policies.select("date").distinct()
    return dates.select("date", date_plus_hours("date").alias("date_local"))


def typed_casts_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """The snapshot columns cast to their output types: dates, flags, 64-bit counts."""
    raw = _raw(spark, input_dir)
    return raw.venue_capacity.select(
        F.col("date").cast("date").alias("date"),
        F.col("venue_id").cast("string").alias("venue_id"),
        F.col("capacity_adults").cast("bigint").alias("capacity"),
    )


# --- policies and pairs ------------------------------------------------------------------


def attach_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every keyed event with every distinct policy row of its UTC date and venue
    (all rows, usable or not)."""
    raw = _raw(spark, input_dir)
    ev = _keyed(spark, input_dir).select(
        "_id", "file_row", "user_id", "venue_id", "event_name", "event_timestamp",
        utc_date("event_timestamp").alias("utc_date"), local_date("event_timestamp").alias("local_date"),
    )
    pol = raw.policies.select(
        F.col("date").alias("utc_date"), "venue_id", "partner_id", "access_distribution", "venue_type", "is_revolving"
    ).distinct()
    return ev.join(pol, ["utc_date", "venue_id"], "inner")


def policy_mode_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pairs of the revolving per-venue mode (one of the four mode filters)."""
    raw = _raw(spark, input_dir)
    return policy_pairs(_keyed(spark, input_dir), raw.policies, True, PER_VENUE).select(
        "local_date", "partner_id", "venue_id", "is_revolving", "access_distribution", "_id", "file_row", "ts", "delta"
    )


def enter_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-revolving pairs that are enters."""
    raw = _raw(spark, input_dir)
    pairs = policy_pairs(_keyed(spark, input_dir), raw.policies, False, None)
    return pairs.filter(F.col("event_name") == "enter").select(
        "local_date", "partner_id", "venue_id", "access_distribution", "_id", "file_row", "user_id"
    )


# --- running occupancy and groups ------------------------------------------------------


def _running(pairs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Running sums within time slices, each opened by the sum of the slices before it, so
    that no whole day of a venue or partner is sorted in one task."""
    sliced = pairs.select("*", F.struct(*keys).alias("_g"), time_bucket(F.col("ts"), DEFAULT_BUCKET_SECONDS).alias("_slice"))
    before = Window.partitionBy("_g").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    openings = sliced.groupBy("_g", "_slice").agg(F.sum("delta").alias("_sum"))
    openings = openings.select("_g", "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_opening"))
    w = Window.partitionBy("_g", "_slice").orderBy("ts", "delta", "file_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = sliced.withColumn("_within", F.sum("delta").over(w)).join(openings, ["_g", "_slice"])
    return rows.select(*keys, "_id", "file_row", "ts", "delta", (F.col("_opening") + F.col("_within")).cast("long").alias("occupancy"))


def venue_running_occupancy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Running occupancy after each revolving per-venue pair (leaves before
    enters on ties, then file_row)."""
    raw = _raw(spark, input_dir)
    return _running(policy_pairs(_keyed(spark, input_dir), raw.policies, True, PER_VENUE), VENUE_KEYS)


def partner_running_occupancy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Running occupancy after each revolving shared pair, per partner and day."""
    raw = _raw(spark, input_dir)
    return _running(policy_pairs(_keyed(spark, input_dir), raw.policies, True, ACROSS_LOCATIONS), PARTNER_KEYS)


def venue_peak(spark: SparkSession, input_dir: str) -> DataFrame:
    """Peak occupancy and enters per day, partner and venue (revolving per-venue)."""
    raw = _raw(spark, input_dir)
    pairs = policy_pairs(_keyed(spark, input_dir), raw.policies, True, PER_VENUE)
    return running_peaks(pairs, VENUE_KEYS).select(*VENUE_KEYS, "peak_usage", F.col("enters").alias("total_checkins"))


def partner_peak(spark: SparkSession, input_dir: str) -> DataFrame:
    """Peak occupancy and enters per day and partner (revolving shared)."""
    raw = _raw(spark, input_dir)
    pairs = policy_pairs(_keyed(spark, input_dir), raw.policies, True, ACROSS_LOCATIONS)
    return running_peaks(pairs, PARTNER_KEYS).select(*PARTNER_KEYS, "peak_usage", F.col("enters").alias("total_checkins"))


def venue_unique_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct members and enters per day, partner and venue (non-revolving per-venue)."""
    raw = _raw(spark, input_dir)
    return unique_visitors(policy_pairs(_keyed(spark, input_dir), raw.policies, False, PER_VENUE), VENUE_KEYS)


def partner_unique_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct members and enters per day and partner (non-revolving shared)."""
    raw = _raw(spark, input_dir)
    return unique_visitors(policy_pairs(_keyed(spark, input_dir), raw.policies, False, ACROSS_LOCATIONS), PARTNER_KEYS)


def _groups(raw: RawTables, keyed: DataFrame) -> DataFrame:
    """Usage groups of all four modes before capacity, aligned to one schema."""
    rev = running_peaks(policy_pairs(keyed, raw.policies, True, None), GROUP_KEYS).select(
        *GROUP_KEYS, F.lit(None).cast("long").alias("unique_checkins"), F.col("enters").alias("total_checkins"),
        "peak_usage",
    )
    nonrev = unique_visitors(policy_pairs(keyed, raw.policies, False, None), GROUP_KEYS).select(
        *GROUP_KEYS, "unique_checkins", "total_checkins", F.lit(None).cast("long").alias("peak_usage")
    )
    return rev.unionByName(nonrev)


def branch_align(spark: SparkSession, input_dir: str) -> DataFrame:
    """The four modes' groups with mode constants and typed NULLs, one schema."""
    raw = _raw(spark, input_dir)
    return _groups(raw, staging.first_wins(raw.register))


def union_modes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The usage rows of the four modes together, repeats kept (before labels)."""
    raw = _raw(spark, input_dir)
    keyed = staging.first_wins(raw.register)
    return attach_capacity(_groups(raw, keyed), raw.venue_capacity, raw.partner_capacity)


# --- capacity and labels -------------------------------------------------------------------


def attach_venue_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-venue groups with every distinct capacity row of their local day (left join)."""
    raw = _raw(spark, input_dir)
    groups = _groups(raw, staging.first_wins(raw.register)).filter(F.col("access_distribution") == PER_VENUE)
    return attach_capacity(groups, raw.venue_capacity, raw.partner_capacity).select(
        *GROUP_KEYS, "capacity"
    )


def attach_partner_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shared groups with every distinct partner capacity row of their local day."""
    raw = _raw(spark, input_dir)
    groups = _groups(raw, staging.first_wins(raw.register)).filter(F.col("access_distribution") == ACROSS_LOCATIONS)
    return attach_capacity(groups, raw.venue_capacity, raw.partner_capacity).select(*GROUP_KEYS, "capacity")


def capacity_utilization_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """Usage over capacity per usage row; NULL for NULL or zero capacity."""
    rows = union_modes(spark, input_dir)
    usage = F.when(F.col("is_revolving"), F.col("peak_usage")).otherwise(F.col("unique_checkins"))
    return rows.select(*GROUP_KEYS, "capacity", usage.alias("usage"),
                       capacity_utilization(usage, F.col("capacity")).alias("capacity_utilization"))


def excess_usage_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """Usage above capacity per usage row; 0 for NULL capacity."""
    rows = union_modes(spark, input_dir)
    usage = F.when(F.col("is_revolving"), F.col("peak_usage")).otherwise(F.col("unique_checkins"))
    return rows.select(*GROUP_KEYS, "capacity", usage.alias("usage"),
                       excess_usage(usage, F.col("capacity")).alias("excess_usage"))


def zero_fill_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts of the usage rows with NULL shown as 0."""
    rows = union_modes(spark, input_dir)
    return rows.select(*GROUP_KEYS, "capacity", zero_fill(F.col("unique_checkins")).alias("unique_checkins"),
                       zero_fill(F.col("total_checkins")).alias("total_checkins"))


def attach_venue_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Usage rows with the venue label (NULL on shared rows)."""
    raw = _raw(spark, input_dir)
    keyed = staging.first_wins(raw.register)
    dim = _dim_venues(keyed, raw.policies, raw.venue_capacity).filter(F.col("venue_id").isNotNull())
    rows = attach_capacity(_groups(raw, keyed), raw.venue_capacity, raw.partner_capacity)
    return rows.join(dim.select("venue_id", "venue_dummy_name"), "venue_id", "left").select(
        *GROUP_KEYS, "capacity", "venue_dummy_name"
    )


def attach_partner_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Usage rows with the partner label."""
    raw = _raw(spark, input_dir)
    keyed = staging.first_wins(raw.register)
    dim = _dim_partners(raw.policies).filter(F.col("partner_id").isNotNull())
    rows = attach_capacity(_groups(raw, keyed), raw.venue_capacity, raw.partner_capacity)
    return rows.join(dim, "partner_id", "left").select(*GROUP_KEYS, "capacity", "partner_dummy_name")


def fact_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """The usage rows in the fact's column order and types, without labels."""
    rows = union_modes(spark, input_dir)
    return rows.select(
        *[F.col(c) for c in USAGE_COLUMNS if c not in ("unique_checkins", "total_checkins")],
        zero_fill(F.col("unique_checkins")).alias("unique_checkins"),
        zero_fill(F.col("total_checkins")).alias("total_checkins"),
    ).select(*USAGE_COLUMNS)


# --- dimensions' parts ---------------------------------------------------------------------


def union_venue_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct venue ids of the keyed log, the policies and venue capacity."""
    raw = _raw(spark, input_dir)
    return (
        staging.first_wins(raw.register).select("venue_id")
        .unionByName(raw.policies.select("venue_id"))
        .unionByName(raw.venue_capacity.select("venue_id"))
        .distinct()
    )


def venue_numbering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Venue ids numbered 1, 2, ... in byte order, NULL last."""
    return ordinal_number(union_venue_ids(spark, input_dir), "venue_id", "venue_number")


def partner_numbering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partner ids of the policies numbered 1, 2, ... in byte order, NULL last."""
    return ordinal_number(_raw(spark, input_dir).policies.select("partner_id"), "partner_id", "partner_number")


def ordinal_label_step(spark: SparkSession, input_dir: str) -> DataFrame:
    """'Partner n' labels from the partner numbering."""
    n = partner_numbering(spark, input_dir)
    return n.select("partner_id", "partner_number", ordinal_label("Partner", F.col("partner_number")).alias("label"))


def latest_policy_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest policy date per non-NULL venue."""
    pol = _raw(spark, input_dir).policies
    return pol.filter(F.col("venue_id").isNotNull()).groupBy("venue_id").agg(F.max("date").alias("last_policy_date_utc"))


def last_policy_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every known venue with its last policy date, NULL when it has none."""
    return union_venue_ids(spark, input_dir).join(latest_policy_date(spark, input_dir), "venue_id", "left")


# --- set helpers the checks use ------------------------------------------------------------


def distinct_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct rows of the policy snapshot (exact copies collapse)."""
    return _raw(spark, input_dir).policies.distinct()


def distinct_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (date, venue) keys of the policy snapshot."""
    return _raw(spark, input_dir).policies.select("date", "venue_id").distinct()


def missing_key_anti_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (date, venue) keys of the policies with no venue capacity row."""
    raw = _raw(spark, input_dir)
    keys = raw.policies.select("date", "venue_id").distinct()
    return keys.join(raw.venue_capacity.select("date", "venue_id"), ["date", "venue_id"], "left_anti")


def violation_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """One count per check: violations and whether it passed (the report's core)."""
    from turnstile.plans.jobs import quality_report

    return quality_report(spark, input_dir).select("table_name", "check_name", "violations", "passed")



# Plain-SQL statements of the steps, for tests (see turnstile.duckdb_sql).
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_USAGE = (
    S.PAIRS + "," + S.VENUE_CAPACITY + "," + S.PARTNER_CAPACITY + "," + S.REVOLVING_ALLOCATED + ","
    + S.REVOLVING_SHARED + "," + S.NON_REVOLVING_ALLOCATED + "," + S.NON_REVOLVING_SHARED
    + """, usage AS (SELECT * FROM ra UNION ALL SELECT * FROM rs UNION ALL SELECT * FROM na UNION ALL SELECT * FROM ns)"""
)
_KEYS = "local_date, partner_id, venue_id, is_revolving, access_distribution"
_USAGE_VALUE = "CASE WHEN is_revolving THEN peak_usage ELSE unique_checkins END"

EVENT_DELTA_SQL = S.with_ctes(S.EVENTS, "SELECT _id, file_row, event_name, CAST(delta AS INTEGER) AS delta FROM ev")
ENTER_FLAG_SQL = S.with_ctes(
    S.EVENTS,
    "SELECT _id, file_row, CAST(delta AS INTEGER) AS delta, CASE WHEN delta = 1 THEN 1 ELSE 0 END AS is_enter FROM ev",
)
TO_LOCAL_TIME_SQL = S.with_ctes(
    S.KEYED_EVENTS,
    """SELECT _id, file_row, event_timestamp AS event_timestamp_utc,
              event_timestamp + INTERVAL 4 HOUR AS event_timestamp_local FROM keyed""",
)
EVENT_DATES_SQL = S.with_ctes(
    S.EVENTS, "SELECT _id, file_row, utc_date AS event_date_utc, local_date AS event_date_local FROM ev"
)
DATE_PLUS_HOURS_SQL = """SELECT DISTINCT date, CAST(date AS TIMESTAMP) + INTERVAL 4 HOUR AS date_local
FROM venue_daily_policies"""
TYPED_CASTS_SQL = "SELECT date, venue_id, CAST(capacity_adults AS BIGINT) AS capacity FROM venue_daily_capacity"
ATTACH_POLICY_SQL = S.with_ctes(
    S.EVENTS,
    """SELECT ev.utc_date, ev.venue_id, ev._id, ev.file_row, ev.user_id, ev.event_name, ev.ts AS event_timestamp,
              ev.local_date, p.partner_id, p.access_distribution, p.venue_type, p.is_revolving
       FROM ev JOIN (SELECT DISTINCT * FROM venue_daily_policies) p
         ON p.date = ev.utc_date AND p.venue_id = ev.venue_id""",
)
POLICY_MODE_FILTER_SQL = S.with_ctes(
    S.PAIRS,
    """SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, _id, file_row, ts, delta
       FROM pairs WHERE is_revolving AND access_distribution = 'per-venue'""",
)
ENTER_FILTER_SQL = S.with_ctes(
    S.PAIRS,
    """SELECT local_date, partner_id,
              CASE WHEN access_distribution = 'per-venue' THEN venue_id END AS venue_id,
              access_distribution, _id, file_row, user_id
       FROM pairs WHERE NOT is_revolving AND event_name = 'enter'""",
)
VENUE_RUNNING_OCCUPANCY_SQL = S.with_ctes(
    S.PAIRS,
    f"""SELECT local_date, partner_id, venue_id, _id, file_row, ts, delta,
               CAST(sum(delta) OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY ts, delta, file_row
                                     {_RUN}) AS BIGINT) AS occupancy
        FROM pairs WHERE is_revolving AND access_distribution = 'per-venue'""",
)
PARTNER_RUNNING_OCCUPANCY_SQL = S.with_ctes(
    S.PAIRS,
    f"""SELECT local_date, partner_id, _id, file_row, ts, delta,
               CAST(sum(delta) OVER (PARTITION BY local_date, partner_id ORDER BY ts, delta, file_row
                                     {_RUN}) AS BIGINT) AS occupancy
        FROM pairs WHERE is_revolving AND access_distribution = 'across-locations'""",
)
VENUE_PEAK_SQL = S.with_ctes(
    S.PAIRS + "," + S.REVOLVING_ALLOCATED.split(",\nra AS")[0],
    """SELECT local_date, partner_id, venue_id, CAST(peak AS BIGINT) AS peak_usage,
              CAST(enters AS BIGINT) AS total_checkins FROM ra_grp""",
)
PARTNER_PEAK_SQL = S.with_ctes(
    S.PAIRS + "," + S.REVOLVING_SHARED.split(",\nrs AS")[0],
    """SELECT local_date, partner_id, CAST(peak AS BIGINT) AS peak_usage,
              CAST(enters AS BIGINT) AS total_checkins FROM rs_grp""",
)
VENUE_UNIQUE_VISITORS_SQL = S.with_ctes(
    S.PAIRS + "," + S.NON_REVOLVING_ALLOCATED.split(",\nna AS")[0],
    """SELECT local_date, partner_id, venue_id, CAST(uniq AS BIGINT) AS unique_checkins,
              CAST(total AS BIGINT) AS total_checkins FROM na_grp""",
)
PARTNER_UNIQUE_VISITORS_SQL = S.with_ctes(
    S.PAIRS + "," + S.NON_REVOLVING_SHARED.split(",\nns AS")[0],
    """SELECT local_date, partner_id, CAST(uniq AS BIGINT) AS unique_checkins,
              CAST(total AS BIGINT) AS total_checkins FROM ns_grp""",
)
BRANCH_ALIGN_SQL = S.with_ctes(
    _USAGE,
    """SELECT DISTINCT local_date, partner_id, venue_id, is_revolving, access_distribution, unique_checkins,
              total_checkins, peak_usage FROM usage""",
)
UNION_MODES_SQL = S.with_ctes(_USAGE, "SELECT * FROM usage")
ATTACH_VENUE_CAPACITY_SQL = S.with_ctes(
    _USAGE, f"SELECT {_KEYS}, capacity FROM usage WHERE access_distribution = 'per-venue'"
)
ATTACH_PARTNER_CAPACITY_SQL = S.with_ctes(
    _USAGE, f"SELECT {_KEYS}, capacity FROM usage WHERE access_distribution = 'across-locations'"
)
CAPACITY_UTILIZATION_SQL = S.with_ctes(
    _USAGE, f"SELECT {_KEYS}, capacity, {_USAGE_VALUE} AS usage, capacity_utilization FROM usage"
)
EXCESS_USAGE_SQL = S.with_ctes(_USAGE, f"SELECT {_KEYS}, capacity, {_USAGE_VALUE} AS usage, excess_usage FROM usage")
ZERO_FILL_SQL = S.with_ctes(
    _USAGE,
    f"""SELECT {_KEYS}, capacity, CAST(coalesce(unique_checkins, 0) AS BIGINT) AS unique_checkins,
               CAST(coalesce(total_checkins, 0) AS BIGINT) AS total_checkins FROM usage""",
)
ATTACH_VENUE_NAME_SQL = S.with_ctes(
    S.FACT, f"SELECT {_KEYS}, capacity, venue_dummy_name FROM fact"
)
ATTACH_PARTNER_NAME_SQL = S.with_ctes(
    S.FACT, f"SELECT {_KEYS}, capacity, partner_dummy_name FROM fact"
)
FACT_PROJECTION_SQL = S.with_ctes(
    S.FACT,
    f"""SELECT {_KEYS}, unique_checkins, total_checkins, peak_usage, capacity, capacity_utilization, excess_usage
        FROM fact""",
)
UNION_VENUE_IDS_SQL = S.with_ctes(S.KEYED_EVENTS + "," + S.DIMENSIONS, "SELECT venue_id FROM venue_ids")
VENUE_NUMBERING_SQL = S.with_ctes(
    S.KEYED_EVENTS + "," + S.DIMENSIONS,
    """SELECT venue_id, CAST(row_number() OVER (ORDER BY venue_id ASC NULLS LAST) AS BIGINT) AS venue_number
       FROM venue_ids""",
)
PARTNER_NUMBERING_SQL = """SELECT partner_id,
       CAST(row_number() OVER (ORDER BY partner_id ASC NULLS LAST) AS BIGINT) AS partner_number
FROM (SELECT DISTINCT partner_id FROM venue_daily_policies)"""
ORDINAL_LABEL_SQL = f"""SELECT partner_id, partner_number, 'Partner ' || CAST(partner_number AS VARCHAR) AS label
FROM ({PARTNER_NUMBERING_SQL})"""
LATEST_POLICY_DATE_SQL = """SELECT venue_id, max(date) AS last_policy_date_utc FROM venue_daily_policies
WHERE venue_id IS NOT NULL GROUP BY venue_id"""
LAST_POLICY_LOOKUP_SQL = S.with_ctes(
    S.KEYED_EVENTS + "," + S.DIMENSIONS, "SELECT venue_id, last_policy_date_utc FROM dim_v"
)
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM venue_daily_policies"
DISTINCT_KEYS_SQL = "SELECT DISTINCT date, venue_id FROM venue_daily_policies"
MISSING_KEY_ANTI_JOIN_SQL = """SELECT DISTINCT p.date, p.venue_id FROM venue_daily_policies p
WHERE NOT EXISTS (SELECT 1 FROM venue_daily_capacity c WHERE c.date = p.date AND c.venue_id = p.venue_id)"""
