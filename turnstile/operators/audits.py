"""Audits of the inputs: what the usage fact drops, where snapshots conflict,
which ids repeat, which rows are bad, how late events arrive and where capacity
or policies are missing.

Every audit is a composition of joins and aggregations on the inputs; joins
against the snapshot tables are equi-joins on (date, id), and the snapshot side
is the small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import (
    ACCESS_DISTRIBUTIONS,
    DEFAULT_OFFSET_HOURS,
    EVENT_NAMES,
    EVENT_TYPES,
    PER_VENUE,
    date_plus_hours,
    local_date,
    utc_date,
)
from turnstile.operators.usage import event_columns, usable_policies
from turnstile.sources.schemas import REGISTER_CONTENT_COLUMNS


def _null_as_value_count(c: Column) -> Column:
    """Number of distinct values of `c` with NULL counted as one more value."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def events_without_policy(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per (local_date, venue_id, reason): keyed events that match no usable policy.

    Reason 'no_policy' when no policy row at all has the event's UTC date and
    venue, else 'unusable_policy' (NULL flag or unknown distribution).
    """
    ev = event_columns(events, offset_hours)
    usable = usable_policies(policies).select("utc_date", "venue_id").distinct()
    any_policy = (
        policies.select(F.col("date").alias("utc_date"), "venue_id")
        .filter(F.col("venue_id").isNotNull())
        .distinct()
        .withColumn("_any", F.lit(True))
    )
    dropped = ev.join(usable, ["utc_date", "venue_id"], "left_anti").join(any_policy, ["utc_date", "venue_id"], "left")
    reason = F.when(F.col("_any"), F.lit("unusable_policy")).otherwise(F.lit("no_policy"))
    return (
        dropped.withColumn("reason", reason)
        .groupBy("local_date", "venue_id", "reason")
        .agg(
            F.count(F.lit(1)).cast("long").alias("dropped_events"),
            F.count_if(F.col("event_name") == "enter").cast("long").alias("dropped_enters"),
        )
    )


def conflicting_policy_rows(policies: DataFrame) -> DataFrame:
    """Venue-days whose snapshot holds two or more distinct policy rows."""
    return (
        policies.distinct()
        .groupBy("date", "venue_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.count_distinct("partner_id").cast("long").alias("partners"),
            _null_as_value_count(F.col("is_revolving")).cast("long").alias("revolving_values"),
            _null_as_value_count(F.col("access_distribution")).cast("long").alias("distributions"),
        )
        .filter(F.col("distinct_rows") >= 2)
    )


def capacity_owners(venue_capacity: DataFrame, partner_capacity: DataFrame) -> DataFrame:
    """Both capacity tables stacked as (owner_kind, date, owner_id, capacity_adults)."""
    return venue_capacity.select(
        F.lit("venue").alias("owner_kind"), "date", F.col("venue_id").alias("owner_id"), "capacity_adults"
    ).unionByName(
        partner_capacity.select(
            F.lit("partner").alias("owner_kind"), "date", F.col("partner_id").alias("owner_id"), "capacity_adults"
        )
    )


def conflicting_capacity_rows(venue_capacity: DataFrame, partner_capacity: DataFrame) -> DataFrame:
    """Owner-days with two or more distinct capacity values (NULL is a value)."""
    return (
        capacity_owners(venue_capacity, partner_capacity)
        .groupBy("owner_kind", "date", "owner_id")
        .agg(
            _null_as_value_count(F.col("capacity_adults")).cast("long").alias("distinct_values"),
            F.min("capacity_adults").alias("min_capacity"),
            F.max("capacity_adults").alias("max_capacity"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        )
        .filter(F.col("distinct_values") >= 2)
    )


def duplicate_event_ids(register: DataFrame) -> DataFrame:
    """Event ids on two or more rows, told apart as re-sent copies or reused ids.

    Distinct contents are counted on a struct of the seven content columns, which
    groups NULLs together. Spark plans the distinct count as an aggregation on
    (id, content) followed by one on id, so a hot id is spread over many tasks.
    """
    content = F.struct(*[F.col(c) for c in REGISTER_CONTENT_COLUMNS])
    return (
        register.filter(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct(content).cast("long").alias("distinct_contents"),
            F.min("file_row").alias("first_file_row"),
        )
        .filter(F.col("rows") >= 2)
        .withColumn("kind", F.when(F.col("distinct_contents") == 1, "resent").otherwise("conflicting"))
    )


def rejection(repeated: Column) -> Column:
    """The first rule that rejects a row of the register, or NULL for a clean row.
    `repeated` tells whether an earlier row has the same event id."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REGISTER_CONTENT_COLUMNS])
    return (
        F.when(F.col("_id").isNull(), "null_id")
        .when(repeated, "duplicate_id")
        .when(missing, "missing_value")
        .when(~F.col("event_name").isin(*EVENT_NAMES), "bad_event_name")
        .when(~F.col("event_type").isin(*EVENT_TYPES), "bad_event_type")
    )


def quarantine_reason(register: DataFrame) -> DataFrame:
    """The register with a `reason` column: the first rule that rejects the row,
    or NULL for a clean row."""
    solo = F.when(F.col("_id").isNull(), F.col("file_row"))
    w = Window.partitionBy(F.col("_id"), solo).orderBy(F.col("file_row"))
    return register.withColumn("_rank", F.row_number().over(w)).withColumn("reason", rejection(F.col("_rank") > 1)).drop("_rank")


def quarantine_register(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together they are the input."""
    tagged = quarantine_reason(register)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    return clean, tagged.filter(F.col("reason").isNotNull())


def late_arriving_events(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per local day: events, those that reached the log after the local day
    ended, late enters and the largest delay in hours."""
    ev = events.filter(F.col("event_timestamp").isNotNull() & F.col("created_at").isNotNull()).select(
        local_date("event_timestamp", offset_hours).alias("local_date"),
        "event_name",
        "created_at",
        "event_timestamp",
    )
    day_end = date_plus_hours(F.col("local_date"), 24 - offset_hours)
    late = F.col("created_at") >= day_end
    delay_hours = F.expr("timestampdiff(MICROSECOND, event_timestamp, created_at)") / F.lit(3.6e9)
    return ev.groupBy("local_date").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(late).cast("long").alias("late_events"),
        F.count_if(late & (F.col("event_name") == "enter")).cast("long").alias("late_enters"),
        F.max(F.when(late, delay_hours)).cast("double").alias("max_delay_hours"),
    )


def capacity_coverage_gaps(policies: DataFrame, venue_capacity: DataFrame, partner_capacity: DataFrame) -> DataFrame:
    """Distinct (date, owner_kind, owner_id) of usable policies with no capacity row."""
    usable = policies.filter(
        F.col("is_revolving").isNotNull() & F.col("access_distribution").isin(*ACCESS_DISTRIBUTIONS)
    )
    need = usable.select(
        "date",
        F.when(F.col("access_distribution") == PER_VENUE, "venue").otherwise("partner").alias("owner_kind"),
        F.when(F.col("access_distribution") == PER_VENUE, F.col("venue_id"))
        .otherwise(F.col("partner_id"))
        .alias("owner_id"),
    ).distinct()
    have = capacity_owners(venue_capacity, partner_capacity).select("owner_kind", "date", "owner_id").distinct()
    return need.join(have, ["date", "owner_kind", "owner_id"], "left_anti")


def venue_presence(events: DataFrame, policies: DataFrame, venue_capacity: DataFrame) -> DataFrame:
    """Venue ids missing from at least one of log, policies and venue capacity."""
    flags = [
        events.filter(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("venue_id", F.lit(1).alias("r"), F.lit(0).alias("p"), F.lit(0).alias("c"), "events",
                F.lit(None).cast("date").alias("lo"), F.lit(None).cast("date").alias("hi")),
        policies.filter(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        .select("venue_id", F.lit(0).alias("r"), F.lit(1).alias("p"), F.lit(0).alias("c"),
                F.lit(0).cast("long").alias("events"), "lo", "hi"),
        venue_capacity.filter(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        .select("venue_id", F.lit(0).alias("r"), F.lit(0).alias("p"), F.lit(1).alias("c"),
                F.lit(0).cast("long").alias("events"), "lo", "hi"),
    ]
    return (
        reduce(DataFrame.unionByName, flags)
        .groupBy("venue_id")
        .agg(
            (F.max("r") == 1).alias("in_register"),
            (F.max("p") == 1).alias("in_policies"),
            (F.max("c") == 1).alias("in_capacity"),
            F.sum("events").cast("long").alias("events"),
            F.min("lo").alias("first_date"),
            F.max("hi").alias("last_date"),
        )
        .filter(~(F.col("in_register") & F.col("in_policies") & F.col("in_capacity")))
    )


def cross_midnight_policy_mismatch(
    events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Per (local_date, venue_id): late-evening events that count on the next local
    day, those whose UTC day's policy set differs from the local day's, and those
    with a policy on the UTC day and none on the local day.

    A policy set is compared through a canonical text form: the sorted distinct
    (partner, distribution, flag) triples of one venue-day, which is bounded by
    the snapshot's rows per venue-day.
    """
    sig = (
        policies.filter(F.col("venue_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", "venue_id")
        .agg(
            F.to_json(
                F.array_sort(F.collect_set(F.struct("partner_id", "access_distribution", "is_revolving")))
            ).alias("sig")
        )
    )
    ev = events.filter(
        F.col("venue_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & (F.hour("event_timestamp") >= 24 - offset_hours)
    ).select(
        "venue_id",
        utc_date("event_timestamp").alias("utc_date"),
        local_date("event_timestamp", offset_hours).alias("local_date"),
    )
    a = sig.select(F.col("date").alias("utc_date"), "venue_id", F.col("sig").alias("sig_a"))
    b = sig.select(F.col("date").alias("local_date"), "venue_id", F.col("sig").alias("sig_b"))
    j = ev.join(a, ["utc_date", "venue_id"], "left").join(b, ["local_date", "venue_id"], "left")
    return j.groupBy("local_date", "venue_id").agg(
        F.count(F.lit(1)).cast("long").alias("late_evening_events"),
        F.count_if(~F.col("sig_a").eqNullSafe(F.col("sig_b"))).cast("long").alias("mismatched_events"),
        F.count_if(F.col("sig_a").isNotNull() & F.col("sig_b").isNull()).cast("long").alias("no_policy_next_day"),
    )


def idle_capacity_days(
    venue_capacity: DataFrame,
    fact: DataFrame,
    policies: DataFrame,
    events: DataFrame,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Distinct positive venue capacity rows with no fact row that venue-day."""
    caps = venue_capacity.distinct().filter(F.col("venue_id").isNotNull() & (F.col("capacity_adults") > 0))
    used = fact.filter(F.col("venue_id").isNotNull()).select(F.col("local_date").alias("date"), "venue_id").distinct()
    with_policy = policies.select("date", "venue_id").distinct().withColumn("_pol", F.lit(True))
    counts = (
        events.select(local_date("event_timestamp", offset_hours).alias("date"), "venue_id")
        .groupBy("date", "venue_id")
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    return (
        caps.join(used, ["date", "venue_id"], "left_anti")
        .join(with_policy, ["date", "venue_id"], "left")
        .join(counts, ["date", "venue_id"], "left")
        .select(
            "date",
            "venue_id",
            "capacity_adults",
            F.coalesce(F.col("_pol"), F.lit(False)).alias("has_policy"),
            F.coalesce(F.col("_events"), F.lit(0)).cast("long").alias("events"),
        )
    )



# Plain-SQL statements of the audits, for tests (see turnstile.duckdb_sql).
EVENTS_WITHOUT_POLICY_SQL = S.with_ctes(
    S.EVENTS,
    """SELECT local_date, venue_id,
              CASE WHEN EXISTS (SELECT 1 FROM venue_daily_policies p
                                WHERE p.date = ev.utc_date AND p.venue_id = ev.venue_id)
                   THEN 'unusable_policy' ELSE 'no_policy' END AS reason,
              CAST(count(*) AS BIGINT) AS dropped_events,
              CAST(count(*) FILTER (WHERE event_name = 'enter') AS BIGINT) AS dropped_enters
       FROM ev
       WHERE NOT EXISTS (SELECT 1 FROM venue_daily_policies p
                         WHERE p.date = ev.utc_date AND p.venue_id = ev.venue_id
                           AND p.is_revolving IS NOT NULL
                           AND p.access_distribution IN ('per-venue', 'across-locations'))
       GROUP BY ALL""",
)
CONFLICTING_POLICY_ROWS_SQL = """
SELECT date, venue_id, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT partner_id) AS BIGINT) AS partners,
       CAST(count(DISTINCT is_revolving) + max(CASE WHEN is_revolving IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS revolving_values,
       CAST(count(DISTINCT access_distribution)
            + max(CASE WHEN access_distribution IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distributions
FROM (SELECT DISTINCT * FROM venue_daily_policies)
GROUP BY date, venue_id HAVING count(*) >= 2
"""
CONFLICTING_CAPACITY_ROWS_SQL = """
WITH owners AS (
    SELECT 'venue' AS owner_kind, date, venue_id AS owner_id, capacity_adults FROM venue_daily_capacity
    UNION ALL
    SELECT 'partner', date, partner_id, capacity_adults FROM partner_daily_capacity
)
SELECT owner_kind, date, owner_id,
       CAST(count(DISTINCT capacity_adults) + max(CASE WHEN capacity_adults IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_values,
       min(capacity_adults) AS min_capacity, max(capacity_adults) AS max_capacity,
       CAST(count(*) AS BIGINT) AS rows
FROM owners GROUP BY owner_kind, date, owner_id
HAVING count(DISTINCT capacity_adults) + max(CASE WHEN capacity_adults IS NULL THEN 1 ELSE 0 END) >= 2
"""
DUPLICATE_EVENT_IDS_SQL = """
WITH contents AS (
    SELECT _id, count(*) AS n, min(file_row) AS first_file_row
    FROM venue_register WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) >= 2
),
kinds AS (
    SELECT _id, count(*) AS distinct_contents FROM (
        SELECT DISTINCT _id, user_id, venue_id, created_at, event_timestamp, event_name,
               event_triggered_by, event_type
        FROM venue_register WHERE _id IN (SELECT _id FROM contents)
    ) GROUP BY _id
)
SELECT c._id, CAST(c.n AS BIGINT) AS rows, CAST(k.distinct_contents AS BIGINT) AS distinct_contents,
       c.first_file_row, CASE WHEN k.distinct_contents = 1 THEN 'resent' ELSE 'conflicting' END AS kind
FROM contents c JOIN kinds k USING (_id)
"""
QUARANTINE_REGISTER_SQL = """
SELECT file_row, _id, reason FROM (
    SELECT file_row, _id,
           CASE WHEN _id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY _id ORDER BY file_row) > 1 THEN 'duplicate_id'
                WHEN user_id IS NULL OR venue_id IS NULL OR created_at IS NULL OR event_timestamp IS NULL
                     OR event_name IS NULL OR event_triggered_by IS NULL OR event_type IS NULL THEN 'missing_value'
                WHEN event_name NOT IN ('enter', 'leave') THEN 'bad_event_name'
                WHEN event_type NOT IN ('scan', 'venue', 'manual', 'auto', 'location', 'system') THEN 'bad_event_type'
           END AS reason
    FROM venue_register
) WHERE reason IS NOT NULL
"""
LATE_ARRIVING_EVENTS_SQL = S.with_ctes(
    S.EVENTS,
    """SELECT local_date, CAST(count(*) AS BIGINT) AS events,
              CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_events,
              CAST(count(*) FILTER (WHERE late AND event_name = 'enter') AS BIGINT) AS late_enters,
              max(CASE WHEN late THEN epoch_us(created_at - ts) / 3.6e9 END) AS max_delay_hours
       FROM (SELECT *, created_at >= CAST(local_date AS TIMESTAMP) + INTERVAL 20 HOUR AS late
             FROM ev WHERE ts IS NOT NULL AND created_at IS NOT NULL)
       GROUP BY local_date""",
)
CAPACITY_COVERAGE_GAPS_SQL = """
WITH need AS (
    SELECT DISTINCT date,
           CASE WHEN access_distribution = 'per-venue' THEN 'venue' ELSE 'partner' END AS owner_kind,
           CASE WHEN access_distribution = 'per-venue' THEN venue_id ELSE partner_id END AS owner_id
    FROM venue_daily_policies
    WHERE is_revolving IS NOT NULL AND access_distribution IN ('per-venue', 'across-locations')
)
SELECT n.date, n.owner_kind, n.owner_id FROM need n
WHERE NOT EXISTS (
    SELECT 1 FROM venue_daily_capacity c
    WHERE n.owner_kind = 'venue' AND c.date = n.date AND c.venue_id = n.owner_id)
  AND NOT EXISTS (
    SELECT 1 FROM partner_daily_capacity c
    WHERE n.owner_kind = 'partner' AND c.date = n.date AND c.partner_id = n.owner_id)
"""
VENUE_PRESENCE_SQL = S.with_ctes(
    S.KEYED_EVENTS,
    """, ids AS (
        SELECT venue_id FROM keyed UNION SELECT venue_id FROM venue_daily_policies
        UNION SELECT venue_id FROM venue_daily_capacity
    ),
    dates AS (
        SELECT venue_id, date FROM venue_daily_policies UNION ALL SELECT venue_id, date FROM venue_daily_capacity
    )
    SELECT i.venue_id,
           EXISTS (SELECT 1 FROM keyed k WHERE k.venue_id = i.venue_id) AS in_register,
           EXISTS (SELECT 1 FROM venue_daily_policies p WHERE p.venue_id = i.venue_id) AS in_policies,
           EXISTS (SELECT 1 FROM venue_daily_capacity c WHERE c.venue_id = i.venue_id) AS in_capacity,
           CAST((SELECT count(*) FROM keyed k WHERE k.venue_id = i.venue_id) AS BIGINT) AS events,
           (SELECT min(date) FROM dates d WHERE d.venue_id = i.venue_id) AS first_date,
           (SELECT max(date) FROM dates d WHERE d.venue_id = i.venue_id) AS last_date
    FROM ids i
    WHERE i.venue_id IS NOT NULL
      AND NOT (in_register AND in_policies AND in_capacity)""",
)
CROSS_MIDNIGHT_POLICY_MISMATCH_SQL = S.with_ctes(
    S.EVENTS,
    """, pol AS (SELECT DISTINCT date, venue_id, partner_id, access_distribution, is_revolving
                 FROM venue_daily_policies),
    late AS (SELECT * FROM ev WHERE venue_id IS NOT NULL AND ts IS NOT NULL AND hour(ts) >= 20),
    flagged AS (
        SELECT l.local_date, l.venue_id,
               EXISTS (SELECT 1 FROM pol a WHERE a.date = l.utc_date AND a.venue_id = l.venue_id) AS has_a,
               EXISTS (SELECT 1 FROM pol b WHERE b.date = l.local_date AND b.venue_id = l.venue_id) AS has_b,
               EXISTS (
                   SELECT 1 FROM pol a WHERE a.date = l.utc_date AND a.venue_id = l.venue_id
                   AND NOT EXISTS (SELECT 1 FROM pol b WHERE b.date = l.local_date AND b.venue_id = l.venue_id
                                   AND b.partner_id IS NOT DISTINCT FROM a.partner_id
                                   AND b.access_distribution IS NOT DISTINCT FROM a.access_distribution
                                   AND b.is_revolving IS NOT DISTINCT FROM a.is_revolving)
               ) OR EXISTS (
                   SELECT 1 FROM pol b WHERE b.date = l.local_date AND b.venue_id = l.venue_id
                   AND NOT EXISTS (SELECT 1 FROM pol a WHERE a.date = l.utc_date AND a.venue_id = l.venue_id
                                   AND b.partner_id IS NOT DISTINCT FROM a.partner_id
                                   AND b.access_distribution IS NOT DISTINCT FROM a.access_distribution
                                   AND b.is_revolving IS NOT DISTINCT FROM a.is_revolving)
               ) AS differ
        FROM late l
    )
    SELECT local_date, venue_id, CAST(count(*) AS BIGINT) AS late_evening_events,
           CAST(count(*) FILTER (WHERE differ) AS BIGINT) AS mismatched_events,
           CAST(count(*) FILTER (WHERE has_a AND NOT has_b) AS BIGINT) AS no_policy_next_day
    FROM flagged GROUP BY local_date, venue_id""",
)
IDLE_CAPACITY_DAYS_SQL = S.with_ctes(
    S.FACT,
    """, caps AS (SELECT DISTINCT date, venue_id, capacity_adults FROM venue_daily_capacity
                  WHERE venue_id IS NOT NULL AND capacity_adults > 0)
    SELECT c.date, c.venue_id, c.capacity_adults,
           EXISTS (SELECT 1 FROM venue_daily_policies p WHERE p.date = c.date AND p.venue_id = c.venue_id)
               AS has_policy,
           CAST((SELECT count(*) FROM ev WHERE ev.local_date = c.date AND ev.venue_id = c.venue_id) AS BIGINT)
               AS events
    FROM caps c
    WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.local_date = c.date AND f.venue_id = c.venue_id)""",
)
