"""Member reports: presence in several places at once, churn and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import DEFAULT_OFFSET_HOURS, local_date
from turnstile.operators.analytics import VISITS_CTES, enter_pairs, keyed_enters, shared_input

_HOUR_MICROS = 3_600_000_000


def simultaneous_presence(visits: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Members inside two or more venues at the same moment, per local day, from the
    closed visits of one local day.

    Visits are cut at full hours, and each hour of a member is swept on its own: +1
    when a piece starts, -1 when it ends. No visits are paired, and a heavily shared
    account is spread over as many tasks as it has hours. A member's visits to one
    venue never overlap, so the running sum counts different venues.
    """
    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")
    stays = (
        visits.filter((F.col("leave_at") > F.col("enter_at")) & (local_date("leave_at", offset_hours) == F.col("local_date")))
        .select("user_id", "local_date", micros("enter_at").alias("_from"), micros("leave_at").alias("_to"))
        .withColumn("_hour", F.explode(F.expr(f"sequence(_from div {_HOUR_MICROS}, (_to - 1) div {_HOUR_MICROS})")))
    )
    start = F.greatest(F.col("_from"), F.col("_hour") * _HOUR_MICROS)
    end = F.least(F.col("_to"), (F.col("_hour") + 1) * _HOUR_MICROS)
    turns = F.inline(F.array(F.struct(start.alias("_at"), F.lit(1).alias("_step")), F.struct(end.alias("_at"), F.lit(-1).alias("_step"))))
    keys = ["user_id", "local_date", "_hour"]
    # Dealt out by hour once, as whole pieces: the moments are summed and swept where they are.
    moments = stays.repartition(*keys).select(*keys, turns).groupBy(*keys, "_at").agg(F.sum("_step").alias("_step"))
    hour = Window.partitionBy(*keys).orderBy("_at")
    swept = moments.select(
        *keys, "_at", F.sum("_step").over(hour.rowsBetween(Window.unboundedPreceding, 0)).alias("_venues"), F.lead("_at").over(hour).alias("_until")
    )
    return (
        swept.filter(F.col("_venues") >= 2)
        .groupBy("user_id", "local_date")
        .agg(
            F.max("_venues").cast("long").alias("max_venues"),
            F.expr("timestampadd(MICROSECOND, min(_at), TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("first_overlap_at"),
            (F.sum(F.col("_until") - F.col("_at")) / 1e6).alias("overlap_seconds"),
        )
    )


def member_churn(
    events: DataFrame,
    policies: DataFrame,
    least_weeks: int = 4,
    gone_days: int = 28,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Members of a partner who visited in at least `least_weeks` weeks and in more than
    half of the weeks between their first and last visit, and not at all in the last
    `gone_days` days of the log."""
    week = F.trunc("local_date", "week")
    members = shared_input(
        enter_pairs(events, policies, offset_hours)
        .filter(F.col("user_id").isNotNull() & F.col("partner_id").isNotNull())
        .groupBy("partner_id", "user_id")
        .agg(
            F.min("local_date").alias("first_visit"),
            F.max("local_date").alias("last_visit"),
            F.count_distinct(week).cast("long").alias("visited_weeks"),
        )
    )
    latest = members.agg(F.max("last_visit")).first()[0]
    weeks = F.datediff(F.trunc("last_visit", "week"), F.trunc("first_visit", "week")) / 7 + 1
    return members.withColumn("span_weeks", weeks.cast("long")).filter(
        (F.col("visited_weeks") >= least_weeks)
        & (2 * F.col("visited_weeks") > F.col("span_weeks"))
        & (F.datediff(F.lit(latest).cast("date"), "last_visit") >= gone_days)
    )


def member_cohort_retention(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per week of first visits and number of weeks later: the share of the members who
    first came in that week that came again."""
    weeks = keyed_enters(events, offset_hours).select("user_id", F.trunc("local_date", "week").alias("_week")).distinct()
    active = (
        weeks.withColumn("cohort_week", F.min("_week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_members"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_members", everyone).select(
        "cohort_week",
        "weeks_later",
        "cohort_members",
        "active_members",
        (F.col("active_members") / F.col("cohort_members")).alias("retention"),
    )


# Plain-SQL statements, for tests (see turnstile.duckdb_sql).
SIMULTANEOUS_PRESENCE_SQL = S.with_ctes(
    VISITS_CTES,
    """, stays AS (
        SELECT user_id, venue_id, local_date, enter_at, leave_at FROM visits
        WHERE leave_at > enter_at AND CAST(leave_at + INTERVAL 4 HOUR AS DATE) = local_date
    ),
    moments AS (
        SELECT user_id, local_date, moment, lead(moment) OVER (PARTITION BY user_id, local_date ORDER BY moment) AS until
        FROM (SELECT user_id, local_date, enter_at AS moment FROM stays UNION SELECT user_id, local_date, leave_at FROM stays)
    ),
    inside AS (
        SELECT m.user_id, m.local_date, m.moment, m.until, count(DISTINCT s.venue_id) AS n
        FROM moments m JOIN stays s ON s.user_id = m.user_id AND s.local_date = m.local_date
             AND s.enter_at <= m.moment AND s.leave_at > m.moment
        GROUP BY ALL
    )
    SELECT user_id, local_date, CAST(max(n) AS BIGINT) AS max_venues, min(moment) AS first_overlap_at,
           CAST(sum(epoch_us(until) - epoch_us(moment)) AS BIGINT) / 1e6 AS overlap_seconds
    FROM inside WHERE n >= 2 GROUP BY user_id, local_date""",
)
MEMBER_CHURN_SQL = S.with_ctes(
    S.PAIRS,
    """, v AS (
        SELECT partner_id, user_id, local_date, date_trunc('week', local_date) AS week FROM pairs
        WHERE event_name = 'enter' AND user_id IS NOT NULL AND partner_id IS NOT NULL
    ),
    m AS (
        SELECT partner_id, user_id, min(local_date) AS first_visit, max(local_date) AS last_visit,
               CAST(count(DISTINCT week) AS BIGINT) AS visited_weeks,
               CAST(date_diff('day', min(week), max(week)) // 7 + 1 AS BIGINT) AS span_weeks
        FROM v GROUP BY partner_id, user_id
    )
    SELECT * FROM m WHERE visited_weeks >= 4 AND 2 * visited_weeks > span_weeks
        AND date_diff('day', last_visit, (SELECT max(local_date) FROM v)) >= 28""",
)
MEMBER_COHORT_RETENTION_SQL = S.with_ctes(
    S.EVENTS,
    """, v AS (
        SELECT DISTINCT user_id, CAST(date_trunc('week', local_date) AS DATE) AS week FROM ev
        WHERE event_name = 'enter' AND user_id IS NOT NULL AND venue_id IS NOT NULL AND ts IS NOT NULL
    ),
    c AS (SELECT user_id, min(week) AS cohort_week FROM v GROUP BY user_id),
    n AS (SELECT cohort_week, count(*) AS members FROM c GROUP BY cohort_week)
    SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, v.week) // 7 AS INTEGER) AS weeks_later,
           CAST(n.members AS BIGINT) AS cohort_members, CAST(count(*) AS BIGINT) AS active_members,
           count(*) / n.members AS retention
    FROM v JOIN c USING (user_id) JOIN n ON n.cohort_week = c.cohort_week
    GROUP BY c.cohort_week, v.week, n.members""",
)
