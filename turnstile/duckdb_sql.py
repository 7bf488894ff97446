"""Shared pieces of the plain-SQL statements that state what each job returns.

The statements are written independently of the Spark code, one mode at a time,
and run on DuckDB over views named after the four raw tables. Tests compare every
job with its statement. They are single-machine checks, not part of any job.
"""

# Register keyed by event id: lowest file_row wins, NULL ids all kept.
KEYED_EVENTS = """
keyed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY _id ORDER BY file_row) AS rn
        FROM venue_register r
    ) WHERE _id IS NULL OR rn = 1
)"""

# Keyed events with UTC date, local date (UTC + 4 h) and delta.
EVENTS = (
    KEYED_EVENTS
    + """,
ev AS (
    SELECT _id, file_row, user_id, venue_id, event_name, event_timestamp AS ts,
           created_at,
           CAST(event_timestamp AS DATE) AS utc_date,
           CAST(event_timestamp + INTERVAL 4 HOUR AS DATE) AS local_date,
           CASE WHEN event_name = 'enter' THEN 1 WHEN event_name = 'leave' THEN -1 ELSE 0 END AS delta
    FROM keyed
)"""
)

# Every event with every usable distinct policy row of its UTC date and venue.
PAIRS = (
    EVENTS
    + """,
pol AS (SELECT DISTINCT * FROM venue_daily_policies),
pairs AS (
    SELECT ev.*, p.partner_id, p.is_revolving, p.access_distribution, p.venue_type
    FROM ev JOIN pol p ON p.date = ev.utc_date AND p.venue_id = ev.venue_id
    WHERE p.is_revolving IS NOT NULL AND p.access_distribution IN ('per-venue', 'across-locations')
)"""
)

VENUE_CAPACITY = """
vcap AS (SELECT DISTINCT date, venue_id, capacity_adults FROM venue_daily_capacity)"""

PARTNER_CAPACITY = """
pcap AS (SELECT DISTINCT date, partner_id, capacity_adults FROM partner_daily_capacity)"""


def _measure(usage: str) -> str:
    return f"""
    CAST(c.capacity_adults AS BIGINT) AS capacity,
    CASE WHEN c.capacity_adults IS NULL OR c.capacity_adults = 0 THEN NULL
         ELSE CAST({usage} AS DOUBLE) / CAST(c.capacity_adults AS DOUBLE) END AS capacity_utilization,
    CAST(CASE WHEN c.capacity_adults IS NULL THEN 0
              ELSE greatest({usage} - c.capacity_adults, 0) END AS BIGINT) AS excess_usage"""


# The four modes, each a CTE of the usage columns.
REVOLVING_ALLOCATED = (
    """
ra_run AS (
    SELECT *, sum(delta) OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY ts, delta
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM pairs WHERE is_revolving AND access_distribution = 'per-venue'
),
ra_grp AS (
    SELECT local_date, partner_id, venue_id, max(run) AS peak,
           sum(CASE WHEN delta = 1 THEN 1 ELSE 0 END) AS enters
    FROM ra_run GROUP BY local_date, partner_id, venue_id
),
ra AS (
    SELECT g.local_date, g.partner_id, g.venue_id, TRUE AS is_revolving,
           'per-venue' AS access_distribution, CAST(NULL AS BIGINT) AS unique_checkins,
           CAST(g.enters AS BIGINT) AS total_checkins, CAST(g.peak AS BIGINT) AS peak_usage,"""
    + _measure("g.peak")
    + """
    FROM ra_grp g LEFT JOIN vcap c ON c.date = g.local_date AND c.venue_id = g.venue_id
)"""
)

REVOLVING_SHARED = (
    """
rs_run AS (
    SELECT *, sum(delta) OVER (PARTITION BY local_date, partner_id ORDER BY ts, delta
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM pairs WHERE is_revolving AND access_distribution = 'across-locations'
),
rs_grp AS (
    SELECT local_date, partner_id, max(run) AS peak,
           sum(CASE WHEN delta = 1 THEN 1 ELSE 0 END) AS enters
    FROM rs_run GROUP BY local_date, partner_id
),
rs AS (
    SELECT g.local_date, g.partner_id, CAST(NULL AS VARCHAR) AS venue_id, TRUE AS is_revolving,
           'across-locations' AS access_distribution, CAST(NULL AS BIGINT) AS unique_checkins,
           CAST(g.enters AS BIGINT) AS total_checkins, CAST(g.peak AS BIGINT) AS peak_usage,"""
    + _measure("g.peak")
    + """
    FROM rs_grp g LEFT JOIN pcap c ON c.date = g.local_date AND c.partner_id = g.partner_id
)"""
)

NON_REVOLVING_ALLOCATED = (
    """
na_grp AS (
    SELECT local_date, partner_id, venue_id, count(DISTINCT user_id) AS uniq, count(*) AS total
    FROM pairs WHERE NOT is_revolving AND access_distribution = 'per-venue' AND event_name = 'enter'
    GROUP BY local_date, partner_id, venue_id
),
na AS (
    SELECT g.local_date, g.partner_id, g.venue_id, FALSE AS is_revolving,
           'per-venue' AS access_distribution, CAST(g.uniq AS BIGINT) AS unique_checkins,
           CAST(g.total AS BIGINT) AS total_checkins, CAST(NULL AS BIGINT) AS peak_usage,"""
    + _measure("g.uniq")
    + """
    FROM na_grp g LEFT JOIN vcap c ON c.date = g.local_date AND c.venue_id = g.venue_id
)"""
)

NON_REVOLVING_SHARED = (
    """
ns_grp AS (
    SELECT local_date, partner_id, count(DISTINCT user_id) AS uniq, count(*) AS total
    FROM pairs WHERE NOT is_revolving AND access_distribution = 'across-locations' AND event_name = 'enter'
    GROUP BY local_date, partner_id
),
ns AS (
    SELECT g.local_date, g.partner_id, CAST(NULL AS VARCHAR) AS venue_id, FALSE AS is_revolving,
           'across-locations' AS access_distribution, CAST(g.uniq AS BIGINT) AS unique_checkins,
           CAST(g.total AS BIGINT) AS total_checkins, CAST(NULL AS BIGINT) AS peak_usage,"""
    + _measure("g.uniq")
    + """
    FROM ns_grp g LEFT JOIN pcap c ON c.date = g.local_date AND c.partner_id = g.partner_id
)"""
)

DIMENSIONS = """
venue_ids AS (
    SELECT venue_id FROM keyed UNION SELECT venue_id FROM venue_daily_policies
    UNION SELECT venue_id FROM venue_daily_capacity
),
dim_v AS (
    SELECT v.venue_id,
           'Venue ' || CAST(row_number() OVER (ORDER BY v.venue_id ASC NULLS LAST) AS VARCHAR) AS venue_dummy_name,
           4 AS timezone_offset_hours,
           (SELECT max(p.date) FROM venue_daily_policies p WHERE p.venue_id = v.venue_id) AS last_policy_date_utc
    FROM venue_ids v
),
dim_p AS (
    SELECT partner_id,
           'Partner ' || CAST(row_number() OVER (ORDER BY partner_id ASC NULLS LAST) AS VARCHAR) AS partner_dummy_name
    FROM (SELECT DISTINCT partner_id FROM venue_daily_policies)
)"""

# The labelled fact: the four modes together, repeats kept.
FACT = (
    PAIRS
    + ","
    + VENUE_CAPACITY
    + ","
    + PARTNER_CAPACITY
    + ","
    + REVOLVING_ALLOCATED
    + ","
    + REVOLVING_SHARED
    + ","
    + NON_REVOLVING_ALLOCATED
    + ","
    + NON_REVOLVING_SHARED
    + ","
    + DIMENSIONS
    + """,
usage AS (
    SELECT * FROM ra UNION ALL SELECT * FROM rs UNION ALL SELECT * FROM na UNION ALL SELECT * FROM ns
),
fact AS (
    SELECT u.local_date, u.partner_id, dp.partner_dummy_name, u.venue_id, dv.venue_dummy_name,
           u.is_revolving, u.access_distribution,
           CAST(coalesce(u.unique_checkins, 0) AS BIGINT) AS unique_checkins,
           CAST(coalesce(u.total_checkins, 0) AS BIGINT) AS total_checkins,
           u.peak_usage, u.capacity, u.capacity_utilization, u.excess_usage
    FROM usage u
    LEFT JOIN dim_p dp ON dp.partner_id = u.partner_id
    LEFT JOIN dim_v dv ON dv.venue_id = u.venue_id
)"""
)


def with_ctes(ctes: str, select: str) -> str:
    """A complete statement: WITH <ctes> <select>."""
    return "WITH " + ctes.strip().lstrip(",") + "\n" + select.strip() + "\n"
