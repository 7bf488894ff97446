"""Data checks on the raw, staged and fact tables.

Each `check_*` returns the violating rows (or, for column checks, one count per
column); `quality_report` runs all 31 checks and returns one violation count and a
pass flag per check. Column checks are computed with one aggregation per table
(`count_if` for every column at once), so each table is scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.functions import ACCESS_DISTRIBUTIONS, EVENT_NAMES, EVENT_TYPES, PER_VENUE
from turnstile.sources.schemas import (
    PARTNER_CAPACITY,
    POLICIES,
    REGISTER,
    REGISTER_SOURCE_COLUMNS,
    VENUE_CAPACITY,
)
from turnstile.sources.tables import RawTables

FACT = "fact_daily_usage"

# Columns declared not null in each raw table.
NOT_NULL_COLUMNS = {
    REGISTER: REGISTER_SOURCE_COLUMNS,
    POLICIES: ("date", "partner_id", "venue_id", "access_distribution", "venue_type", "is_revolving"),
    VENUE_CAPACITY: ("date", "venue_id", "capacity_adults"),
    PARTNER_CAPACITY: ("date", "partner_id", "capacity_adults"),
}

# (table, column, accepted values)
ACCEPTED_VALUES = (
    (REGISTER, "event_name", EVENT_NAMES),
    (REGISTER, "event_type", EVENT_TYPES),
    (POLICIES, "access_distribution", ACCESS_DISTRIBUTIONS),
)


def _null_counts(table_name: str, df: DataFrame, columns) -> DataFrame:
    """(table_name, column_name, violations) for every column, from one aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "violations").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("violations").cast("long").alias("violations"),
    )


def check_not_null(raw: RawTables, keyed_register: DataFrame) -> DataFrame:
    """NULL counts of the 20 declared columns; the register is taken keyed by event id."""
    tables = {
        REGISTER: keyed_register,
        POLICIES: raw.policies,
        VENUE_CAPACITY: raw.venue_capacity,
        PARTNER_CAPACITY: raw.partner_capacity,
    }
    parts = [_null_counts(t, tables[t], cols) for t, cols in NOT_NULL_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(keyed_register: DataFrame, policies: DataFrame) -> DataFrame:
    """(table_name, column_name, value, violations) for each distinct non-NULL value
    outside its accepted set; comparison is exact."""
    tables = {REGISTER: keyed_register, POLICIES: policies}
    parts = []
    for table, column, accepted in ACCEPTED_VALUES:
        bad = tables[table].filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        parts.append(
            bad.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).cast("long").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "violations")
        )
    return reduce(DataFrame.unionByName, parts)


def check_venue_capacity_non_negative(staged_venue_capacity: DataFrame) -> DataFrame:
    return staged_venue_capacity.filter(F.col("capacity_adults") < 0)


def check_partner_capacity_non_negative(staged_partner_capacity: DataFrame) -> DataFrame:
    return staged_partner_capacity.filter(F.col("capacity_adults") < 0)


def check_usage_non_negative(fact: DataFrame) -> DataFrame:
    return fact.filter(
        (F.col("unique_checkins") < 0) | (F.col("total_checkins") < 0) | (F.col("peak_usage") < 0)
    )


def check_revolving_has_policy(fact: DataFrame, policies: DataFrame) -> DataFrame:
    """Distinct revolving venue-days of the fact with no revolving policy dated that
    local day. The local date is compared with the policy's UTC date on purpose."""
    candidates = (
        fact.filter(F.col("is_revolving") & F.col("venue_id").isNotNull())
        .select("local_date", "venue_id")
        .distinct()
    )
    revolving = policies.filter(F.col("is_revolving")).select(
        F.col("date").alias("local_date"), "venue_id"
    )
    return candidates.join(revolving, ["local_date", "venue_id"], "left_anti")


def check_revolving_has_capacity(fact: DataFrame, venue_capacity: DataFrame) -> DataFrame:
    """Revolving per-venue fact rows with check-ins and no capacity row that day
    (a row with NULL capacity counts as present)."""
    candidates = fact.filter(
        F.col("is_revolving") & (F.col("access_distribution") == PER_VENUE) & (F.col("total_checkins") > 0)
    ).select("local_date", "partner_id", "venue_id", "total_checkins", "peak_usage")
    present = venue_capacity.select(F.col("date").alias("local_date"), "venue_id")
    return candidates.join(present, ["local_date", "venue_id"], "left_anti").select(
        "local_date", "partner_id", "venue_id", "total_checkins", "peak_usage"
    )


def check_no_peak_when_non_revolving(fact: DataFrame) -> DataFrame:
    return fact.filter(~F.col("is_revolving") & (F.col("peak_usage") > 0)).select(
        "local_date", "partner_id", "venue_id", "access_distribution", "peak_usage"
    )


def check_excess_non_negative(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("excess_usage") < 0).select(
        "local_date", "partner_id", "venue_id", "is_revolving", "access_distribution", "capacity", "excess_usage"
    )


def check_utilization_non_negative(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("capacity_utilization") < 0).select(
        "local_date",
        "partner_id",
        "venue_id",
        "is_revolving",
        "access_distribution",
        "capacity",
        "capacity_utilization",
    )


def quality_report(
    raw: RawTables,
    keyed_register: DataFrame,
    staged_venue_capacity: DataFrame,
    staged_partner_capacity: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """All 31 checks as (table_name, check_name, violations, passed)."""
    not_null = check_not_null(raw, keyed_register).select(
        "table_name", F.concat(F.lit("not_null_"), "column_name").alias("check_name"), "violations"
    )
    bad_values = check_accepted_values(keyed_register, raw.policies)
    accepted = (
        keyed_register.sparkSession.createDataFrame(
            [(t, c) for t, c, _ in ACCEPTED_VALUES], "table_name string, column_name string"
        )
        .join(
            bad_values.groupBy("table_name", "column_name").agg(F.sum("violations").alias("violations")),
            ["table_name", "column_name"],
            "left",
        )
        .select(
            "table_name",
            F.concat(F.lit("accepted_values_"), "column_name").alias("check_name"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        )
    )

    def count_of(table: str, name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "violations"
        )

    # The six fact checks are filters of one table: count them in one pass.
    fact_counts = fact.agg(
        F.count_if(
            (F.col("unique_checkins") < 0) | (F.col("total_checkins") < 0) | (F.col("peak_usage") < 0)
        ).alias("usage_non_negative"),
        F.count_if(~F.col("is_revolving") & (F.col("peak_usage") > 0)).alias("no_peak_when_non_revolving"),
        F.count_if(F.col("excess_usage") < 0).alias("excess_non_negative"),
        F.count_if(F.col("capacity_utilization") < 0).alias("utilization_non_negative"),
    ).unpivot(
        [],
        ["usage_non_negative", "no_peak_when_non_revolving", "excess_non_negative", "utilization_non_negative"],
        "check_name",
        "violations",
    ).select(F.lit(FACT).alias("table_name"), "check_name", F.col("violations").cast("long"))

    parts = [
        not_null,
        accepted,
        count_of(VENUE_CAPACITY, "venue_capacity_non_negative", check_venue_capacity_non_negative(staged_venue_capacity)),
        count_of(
            PARTNER_CAPACITY, "partner_capacity_non_negative", check_partner_capacity_non_negative(staged_partner_capacity)
        ),
        fact_counts,
        count_of(FACT, "revolving_has_policy", check_revolving_has_policy(fact, raw.policies)),
        count_of(FACT, "revolving_has_capacity", check_revolving_has_capacity(fact, raw.venue_capacity)),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.select("table_name", "check_name", "violations", (F.col("violations") == 0).alias("passed"))


# Plain-SQL statements of the checks, for tests (see turnstile.duckdb_sql).
def _not_null_sql() -> str:
    sources = {REGISTER: "keyed", POLICIES: POLICIES, VENUE_CAPACITY: VENUE_CAPACITY, PARTNER_CAPACITY: PARTNER_CAPACITY}
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS violations FROM {sources[t]}"
        for t, cols in NOT_NULL_COLUMNS.items()
        for c in cols
    ]
    return S.with_ctes(S.KEYED_EVENTS, "\nUNION ALL\n".join(parts))


def _accepted_sql() -> str:
    sources = {REGISTER: "keyed", POLICIES: POLICIES}
    parts = []
    for t, c, values in ACCEPTED_VALUES:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS violations "
            f"FROM {sources[t]} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}) GROUP BY {c}"
        )
    return S.with_ctes(S.KEYED_EVENTS, "\nUNION ALL\n".join(parts))


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_ACCEPTED_VALUES_SQL = _accepted_sql()
CHECK_VENUE_CAPACITY_NON_NEGATIVE_SQL = """SELECT DISTINCT date AS capacity_date_utc, venue_id, capacity_adults
FROM venue_daily_capacity WHERE capacity_adults < 0"""
CHECK_PARTNER_CAPACITY_NON_NEGATIVE_SQL = """SELECT DISTINCT date AS capacity_date_utc, partner_id, capacity_adults
FROM partner_daily_capacity WHERE capacity_adults < 0"""
CHECK_USAGE_NON_NEGATIVE_SQL = S.with_ctes(
    S.FACT, "SELECT * FROM fact WHERE unique_checkins < 0 OR total_checkins < 0 OR peak_usage < 0"
)
CHECK_REVOLVING_HAS_POLICY_SQL = S.with_ctes(
    S.FACT,
    """SELECT DISTINCT f.local_date, f.venue_id FROM fact f
       WHERE f.is_revolving AND f.venue_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM venue_daily_policies p
                         WHERE p.is_revolving AND p.date = f.local_date AND p.venue_id = f.venue_id)""",
)
CHECK_REVOLVING_HAS_CAPACITY_SQL = S.with_ctes(
    S.FACT,
    """SELECT f.local_date, f.partner_id, f.venue_id, f.total_checkins, f.peak_usage FROM fact f
       WHERE f.is_revolving AND f.access_distribution = 'per-venue' AND f.total_checkins > 0
         AND NOT EXISTS (SELECT 1 FROM venue_daily_capacity c
                         WHERE c.date = f.local_date AND c.venue_id = f.venue_id)""",
)
CHECK_NO_PEAK_WHEN_NON_REVOLVING_SQL = S.with_ctes(
    S.FACT,
    """SELECT local_date, partner_id, venue_id, access_distribution, peak_usage FROM fact
       WHERE NOT is_revolving AND peak_usage > 0""",
)
CHECK_EXCESS_NON_NEGATIVE_SQL = S.with_ctes(
    S.FACT,
    """SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, capacity, excess_usage
       FROM fact WHERE excess_usage < 0""",
)
CHECK_UTILIZATION_NON_NEGATIVE_SQL = S.with_ctes(
    S.FACT,
    """SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, capacity, capacity_utilization
       FROM fact WHERE capacity_utilization < 0""",
)


def _report_sql() -> str:
    parts = [
        f"SELECT table_name, 'not_null_' || column_name AS check_name, violations FROM ({CHECK_NOT_NULL_SQL})",
        "SELECT t.table_name, 'accepted_values_' || t.column_name AS check_name, "
        "CAST(coalesce(sum(a.violations), 0) AS BIGINT) AS violations FROM (VALUES "
        + ", ".join(f"('{t}', '{c}')" for t, c, _ in ACCEPTED_VALUES)
        + f") t(table_name, column_name) LEFT JOIN ({CHECK_ACCEPTED_VALUES_SQL}) a "
        "ON a.table_name = t.table_name AND a.column_name = t.column_name GROUP BY t.table_name, t.column_name",
    ]
    counted = [
        (VENUE_CAPACITY, "venue_capacity_non_negative", CHECK_VENUE_CAPACITY_NON_NEGATIVE_SQL),
        (PARTNER_CAPACITY, "partner_capacity_non_negative", CHECK_PARTNER_CAPACITY_NON_NEGATIVE_SQL),
        (FACT, "usage_non_negative", CHECK_USAGE_NON_NEGATIVE_SQL),
        (FACT, "revolving_has_policy", CHECK_REVOLVING_HAS_POLICY_SQL),
        (FACT, "revolving_has_capacity", CHECK_REVOLVING_HAS_CAPACITY_SQL),
        (FACT, "no_peak_when_non_revolving", CHECK_NO_PEAK_WHEN_NON_REVOLVING_SQL),
        (FACT, "excess_non_negative", CHECK_EXCESS_NON_NEGATIVE_SQL),
        (FACT, "utilization_non_negative", CHECK_UTILIZATION_NON_NEGATIVE_SQL),
    ]
    parts += [
        f"SELECT '{t}' AS table_name, '{n}' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM ({q})"
        for t, n, q in counted
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, check_name, violations, violations = 0 AS passed FROM (\n{body}\n)"


QUALITY_REPORT_SQL = _report_sql()
