"""Change history of the daily snapshots: policy validity periods and capacity
changes from one day to the next.

Both are gaps-and-islands computations over one owner's days, written as
windows partitioned by the owner, so each owner's history is handled by one task
and the number of rows per owner is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.audits import capacity_owners

POLICY_ATTRIBUTES = ("partner_id", "access_distribution", "venue_type", "is_revolving")


def policy_history(policies: DataFrame) -> DataFrame:
    """Validity periods per venue: maximal runs of consecutive days with one
    distinct policy row and unchanged attributes. Conflicting days and missing
    days end a period."""
    rows = policies.filter(F.col("venue_id").isNotNull() & F.col("date").isNotNull()).distinct()
    single = rows.groupBy("venue_id", "date").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1)
    days = rows.join(single.drop("_n"), ["venue_id", "date"], "left_semi")
    w = Window.partitionBy("venue_id").orderBy("date")
    same = F.lit(True)
    for a in POLICY_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.when(
        F.lag("date").over(w).isNull() | (F.datediff(F.col("date"), F.lag("date").over(w)) != 1) | ~same, 1
    ).otherwise(0)
    numbered = days.withColumn("_start", starts).withColumn(
        "_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("venue_id", "_period", *POLICY_ATTRIBUTES).agg(
        F.min("date").alias("valid_from"),
        F.max("date").alias("valid_to"),
        F.count(F.lit(1)).cast("long").alias("days"),
    ).select("venue_id", "valid_from", "valid_to", "days", *POLICY_ATTRIBUTES)


def capacity_change_log(venue_capacity: DataFrame, partner_capacity: DataFrame) -> DataFrame:
    """Owner-days whose single non-NULL capacity differs from the previous day's."""
    owners = capacity_owners(venue_capacity, partner_capacity).filter(
        F.col("owner_id").isNotNull() & F.col("date").isNotNull()
    )
    clean = (
        owners.groupBy("owner_kind", "owner_id", "date")
        .agg(
            F.count_distinct("capacity_adults").alias("_values"),
            F.count_if(F.col("capacity_adults").isNull()).alias("_nulls"),
            F.max("capacity_adults").alias("capacity"),
        )
        .filter((F.col("_values") == 1) & (F.col("_nulls") == 0))
    )
    w = Window.partitionBy("owner_kind", "owner_id").orderBy("date")
    return (
        clean.withColumn("_prev_date", F.lag("date").over(w))
        .withColumn("previous_capacity", F.lag("capacity").over(w))
        .filter(
            (F.datediff(F.col("date"), F.col("_prev_date")) == 1) & (F.col("previous_capacity") != F.col("capacity"))
        )
        .select("owner_kind", "owner_id", "date", "previous_capacity", "capacity")
    )


# Plain-SQL statements of the history queries, for tests.
POLICY_HISTORY_SQL = """
WITH rows AS (
    SELECT DISTINCT * FROM venue_daily_policies WHERE venue_id IS NOT NULL AND date IS NOT NULL
),
single AS (
    SELECT * FROM rows r
    WHERE (SELECT count(*) FROM rows x WHERE x.venue_id = r.venue_id AND x.date = r.date) = 1
),
marked AS (
    SELECT *, CASE WHEN EXISTS (
        SELECT 1 FROM single p WHERE p.venue_id = s.venue_id AND p.date = s.date - 1
          AND p.partner_id IS NOT DISTINCT FROM s.partner_id
          AND p.access_distribution IS NOT DISTINCT FROM s.access_distribution
          AND p.venue_type IS NOT DISTINCT FROM s.venue_type
          AND p.is_revolving IS NOT DISTINCT FROM s.is_revolving) THEN 0 ELSE 1 END AS start
    FROM single s
),
periods AS (
    SELECT *, sum(start) OVER (PARTITION BY venue_id ORDER BY date) AS period FROM marked
)
SELECT venue_id, min(date) AS valid_from, max(date) AS valid_to, CAST(count(*) AS BIGINT) AS days,
       partner_id, access_distribution, venue_type, is_revolving
FROM periods GROUP BY venue_id, period, partner_id, access_distribution, venue_type, is_revolving
"""
CAPACITY_CHANGE_LOG_SQL = """
WITH owners AS (
    SELECT 'venue' AS owner_kind, venue_id AS owner_id, date, capacity_adults FROM venue_daily_capacity
    UNION ALL
    SELECT 'partner', partner_id, date, capacity_adults FROM partner_daily_capacity
),
days AS (
    SELECT owner_kind, owner_id, date, max(capacity_adults) AS capacity FROM owners
    WHERE owner_id IS NOT NULL AND date IS NOT NULL
    GROUP BY owner_kind, owner_id, date
    HAVING count(DISTINCT capacity_adults) = 1 AND count(*) FILTER (WHERE capacity_adults IS NULL) = 0
)
SELECT d.owner_kind, d.owner_id, d.date, p.capacity AS previous_capacity, d.capacity
FROM days d JOIN days p ON p.owner_kind = d.owner_kind AND p.owner_id = d.owner_id AND p.date = d.date - 1
WHERE p.capacity <> d.capacity
"""
