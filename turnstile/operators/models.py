"""Learned demand: robust anomaly scores, a weekday-seasonal forecast and a
capacity recommendation.

All three work on a venue's daily usage series taken from the usage fact (usage is
the peak on revolving rows and distinct visitors otherwise; a day's usage is the
largest over its rows). The series are small (one value per venue and day), and
every statistic is computed with grouped aggregations and windows per series, so
series are processed in parallel and none is gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import duckdb_sql as S
from turnstile.operators.ranks import median_of, value_at_ranks

SERIES = ["venue_id", "is_revolving"]
# Scale factor that makes the median absolute deviation estimate a normal
# distribution's standard deviation.
MAD_SCALE = 1.4826


def daily_usage_series(fact: DataFrame) -> DataFrame:
    """(venue_id, is_revolving, local_date, daily_usage) from per-venue fact rows."""
    usage = F.when(F.col("is_revolving"), F.col("peak_usage")).otherwise(F.col("unique_checkins"))
    return (
        fact.filter(F.col("venue_id").isNotNull())
        .groupBy(*SERIES, "local_date")
        .agg(F.max(usage).cast("long").alias("daily_usage"))
    )


def usage_anomaly_days(fact: DataFrame, min_days: int = 14, threshold: float = 3.5) -> DataFrame:
    """Days whose robust z-score (distance from the series median in units of
    1.4826 x MAD) exceeds `threshold`, for series with at least `min_days` days."""
    daily = daily_usage_series(fact)
    med = median_of(daily, SERIES, "daily_usage", "median_usage").filter(F.col("n") >= min_days)
    dev = daily.join(med.select(*SERIES, "median_usage"), SERIES).withColumn(
        "_absdev", F.abs(F.col("daily_usage") - F.col("median_usage"))
    )
    mad = median_of(dev, SERIES, "_absdev", "mad").select(*SERIES, "mad")
    scored = dev.join(mad, SERIES).filter(F.col("mad") > 0).withColumn(
        "robust_z", (F.col("daily_usage") - F.col("median_usage")) / (F.lit(MAD_SCALE) * F.col("mad"))
    )
    return scored.filter(F.abs(F.col("robust_z")) > threshold).select(
        *SERIES,
        "local_date",
        "daily_usage",
        F.col("median_usage").cast("double"),
        F.col("mad").cast("double"),
        F.col("robust_z").cast("double"),
    )


def _weekday(c):
    return F.weekday(c)  # 0 = Monday


def forecast_daily_usage(
    fact: DataFrame,
    train_end: dt.date,
    horizon_end: dt.date,
    min_train_days: int = 28,
    weeks: int = 4,
) -> DataFrame:
    """Forecast each series' daily usage from `train_end` + 1 to `horizon_end`.

    The model is a seasonal moving median: for each weekday, the median of the
    series' last `weeks` training values on that weekday (falling back to the
    median of its last 28 training days when a weekday has no history). Only
    training days are used, and predictions are never negative.
    """
    daily = daily_usage_series(fact).filter(F.col("local_date") <= F.lit(train_end))
    counts = daily.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_days")).filter(F.col("_days") >= min_train_days)
    train = daily.join(counts.select(*SERIES), SERIES, "left_semi").withColumn("weekday", _weekday("local_date"))
    recent = Window.partitionBy(*SERIES, "weekday").orderBy(F.desc("local_date"))
    last_weeks = train.withColumn("_k", F.row_number().over(recent)).filter(F.col("_k") <= weeks)
    by_weekday = median_of(last_weeks, [*SERIES, "weekday"], "daily_usage", "_wd")
    last_days = train.withColumn(
        "_k", F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("local_date")))
    ).filter(F.col("_k") <= 28)
    level = median_of(last_days, SERIES, "daily_usage", "_level")
    horizon = counts.select(*SERIES).withColumn(
        "local_date", F.explode(F.sequence(F.lit(train_end + dt.timedelta(days=1)), F.lit(horizon_end)))
    ).withColumn("weekday", _weekday("local_date"))
    out = (
        horizon.join(by_weekday.select(*SERIES, "weekday", "_wd"), [*SERIES, "weekday"], "left")
        .join(level.select(*SERIES, "_level"), SERIES, "left")
        .select(
            *SERIES,
            "local_date",
            F.greatest(F.coalesce(F.col("_wd"), F.col("_level")), F.lit(0.0)).cast("double").alias("predicted_usage"),
        )
    )
    return out


def seasonal_naive_forecast(fact: DataFrame, train_end: dt.date, horizon_end: dt.date) -> DataFrame:
    """The baseline: each day predicted by the series' last training day with the
    same weekday."""
    train = daily_usage_series(fact).filter(F.col("local_date") <= F.lit(train_end)).withColumn(
        "weekday", _weekday("local_date")
    )
    last = train.withColumn(
        "_k", F.row_number().over(Window.partitionBy(*SERIES, "weekday").orderBy(F.desc("local_date")))
    ).filter(F.col("_k") == 1)
    horizon = train.select(*SERIES).distinct().withColumn(
        "local_date", F.explode(F.sequence(F.lit(train_end + dt.timedelta(days=1)), F.lit(horizon_end)))
    ).withColumn("weekday", _weekday("local_date"))
    return horizon.join(last.select(*SERIES, "weekday", F.col("daily_usage").alias("naive_usage")), [*SERIES, "weekday"])


def forecast_errors(fact: DataFrame, forecast: DataFrame, train_end: dt.date, horizon_end: dt.date) -> DataFrame:
    """Mean absolute error of the forecast and of the seasonal naive forecast over
    the forecast rows whose series has actual usage that day."""
    actual = daily_usage_series(fact)
    naive = seasonal_naive_forecast(fact, train_end, horizon_end)
    rows = forecast.join(actual, [*SERIES, "local_date"]).join(
        naive.select(*SERIES, "local_date", "naive_usage"), [*SERIES, "local_date"], "left"
    )
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(F.abs(F.col("predicted_usage") - F.col("daily_usage"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce(F.col("naive_usage"), F.lit(0)) - F.col("daily_usage"))).alias("naive_mae"),
    )


def capacity_recommendation(
    fact: DataFrame,
    turned_away_cost: float = 3.0,
    unused_cost: float = 1.0,
) -> DataFrame:
    """Recommended daily capacity per owner (venue for per-venue rows, partner for
    shared rows) and policy flag: the demand quantile that minimises the expected
    cost of turned-away members and unused places (the newsvendor critical ratio
    turned_away_cost / (turned_away_cost + unused_cost)), with the average
    turned-away members and unused places it would have given on past days, next
    to those of the latest allocated capacity."""
    usage = F.when(F.col("is_revolving"), F.col("peak_usage")).otherwise(F.col("unique_checkins"))
    owner_kind = F.when(F.col("venue_id").isNotNull(), F.lit("venue")).otherwise(F.lit("partner"))
    owner_id = F.coalesce(F.col("venue_id"), F.col("partner_id"))
    keys = ["owner_kind", "owner_id", "is_revolving"]
    days = (
        fact.filter(owner_id.isNotNull())
        .select(owner_kind.alias("owner_kind"), owner_id.alias("owner_id"), "is_revolving", "local_date",
                usage.alias("_u"), "capacity")
        .groupBy(*keys, "local_date")
        .agg(F.greatest(F.max("_u"), F.lit(0)).cast("long").alias("demand"), F.max("capacity").alias("capacity"))
    )
    ratio = turned_away_cost / (turned_away_cost + unused_cost)
    pct = int(round(ratio * 100))
    rec = value_at_ranks(days, keys, "demand", {"recommended_capacity": lambda n: F.floor((n * pct + 99) / 100)})
    latest = days.filter(F.col("capacity").isNotNull()).withColumn(
        "_k", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("local_date")))
    ).filter(F.col("_k") == 1).select(*keys, F.col("capacity").alias("current_capacity"))
    scored = days.join(rec.select(*keys, "recommended_capacity"), keys).join(latest, keys, "left")

    def short(cap):
        return F.greatest(F.col("demand") - cap, F.lit(0))

    def spare(cap):
        return F.greatest(cap - F.col("demand"), F.lit(0))

    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.max("recommended_capacity").cast("long").alias("recommended_capacity"),
        F.avg(short(F.col("recommended_capacity"))).alias("avg_turned_away"),
        F.avg(spare(F.col("recommended_capacity"))).alias("avg_unused"),
        F.max("current_capacity").cast("long").alias("current_capacity"),
        F.avg(short(F.col("current_capacity"))).alias("current_avg_turned_away"),
        F.avg(spare(F.col("current_capacity"))).alias("current_avg_unused"),
    )


# Plain-SQL statement of the anomaly scores, for tests (see turnstile.duckdb_sql).
USAGE_ANOMALY_DAYS_SQL = S.with_ctes(
    S.FACT,
    """, d AS (
        SELECT venue_id, is_revolving, local_date,
               CAST(max(CASE WHEN is_revolving THEN peak_usage ELSE unique_checkins END) AS BIGINT) AS daily_usage
        FROM fact WHERE venue_id IS NOT NULL GROUP BY ALL
    ),
    m AS (
        SELECT venue_id, is_revolving, median(daily_usage) AS median_usage FROM d
        GROUP BY ALL HAVING count(*) >= 14
    ),
    a AS (
        SELECT d.*, m.median_usage, abs(d.daily_usage - m.median_usage) AS dev
        FROM d JOIN m USING (venue_id, is_revolving)
    ),
    s AS (SELECT venue_id, is_revolving, median(dev) AS mad FROM a GROUP BY ALL)
    SELECT a.venue_id, a.is_revolving, a.local_date, a.daily_usage, CAST(a.median_usage AS DOUBLE) AS median_usage,
           CAST(s.mad AS DOUBLE) AS mad, (a.daily_usage - a.median_usage) / (1.4826 * s.mad) AS robust_z
    FROM a JOIN s USING (venue_id, is_revolving)
    WHERE s.mad > 0 AND abs((a.daily_usage - a.median_usage) / (1.4826 * s.mad)) > 3.5""",
)
