"""Approximate counts for very large histories: distinct members, quantiles and
heavy hitters, each with a stated error bound.

* Distinct counts use HyperLogLog sketches (`hll_sketch_agg`). The sketches are
  binary values that merge exactly (`hll_union_agg`), so a month is rolled up
  from stored daily sketches without reading events again.
* Quantiles use Spark's Greenwald-Khanna summaries (`percentile_approx`), whose
  rank error is 1 / accuracy.
* Heavy hitters use mergeable Space-Saving summaries: each partition keeps its k
  largest member counts plus the largest count it left out; only those k rows per
  partition are shuffled. A member's estimate is its kept counts plus the left-out
  bound of every partition that did not keep it, so it never undercounts and
  overcounts by at most N / (k + 1).
"""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import DEFAULT_OFFSET_HOURS, month_start
from turnstile.operators.analytics import MODE_KEYS, enter_pairs, keyed_enters
from turnstile.sources.store import checkpoint_root

# log2 of the number of HLL buckets: 2^12 buckets, about 1.6% standard error.
HLL_LG_K = 12


def approx_daily_unique_visitors(events: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per venue and local day: exact enters and an HLL estimate of distinct members."""
    return (
        keyed_enters(events, offset_hours)
        .groupBy("venue_id", "local_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("enters"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("visitors_estimate"),
        )
    )


def daily_partner_sketches(events: DataFrame, policies: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per partner and local day: an HLL sketch of the distinct members among its
    enter pairs. Sketches of any set of days merge into the sketch of their union."""
    return (
        enter_pairs(events, policies, offset_hours)
        .filter(F.col("user_id").isNotNull())
        .groupBy("partner_id", "local_date")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("members_sketch"))
    )


def approx_monthly_partner_reach(daily_sketches: DataFrame, enter_days: DataFrame) -> DataFrame:
    """Per month and partner: distinct members estimated by merging the stored
    daily sketches. `enter_days` lists (partner_id, local_date) of every day with
    an enter pair, so a partner whose enters all lack a member still has its row
    (with estimate 0)."""
    months = enter_days.select("partner_id", month_start("local_date").alias("month")).distinct()
    merged = (
        daily_sketches.withColumn("month", month_start("local_date"))
        .groupBy("month", "partner_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("members_sketch")).cast("double").alias("members_estimate"))
    )
    on = [months["month"] == merged["month"], months["partner_id"].eqNullSafe(merged["partner_id"])]
    return months.join(merged, on, "left").select(
        months["month"], months["partner_id"], F.coalesce(merged["members_estimate"], F.lit(0.0)).alias("members_estimate")
    )


def approx_utilization_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month and mode: exact row count and approximate p50, p90, p99 of
    utilization, each a value of the group with rank error at most 1 / accuracy."""
    rows = fact.filter(F.col("capacity_utilization").isNotNull()).withColumn("month", month_start("local_date"))
    q = F.percentile_approx("capacity_utilization", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(*MODE_KEYS)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"))
        .select(
            *MODE_KEYS,
            "rows",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


SUMMARY_SCHEMA = "user_id string, count long, left_out long"


def _space_saving(k: int):
    """Per partition: the k most frequent members with their exact local counts,
    each carrying the largest count left out (0 when nothing was left out), and
    one marker row (NULL member) carrying that bound once for the partition."""

    def summarise(batches):
        counts: Counter = Counter()
        for pdf in batches:
            counts.update(pdf["user_id"].value_counts().to_dict())
        top = counts.most_common(k + 1)
        left_out = top[k][1] if len(top) > k else 0
        kept = top[:k]
        yield pd.DataFrame(
            {
                "user_id": [u for u, _ in kept] + [None],
                "count": [c for _, c in kept] + [0],
                "left_out": [left_out] * (len(kept) + 1),
            }
        )

    return summarise


def approx_heavy_hitter_members(
    events: DataFrame, share: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Members with at least `share` of all enters, from mergeable per-partition
    summaries. Every member at or above `share` * N is reported; none below
    (`share` - `error`) * N; estimates lie in [f, f + `error` * N]."""
    enters = events.filter((F.col("event_name") == "enter") & F.col("user_id").isNotNull()).select("user_id")
    k = int(1 / error)
    checkpoint_root(enters.sparkSession)
    # The summaries (k rows per partition) are materialised once, so the bound and
    # the estimates come from the same partitions.
    summaries = enters.mapInPandas(_space_saving(k), SUMMARY_SCHEMA).checkpoint(eager=True)
    # Two scalars (N and the summed left-out bound) come back to the driver.
    bound = int(summaries.filter(F.col("user_id").isNull()).agg(F.sum("left_out")).collect()[0][0] or 0)
    threshold = math.ceil(Fraction(str(share)) * enters.count())
    return (
        summaries.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg((F.sum(F.col("count") - F.col("left_out")) + F.lit(bound)).cast("long").alias("enters_estimate"))
        .filter(F.col("enters_estimate") >= F.lit(threshold))
    )
