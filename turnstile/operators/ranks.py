"""Exact order statistics per group without buffering a group's values.

Values are first counted per (group, value), which Spark pre-aggregates before the
shuffle; a window per group then runs over the distinct values only, carrying
cumulative counts. The value at rank r is the one whose cumulative range
(previous count, cumulative count] contains r. A group with many rows but few
distinct values (durations in whole seconds, daily counts) stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_at_ranks(
    df: DataFrame,
    keys: list[str],
    value: str,
    ranks: dict[str, Callable[[Column], Column]],
    width: float | None = None,
) -> DataFrame:
    """Per group: `n` (non-NULL values) and, for each name in `ranks`, the value
    at 1-based position ranks[name](n) in ascending order. `width` cuts a group into
    ranges of values that wide, which are ordered apart."""
    group = F.struct(*keys).alias("_g")  # equal also where keys are NULL
    part = F.lit(0) if width is None else F.floor(F.col(value) / width)
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, part.alias("_part"), value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy("_g", "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(upto))
    if width is None:
        cum = cum.withColumn("_n", F.sum("_c").over(Window.partitionBy("_g", "_part")))
    else:
        before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = counts.groupBy("_g", "_part").agg(F.sum("_c").alias("_size"))
        parts = parts.select(
            "_g",
            "_part",
            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
            F.sum("_size").over(Window.partitionBy("_g")).alias("_n"),
        )
        cum = cum.join(parts, ["_g", "_part"]).withColumn("_cum", F.col("_cum") + F.col("_before"))
    picks = []
    for name, rank in ranks.items():
        r = rank(F.col("_n"))
        picks.append(F.max(F.when((F.col("_cum") - F.col("_c") < r) & (r <= F.col("_cum")), F.col(value))).alias(name))
    found = cum.groupBy("_g").agg(F.max("_n").cast("long").alias("n"), *picks)
    return found.select(*(F.col(f"_g.{k}").alias(k) for k in keys), "n", *ranks)


def median_of(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group: exact median (mean of the two middle values for an even count)."""
    mids = value_at_ranks(
        df,
        keys,
        value,
        {
            "_lo": lambda n: F.floor((n + 1) / 2),
            "_hi": lambda n: F.floor(n / 2) + 1,
        },
    )
    return mids.select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out))


def nearest_rank(percent: int) -> Callable[[Column], Column]:
    """Nearest-rank position ceil(percent * n / 100), in exact integer arithmetic."""
    return lambda n: F.floor((n * F.lit(percent) + F.lit(99)) / F.lit(100))
