"""Dense ordinal numbering of distinct values without a single-task sort.

A global `row_number()` with no partition key moves every row into one task. Here
the distinct values are range-partitioned, each partition is sorted and numbered
locally, and each partition's offset is the number of values in the partitions
before it. Only one row per partition is ever gathered, which bounds the
broadcast of the offsets by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.store import checkpoint_root

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordinal_number(df: DataFrame, col: str, out: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """(col, out): every distinct value of `col`, numbered 1, 2, ... in ascending
    byte order with NULL last."""
    spark = df.sparkSession
    checkpoint_root(spark)  # checkpoint() below needs a shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(col).asc_nulls_last()
    ranged = (
        df.select(col)
        .distinct()
        .repartitionByRange(n, order)
        .sortWithinPartitions(order)
        .withColumn("_mid", F.monotonically_increasing_id())
        # The range boundaries come from sampling; materialise once so that the
        # numbering and the per-partition counts see the same partitions.
        .checkpoint(eager=True)
        .select(
            col,
            F.shiftright("_mid", 33).alias("_part"),
            F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
        )
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(out)
    )
