"""An append-only table that a stream writes one segment per micro-batch to.

A micro-batch that is run again after a stop replaces its own segment, so nothing is
lost or counted twice, and a batch never rewrites what earlier ones stored. Readers
say up to which batch they read; `committed_batch` tells the last one that Spark has
recorded as done.

To keep the number of segments small, every FAN_IN segments of a level are merged into
one of the next level. Each row is therefore rewritten a logarithmic number of times.
Which segments make up the table follows from the batch number alone. Merged
segments are new folders; the old ones stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 16

ADAPTIVE = "spark.sql.adaptive.enabled"

#: The column that rows are partitioned by: a local day, or NO_DAY.
DAY = "day"
NO_DAY = "none"


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that the stream with this checkpoint folder has finished, or -1."""
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*").load(f"{checkpoint}/commits")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return -1
        raise
    last = files.select(F.max(F.regexp_extract("path", r"(\d+)$", 1).cast("int"))).first()[0]
    return -1 if last is None else last


class BatchLog:
    """Segments below `root` with the columns of `schema` (DDL, without `day`). `merge`
    reduces rows of several segments to those that still count; it must keep their
    columns, and give the same result when applied in steps."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.merge = spark, root, merge
        self.schema = f"{schema}, {DAY} string"

    def _path(self, level: int, first: int) -> str:
        return f"{self.root}/segment={level}-{first:012d}"

    def _load(self, segments: list[tuple[int, int]]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        read = self.spark.read.schema(f"{self.schema}, segment string").option("basePath", self.root)
        return read.parquet(*(self._path(*s) for s in segments)).drop("segment")

    def _write(self, level: int, first: int, rows: DataFrame) -> None:
        # Streams with state run without adaptive execution, where the hint does nothing and
        # every task would write a file for every day.
        conf = rows.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            rows.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(self._path(level, first))
        finally:
            conf.set(ADAPTIVE, before)

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store the rows of a batch and return them as stored."""
        self._write(0, batch_id, rows)
        level, size = 1, FAN_IN
        while (batch_id + 1) % size == 0:
            first, step = batch_id + 1 - size, size // FAN_IN
            self._write(level, first, self.merge(self._load([(level - 1, first + k * step) for k in range(FAN_IN)])))
            level, size = level + 1, size * FAN_IN
        return self._load([(0, batch_id)])

    def read(self, last_batch: int, days: list[str] | None = None) -> DataFrame:
        """The table after `last_batch`, or only the given days of it."""
        segments, first, level = [], 0, 0
        while FAN_IN ** (level + 1) <= last_batch + 1:
            level += 1
        for at in range(level, -1, -1):
            while first + FAN_IN**at <= last_batch + 1:
                segments.append((at, first))
                first += FAN_IN**at
        rows = self._load(segments)
        return self.merge(rows if days is None else rows.filter(F.col(DAY).isin(days)))
