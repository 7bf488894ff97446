"""Structured Streaming over the check-in log.

The log arrives as files in a folder (`register_stream`). `event_winners` keeps, for
every event id, the row that currently wins it as the state of a streaming
aggregation, so only the ids of a micro-batch are looked up, however long the stream
runs. Either the lowest `file_row` wins, also when it arrives later, or the row that
arrives first. Where only new ids count, `arrivals` keeps nothing but the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import DEFAULT_OFFSET_HOURS, local_date
from turnstile.sources.schemas import REGISTER_SCHEMA
from turnstile.streaming.batch_log import NO_DAY

COLUMNS = [f.name for f in REGISTER_SCHEMA.fields]

#: Keeps state on the executors' disks, so that memory doesn't grow with the ids seen.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def register_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The check-in log as a stream of the Parquet files landing in `folder`."""
    return spark.readStream.schema(REGISTER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def event_key() -> F.Column:
    # Every NULL-id row is an event of its own, keyed by its file_row.
    return F.coalesce(F.col("_id"), F.concat(F.lit("\u0000"), F.col("file_row").cast("string")))


def arrivals(stream: DataFrame) -> DataFrame:
    """The rows of a stream as (key, mark, row), and for every event id that has not come
    before one more without a row, the mark. Only ids are kept as state. `known_ids` tells
    from a micro-batch of it which rows are new."""
    rows = stream.select(event_key().alias("key"), F.lit(False).alias("mark"), F.struct("file_row", *(c for c in COLUMNS if c != "file_row")).alias("row"))
    none = F.lit(None).cast(rows.schema["row"].dataType).alias("row")
    return rows.union(stream.select(event_key().alias("key")).dropDuplicates(["key"]).select("key", F.lit(True).alias("mark"), none))


def known_ids(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch of `arrivals`, and `known`: whether the event id came with an
    earlier batch, or in this one with a lower file_row."""
    # The mark of a new id stands before its rows, so only the first of them follows it.
    follows = F.lag("mark").over(Window.partitionBy("key").orderBy(F.col("mark").desc(), "row"))
    known = ~F.coalesce(follows, F.lit(False))
    return batch.withColumn("known", known).filter(~F.col("mark")).select(*(F.col(f"row.{c}") for c in COLUMNS), "known")


def event_winners(stream: DataFrame, first_arrival: bool = False, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """For every event id in a micro-batch, with all rows that have arrived so far:

    * `row`: the winning row, with `arrived`, the time of its batch;
    * `first`, `last`: the times of the first and the latest batch with the id, so a new
      id has equal ones, and a winner that arrived in `last` is new;
    * `days`: the local days of all its rows.

    The lowest `file_row` wins; with `first_arrival`, the lowest one of the first batch.
    """
    # Constant within a micro-batch, and the same when the batch is run again.
    arrived = F.current_timestamp().alias("arrived")
    order = [arrived, F.col("file_row")] if first_arrival else [F.col("file_row"), arrived]
    row = F.struct(*order, *(c for c in COLUMNS if c != "file_row"))
    keyed = stream.select(event_key().alias("key"), row.alias("row"), day_name(offset_hours).alias("day"))
    return keyed.groupBy("key").agg(
        F.min("row").alias("row"),
        F.min("row.arrived").alias("first"),
        F.max("row.arrived").alias("last"),
        F.collect_set("day").alias("days"),
    )


def day_name(offset_hours: int = DEFAULT_OFFSET_HOURS) -> F.Column:
    """The local day of an event as text, or NO_DAY without an event time."""
    return F.coalesce(local_date("event_timestamp", offset_hours).cast("string"), F.lit(NO_DAY))


def run(query_builder, checkpoint: str, available_now: bool = True, state: dict[str, str] | None = None):
    """Start a stream writer with its checkpoint and, for `available_now`, process
    everything that has landed, then stop. `state` holds settings of the state store; a
    stream keeps those it started with."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = SparkSession.active().conf
    before = {k: conf.get(k, None) for k in state or {}}
    for k, v in (state or {}).items():
        conf.set(k, v)
    try:
        q = writer.start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)
    if available_now:
        q.awaitTermination()
    return q


def with_local_date(df: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    return df.withColumn("local_date", local_date("event_timestamp", offset_hours))
