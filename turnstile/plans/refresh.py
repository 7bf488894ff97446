"""Batch jobs over stored tables: loading the raw layer, the scheduled full
refresh, incremental and day-by-day fact maintenance, merges into the raw tables
and the effect of late data on the fact.

Every job publishes its outputs through a `TableStore` publication, so readers
see either the previous outputs or the complete new ones, and a rerun after a
failure starts over and writes the same tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import DEFAULT_OFFSET_HOURS, local_date
from turnstile.operators import quality as Q
from turnstile.operators import staging
from turnstile.operators.analytics import join_null_safe
from turnstile.operators.dimensions import dim_partners, dim_venues
from turnstile.operators.usage import daily_usage, label_usage
from turnstile.plans.fact import USAGE_EVENT_COLUMNS, build_fact
from turnstile.sources.csv import POSITION, read_raw_csv, read_unnumbered_register
from turnstile.sources.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    FACT_SCHEMA,
    PARTNER_CAPACITY,
    POLICIES,
    RAW_TABLES,
    REGISTER,
    VENUE_CAPACITY,
)
from turnstile.sources.store import Publication, TableStore, checkpoint_root
from turnstile.sources.tables import RawTables

STAGED_NAMES = {
    REGISTER: "stg_fct_venue_register",
    POLICIES: "stg_fct_venue_daily_policies",
    VENUE_CAPACITY: "stg_fct_venue_daily_capacity",
    PARTNER_CAPACITY: "stg_fct_partner_daily_capacity",
}


def load_snapshot(spark: SparkSession, files: dict[str, str], store: TableStore, multiline: bool = False) -> DataFrame:
    """Load the four uploaded CSV files into the raw layer, all or nothing.

    The register keeps its first row per event id. Returns (table_name,
    rows_loaded) of the published raw tables.
    """
    missing = [t for t in RAW_TABLES if t not in files]
    if missing:
        raise ValueError(f"missing uploads for {missing}")
    with store.begin() as pub:
        counts = []
        for name in RAW_TABLES:
            df = read_raw_csv(spark, files[name], name, multiline)
            if name == REGISTER:
                df = staging.first_wins(df)
            counts.append((name, pub.write(name, df).count()))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


def ingest_csv(spark: SparkSession, path: str, table: str, store: TableStore, multiline: bool = False) -> DataFrame:
    """Load one uploaded CSV into its raw table (register: first row per id),
    replacing the previous contents; returns the published table."""
    df = read_raw_csv(spark, path, table, multiline)
    if table == REGISTER:
        df = staging.first_wins(df)
    with store.begin() as pub:
        out = pub.write(table, df)
    return out


def ingest_unnumbered_register(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Load a check-in log upload without row numbers into the raw register,
    replacing it: the row that stands first in the upload wins its event id, and rows
    without an id are all kept. Returns the published table."""
    upload = read_unnumbered_register(spark, path)
    with store.begin() as pub:
        out = pub.write(REGISTER, staging.first_wins(upload, order=POSITION).drop(POSITION))
    return out


def rebuild_tables(pub: Publication, raw: RawTables, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Write the raw layer, the staged tables, both dimensions, the fact and the quality
    report into one publication; returns the report.

    `raw.register` must already be keyed by event id. Each table is built from the
    stored table before it, so the log is keyed and parsed once.
    """
    reg = pub.write(REGISTER, raw.register)
    pol = pub.write(POLICIES, raw.policies)
    vcap = pub.write(VENUE_CAPACITY, raw.venue_capacity)
    pcap = pub.write(PARTNER_CAPACITY, raw.partner_capacity)
    stored = RawTables(reg, pol, vcap, pcap)
    pub.write(STAGED_NAMES[REGISTER], staging.stage_keyed_register(reg, offset_hours))
    pub.write(STAGED_NAMES[POLICIES], staging.stage_policies(pol))
    svc = pub.write(STAGED_NAMES[VENUE_CAPACITY], staging.stage_venue_capacity(vcap))
    spc = pub.write(STAGED_NAMES[PARTNER_CAPACITY], staging.stage_partner_capacity(pcap))
    dv = pub.write("dim_venues", dim_venues(reg, pol, vcap, offset_hours))
    dp = pub.write("dim_partners", dim_partners(pol))
    usage = daily_usage(reg, pol, vcap, pcap, offset_hours=offset_hours)
    fact = pub.write("fact_daily_usage", label_usage(usage, dv, dp))
    return pub.write("quality_report", Q.quality_report(stored, reg, svc, spc, fact))


def daily_refresh(raw: RawTables, store: TableStore, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """The scheduled job over tables as delivered: everything rebuilt in full and
    published together. Failing checks do not stop the run; the report is returned
    for the caller to act on."""
    with store.begin() as pub:
        report = rebuild_tables(pub, raw.replace(register=staging.first_wins(raw.register)), offset_hours)
    return report


def refresh_from_uploads(
    spark: SparkSession, files: dict[str, str], store: TableStore, offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """The scheduled job from the four CSV uploads to the report of all data checks.

    The check-in log comes without row numbers, so its rows win their event ids by
    position, and `file_row` stays NULL in the raw and staged register. All tables
    become visible together once the report is written: a missing file, an unknown
    column, a cell that does not parse or a stop at any point leaves the previous
    tables and report readable.
    """
    missing = [t for t in RAW_TABLES if t not in files]
    if missing:
        raise ValueError(f"missing uploads for {missing}")
    register = staging.first_wins(read_unnumbered_register(spark, files[REGISTER]), order=POSITION)
    raw = RawTables(
        register=register.withColumn("file_row", F.lit(None).cast("long")).drop(POSITION),
        policies=read_raw_csv(spark, files[POLICIES], POLICIES, multiline=True),
        venue_capacity=read_raw_csv(spark, files[VENUE_CAPACITY], VENUE_CAPACITY, multiline=True),
        partner_capacity=read_raw_csv(spark, files[PARTNER_CAPACITY], PARTNER_CAPACITY, multiline=True),
    )
    with store.begin() as pub:
        report = rebuild_tables(pub, raw, offset_hours)
    return report


def _day_filter(raw: RawTables, days: DataFrame, offset_hours: int) -> RawTables:
    """Events whose local day is in `days` (a small frame of `local_date`)."""
    reg = raw.register.withColumn("_ld", local_date("event_timestamp", offset_hours))
    reg = reg.join(days.withColumnRenamed("local_date", "_ld"), "_ld", "left_semi").drop("_ld")
    return raw.replace(register=reg)


def refresh_fact_days(
    stored_fact: DataFrame,
    raw: RawTables,
    new_events: DataFrame,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """The stored fact with every local day touched by `new_events` recomputed
    from `raw` (which already contains them); other days are kept as stored.

    A touched day is the local day of a new event or of any row sharing an event
    id with one, since a new row can displace the row that used to win its id.
    Labels are recomputed for all rows because new ids can renumber the
    dimensions.
    """
    day = local_date("event_timestamp", offset_hours).alias("local_date")
    checkpoint_root(raw.register.sparkSession)
    # Both are read more than once. Finding the new events or the days may take the whole log.
    new_events = new_events.select("_id", day).checkpoint(eager=True)
    ids = new_events.filter(F.col("_id").isNotNull()).select("_id").distinct()
    touched = (
        new_events.select("local_date")
        .unionByName(raw.register.join(ids, "_id", "left_semi").select(day))
        .filter(F.col("local_date").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    # Key the log once for both the venue dimension and the touched days' events.
    keyed = staging.first_wins(raw.register).select(*USAGE_EVENT_COLUMNS).checkpoint(eager=True)
    dv = dim_venues(keyed, raw.policies, raw.venue_capacity, offset_hours)
    dp = dim_partners(raw.policies)
    day_events = (
        keyed.withColumn("local_date", local_date("event_timestamp", offset_hours))
        .join(touched, "local_date", "left_semi")
        .drop("local_date")
    )
    fresh = daily_usage(day_events, raw.policies, raw.venue_capacity, raw.partner_capacity, offset_hours=offset_hours)
    kept = stored_fact.join(touched, "local_date", "left_anti").drop("partner_dummy_name", "venue_dummy_name")
    return label_usage(kept.unionByName(fresh), dv, dp)


def backfill_daily_facts(
    raw: RawTables,
    store: TableStore,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
    parallel_days: int = 8,
) -> DataFrame:
    """Compute the fact one local day at a time, storing each day's slice.

    The keyed register is stored once, partitioned by local day, so each step
    reads only its day. A day counts as done once its slice is published; a
    rerun skips done days, so a stopped backfill resumes at the first unfinished
    day. Returns all stored slices.
    """
    with store.begin() as pub:
        keyed = pub.write(
            "backfill_keyed_register",
            staging.first_wins(raw.register).withColumn("local_date", local_date("event_timestamp", offset_hours)),
            partition_by=["local_date"],
        )
        dv = pub.write("backfill_dim_venues", dim_venues(keyed.drop("local_date"), raw.policies, raw.venue_capacity, offset_hours))
        dp = pub.write("backfill_dim_partners", dim_partners(raw.policies))
    days = [
        r["local_date"]
        for r in keyed.filter(F.col("local_date").isNotNull()).select("local_date").distinct().orderBy("local_date").collect()
    ]
    done = set(store.versions())
    todo = [d for d in days if f"fact_day_{d:%Y%m%d}" not in done]

    def step(day: dt.date) -> None:
        # Events of the local day come from UTC days day-1 and day; capacity is the day's.
        events = keyed.filter(F.col("local_date") == F.lit(day)).drop("local_date")
        pol = raw.policies.filter(F.col("date").between(F.lit(day - dt.timedelta(days=1)), F.lit(day)))
        vcap = raw.venue_capacity.filter(F.col("date") == F.lit(day))
        pcap = raw.partner_capacity.filter(F.col("date") == F.lit(day))
        usage = daily_usage(events, pol, vcap, pcap, offset_hours=offset_hours)
        with store.begin() as pub:
            pub.write(f"fact_day_{day:%Y%m%d}", label_usage(usage, dv, dp))

    # Days are independent: run a few steps at once as concurrent Spark jobs. Each
    # day is marked done by its own publish, so a stop loses only unfinished days.
    with ThreadPoolExecutor(max_workers=max(1, parallel_days)) as pool:
        for f in [pool.submit(step, d) for d in todo]:
            f.result()
    return read_slices(store)


def read_slices(store: TableStore) -> DataFrame:
    """All published day slices of the fact as one DataFrame (one scan over the
    slices' folders)."""
    versions = store.versions()
    names = sorted(n for n in versions if n.startswith("fact_day_"))
    if not names:
        return store.spark.createDataFrame([], FACT_SCHEMA)
    paths = [store._data_path(n, versions[n]) for n in names]
    return store.spark.read.schema(FACT_SCHEMA).parquet(*paths).select(*FACT_COLUMNS)


def fact_changes(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Rows added, removed or changed in their counts between two facts, matched
    on the fact key with NULL equal to NULL."""
    key = list(FACT_KEY)
    measures = ["total_checkins", "unique_checkins", "peak_usage"]
    o = old_fact.select(*[F.col(k).alias("o_" + k) for k in key], *[F.col(m).alias("old_" + m) for m in measures],
                        F.lit(True).alias("_o"))
    n = new_fact.select(*[F.col(k).alias("n_" + k) for k in key], *[F.col(m).alias("new_" + m) for m in measures],
                        F.lit(True).alias("_n"))
    j = o.join(n, [F.col("o_" + k).eqNullSafe(F.col("n_" + k)) for k in key], "full_outer")
    change = (
        F.when(F.col("_o").isNull(), "added")
        .when(F.col("_n").isNull(), "removed")
        .when(
            ~F.col("old_total_checkins").eqNullSafe(F.col("new_total_checkins"))
            | ~F.col("old_unique_checkins").eqNullSafe(F.col("new_unique_checkins"))
            | ~F.col("old_peak_usage").eqNullSafe(F.col("new_peak_usage")),
            "changed",
        )
    )
    keys = [F.when(F.col("_o").isNull(), F.col("n_" + k)).otherwise(F.col("o_" + k)).alias(k) for k in key]
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *keys,
        "change",
        "old_total_checkins",
        "new_total_checkins",
        "old_unique_checkins",
        "new_unique_checkins",
        "old_peak_usage",
        "new_peak_usage",
    )


def arrived_before(register: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Register rows that had reached the log before `cutoff` (NULL arrival time
    counts as before)."""
    return register.filter(F.col("created_at").isNull() | (F.col("created_at") < F.lit(cutoff)))


def late_data_fact_diff(raw: RawTables, cutoff: dt.datetime) -> DataFrame:
    """How the fact changes once events that arrived after `cutoff` are included,
    compared with a refresh that ran at the cutoff."""
    old = build_fact(raw.replace(register=arrived_before(raw.register, cutoff))).fact
    new = build_fact(raw).fact
    return fact_changes(old, new)


def new_register_rows(stored: DataFrame, upload: DataFrame) -> DataFrame:
    """Upload rows an insert-only merge by event id adds: the first row of each
    id not yet stored, and every NULL-id row not yet stored (by file_row), so
    merging the same upload again adds nothing."""
    # A stored id stands before all rows of the upload with that id, so that one pass by
    # event id finds both the first row of an id and whether it is stored.
    place = F.struct(F.lit(1).alias("upload"), F.col("file_row").isNull().alias("unnumbered"), "file_row")
    known = stored.select("_id", F.struct(F.lit(0).alias("upload"), F.lit(False).alias("unnumbered"), F.lit(None).cast("long").alias("file_row")).alias("_place"))
    rows = upload.withColumn("_place", place).unionByName(known, allowMissingColumns=True).filter(F.col("_id").isNotNull())
    with_id = staging.first_wins(rows, order="_place").filter("_place.upload = 1").drop("_place")
    seen_null = stored.filter(F.col("_id").isNull()).select("file_row")
    without_id = upload.filter(F.col("_id").isNull()).join(seen_null, "file_row", "left_anti")
    return with_id.unionByName(without_id).select(*stored.columns)


def append_register(spark: SparkSession, path: str, upload: DataFrame) -> DataFrame:
    """Merge an upload into the stored raw register at `path` by appending only
    the new rows; stored files are never rewritten. Returns the stored table."""
    stored = spark.read.parquet(path)
    new_register_rows(stored, upload).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def upsert_policies(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Replace every stored row of each (date, venue_id) in the delivery by the
    delivery's distinct rows of that key (NULL venue_id matches NULL)."""
    keys = delivery.select("date", "venue_id").distinct()
    kept = join_null_safe(stored, keys.withColumn("_hit", F.lit(True)), ["date", "venue_id"], "left").filter(
        F.col("_hit").isNull()
    ).drop("_hit")
    return kept.unionByName(delivery.select(*stored.columns)).distinct()
