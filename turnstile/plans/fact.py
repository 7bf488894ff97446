"""The daily usage fact and the tables it is built from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnstile import duckdb_sql as S
from turnstile.functions import DEFAULT_OFFSET_HOURS
from turnstile.operators.dimensions import dim_partners, dim_venues
from turnstile.operators.staging import first_wins
from turnstile.operators.usage import DEFAULT_BUCKET_SECONDS, daily_usage, label_usage
from turnstile.sources.store import checkpoint_root
from turnstile.sources.tables import RawTables

# Register columns the usage fact and the venue dimension read.
USAGE_EVENT_COLUMNS = ("_id", "file_row", "user_id", "venue_id", "event_timestamp", "event_name")


@dataclass(frozen=True)
class FactBuild:
    events: DataFrame
    usage: DataFrame
    dim_venues: DataFrame
    dim_partners: DataFrame
    fact: DataFrame


def build_fact(
    raw: RawTables,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    dims: tuple[DataFrame, DataFrame] | None = None,
    keyed: DataFrame | None = None,
) -> FactBuild:
    """Key the event log, compute usage in all four modes, build both dimensions
    and label the fact. Pass `dims` to reuse dimensions built elsewhere and
    `keyed` when the log has already been keyed by event id."""
    if keyed is None:
        checkpoint_root(raw.register.sparkSession)
        # The keyed log feeds both usage branches and the venue dimension; keying
        # it once (one shuffle by event id) and materialising the columns they
        # read spares two more shuffles of the log.
        keyed = first_wins(raw.register).select(*USAGE_EVENT_COLUMNS).checkpoint(eager=True)
    events = keyed
    usage = daily_usage(
        events,
        raw.policies,
        raw.venue_capacity,
        raw.partner_capacity,
        offset_hours=offset_hours,
        bucket_seconds=bucket_seconds,
    )
    if dims is None:
        dv = dim_venues(events, raw.policies, raw.venue_capacity, offset_hours)
        dp = dim_partners(raw.policies)
    else:
        dv, dp = dims
    return FactBuild(events, usage, dv, dp, label_usage(usage, dv, dp))


def fact_daily_usage(raw: RawTables, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """The labelled daily usage fact over all four policy modes."""
    return build_fact(raw, offset_hours).fact


# Plain-SQL statement of the labelled fact, for tests (see turnstile.duckdb_sql).
FACT_DAILY_USAGE_SQL = S.with_ctes(S.FACT, "SELECT * FROM fact")
