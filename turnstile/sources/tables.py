"""Reading the raw inputs.

The four inputs are Parquet datasets named after their tables inside one directory.
They are read with their declared schema and conformed by column name, so a
dataset with reordered or missing columns still yields the declared layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.schemas import (
    PARTNER_CAPACITY,
    POLICIES,
    RAW_SCHEMAS,
    REGISTER,
    VENUE_CAPACITY,
)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name and type; a missing column becomes NULL.

    Casts follow ANSI rules, so a value that does not fit raises instead of
    silently becoming NULL. An unknown column is an error.
    """
    present = {c.lower(): c for c in df.columns}
    known = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in known]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; expected {[f.name for f in schema.fields]}")
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table `<root>/<name>.parquet` in its declared layout."""
    return conform(spark.read.parquet(table_path(root, name)), RAW_SCHEMAS[name])


@dataclass(frozen=True)
class RawTables:
    """The four inputs of one refresh."""

    register: DataFrame
    policies: DataFrame
    venue_capacity: DataFrame
    partner_capacity: DataFrame

    def replace(self, **kw) -> "RawTables":
        d = dict(
            register=self.register,
            policies=self.policies,
            venue_capacity=self.venue_capacity,
            partner_capacity=self.partner_capacity,
        )
        d.update(kw)
        return RawTables(**d)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            REGISTER: self.register,
            POLICIES: self.policies,
            VENUE_CAPACITY: self.venue_capacity,
            PARTNER_CAPACITY: self.partner_capacity,
        }


def read_inputs(spark: SparkSession, root: str) -> RawTables:
    """Read the four raw inputs from one directory."""
    return RawTables(
        register=read_raw(spark, root, REGISTER),
        policies=read_raw(spark, root, POLICIES),
        venue_capacity=read_raw(spark, root, VENUE_CAPACITY),
        partner_capacity=read_raw(spark, root, PARTNER_CAPACITY),
    )
