"""Strict CSV ingest of the raw inputs.

A file is read with its header; every cell is read as text and bound to the
declared column of the same name, so the column order of a file does not matter.
An unknown header fails the job, a missing column is all NULL and an empty cell is
NULL. Values are parsed strictly: integers must be plain decimal integers
('80.0' fails), dates 'YYYY-MM-DD', timestamps 'YYYY-MM-DD HH:MM:SS[.ffffff]'
taken as UTC wall clock without any zone shift, and flags 'true'/'false' in any
letter case. A cell that does not parse fails the job.

An upload may consist of several files with the same header; a file whose header
differs fails the job. Rows can be read with their position in the upload: by file
name, then by place in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.schemas import RAW_SCHEMAS, UNNUMBERED_REGISTER_SCHEMA

_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_INTEGER = r"^[+-]?\d+$"


# Orders the rows of an upload; see `read_csv`.
POSITION = "_position"


def _strict(c: Column, name: str, dtype: T.DataType) -> Column:
    """Parse text `c` into `dtype`, raising on anything that does not fit."""

    def checked(ok: Column, parsed: Column) -> Column:
        bad = F.raise_error(F.concat(F.lit(f"cannot parse column {name}: "), c))
        return F.when(c.isNull(), F.lit(None).cast(dtype)).when(ok, parsed).otherwise(bad.cast(dtype))

    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        low = F.lower(c)
        return checked(low.isin("true", "false"), low == F.lit("true"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return checked(c.rlike(_INTEGER), c.cast(dtype))
    if isinstance(dtype, T.DateType):
        return checked(c.rlike(_DATE), c.cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return checked(c.rlike(_TIMESTAMP), c.cast(dtype))
    return c.cast(dtype)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Every cell of a CSV upload as text, columns named by the header; empty
    cells are NULL and no whitespace is trimmed."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _position() -> Column:
    """Where a row stands in the upload.

    A task reads each of its files, or parts of files, from start to end, so the
    running row id orders the rows within a part, whichever task reads it. Parts are
    ordered by their offset and files by name: the order doesn't depend on how the
    upload is split for reading. Must be taken at the scan, before any shuffle.
    """
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False, positions: bool = False
) -> DataFrame:
    """Read one CSV upload (file or folder) into `schema`, binding by header name.

    `multiline=True` allows quoted line breaks at the cost of reading each file
    in one task, so a large upload should come as several files. `positions=True`
    adds the column `_position`, which orders rows as they stand in the upload.
    """
    text = read_csv_text(spark, path, multiline)
    known = {f.name for f in schema.fields}
    unknown = [c for c in text.columns if c not in known]
    if unknown:
        raise ValueError(f"{path}: unknown columns {unknown}; expected {sorted(known)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None).cast("string")
        cols.append(_strict(c, f.name, f.dataType).alias(f.name))
    return text.select(*cols, *([_position().alias(POSITION)] if positions else []))


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """Read the upload of one of the four raw tables."""
    return read_csv(spark, path, RAW_SCHEMAS[table], multiline)


def read_unnumbered_register(spark: SparkSession, path: str) -> DataFrame:
    """Read a check-in log upload that has no row numbers, with `_position` in place of
    `file_row`. Text may hold quoted line breaks."""
    return read_csv(spark, path, UNNUMBERED_REGISTER_SCHEMA, multiline=True, positions=True)
