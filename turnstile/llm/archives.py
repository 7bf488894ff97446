"""Web archives (WARC 1.1): writes pages as records and reads records back.

A payload may hold the text that opens a record, so that text alone doesn't tell where
records begin. The reader takes every such place as a candidate and works out where a
record there would end, hence where the next begins. Only candidates on the chain that
starts at the head of the file are records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"

#: Bytes of a file whose chain one task follows.
SEGMENT_BYTES = 1 << 30


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, without a prefix."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Writes one record per row of `pages` (page_id, url, html) to archives in `path`.

    The payload is the html in UTF-8; null is empty. Of rows whose payloads are equal and
    have `least_bytes` or more, those with the smallest page_id hold the payload in a
    response record, and the others are revisit records that refer to it. Rows without a
    page_id are responses. Line breaks in urls become spaces. An empty table writes no
    record. `compression` is "gzip" or "none"."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html")).withColumn("digest", payload_digest(F.col("html")))
    # Which page comes first is worked out on ids alone; html is then dealt by page.
    keys = pages.filter((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest").distinct()
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = keys.join(first, "digest").filter(F.col("page_id") != F.col("first"))
    records = pages.join(again, ["page_id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def identity(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": identity("page_id"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", " "),
        "WARC-Refers-To": F.when(revisit, identity("first")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = F.concat_ws("\r\n", *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()))
    text = records.withColumn("block", block).select(F.concat(F.lit(MAGIC), lines, F.lit(END), F.col("block")).alias("value"))
    text.write.option("lineSep", END).option("compression", compression).text(path)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What follows each place where a record could begin, up to the next such place:
    `value`, the file, and what orders the rows of a file."""
    rows = spark.read.option("lineSep", MAGIC).text(path)
    place = {"file": F.col("_metadata.file_path"), "block": F.col("_metadata.file_block_start")}
    return rows.select("value", *(v.alias(k) for k, v in place.items()), F.monotonically_increasing_id().alias("row"))


def _after_headers(text: Column) -> Column:
    """What follows the first empty line."""
    return F.substring(text, F.instr(text, END) + len(END), F.length(text))


def _payload(http: Column) -> Column:
    """The body of an HTTP message, without the two line breaks that end its record."""
    body = _after_headers(http)
    return F.substring(body, F.lit(1), F.length(body) - len(END))


def _chain(positions: np.ndarray, following: np.ndarray, entry: int | None) -> tuple[np.ndarray, np.ndarray]:
    """By pointer jumping over candidates in order of position: where each one's chain
    leaves them, and which of them the chain from `entry` meets."""
    size = len(positions)
    at = np.searchsorted(positions, following)
    found = (at < size) & (positions[np.minimum(at, size - 1)] == following)
    jump, leaves = np.append(np.where(found, at, size), size), np.append(following, -1)
    jump[:size][~found] = np.flatnonzero(~found)  # the last of a chain points to itself
    met = np.zeros(size + 1, bool)
    met[:size] = positions == entry if entry is not None else False
    while True:
        met[jump[met]] = True
        further = jump[jump]
        if (further == jump).all():
            return leaves[jump[:size]], met[:size]
        jump = further


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (file, at, next) on the chain from the head of their file. Tasks
    follow chains within segments of a file; longer files join the segments' ends."""
    segment = F.floor(F.col("at") / SEGMENT_BYTES)
    candidates = candidates.withColumn("segment", segment)

    def follow(key, groups, entries=None):
        table = groups if entries is None else groups.join(entries, keys="at", join_type="left outer")
        table = table.sort_by("at")
        at, following = (table.column(c).to_numpy() for c in ("at", "next"))
        return table, at, following

    def exits(key: tuple, table: pa.Table) -> pa.Table:
        table, at, following = follow(key, table)
        leaves, _ = _chain(at, following, None)
        return pa.table({"file": table.column("file"), "at": at, "next": leaves})

    def retained(key: tuple, table: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(table) or not len(entries):
            return table.select(["file", "at"]).slice(0, 0)
        table, at, following = follow(key, table)
        _, met = _chain(at, following, entries.column("at")[0].as_py())
        return table.select(["file", "at"]).filter(pa.array(met))

    entries = candidates.select("file").distinct().withColumn("at", F.lit(len(MAGIC)).cast("long"))
    segments = candidates.agg(F.max("segment")).first()[0] or 0
    jumps = candidates.groupBy("file", "segment").applyInArrow(exits, "file string, at long, next long") if segments else None
    for _ in range(int(segments).bit_length()):
        jumps = jumps.checkpoint()
        entries = entries.union(entries.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))).distinct().checkpoint()
        then = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps = jumps.join(then, ["file", "next"]).select("file", "at", F.col("then").alias("next"))
    keys = ["file", "segment"]
    return candidates.groupBy(*keys).cogroup(entries.withColumn("segment", segment).groupBy(*keys)).applyInArrow(retained, "file string, at long")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in `path`: record_type, page_id, url,
    refers_to, payload_bytes, payload_digest, and whether the payload is `intact`.

    Length and digest of a response are those of the payload as read; a revisit has them
    from its headers. Places inside payloads that look like the start of a record are no
    records. The session needs a checkpoint folder that all executors share."""
    def field(name: str, pattern: str) -> Column:
        value = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*{pattern}\r?$", 1)
        return F.when(value != "", value)

    rows = _candidates(spark, path).withColumn("head", F.substring_index("value", END, 1))
    rows = rows.select(
        "file", "block", "row",
        F.octet_length("value").cast("long").alias("size"),
        field("WARC-Type", r"(\S+)").alias("record_type"),
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long").alias("page_id"),
        field("WARC-Target-URI", r"(.*?)").alias("url"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\S+)").alias("stated"),
        (F.octet_length("head") + len(END)).alias("head_bytes"),
        field("Content-Length", r"(\d+)").try_cast("long").alias("declared"),
        _after_headers(F.col("value")).alias("http"),
    )
    rows = rows.withColumns({"http_bytes": F.regexp_extract("http", r"(?i)^HTTP/[^\x00]*?\r\nContent-Length: *(\d+)\r\n", 1).try_cast("long"), "payload": _payload(F.col("http"))})
    # A row holds its record whole if it ends with the line breaks after the record's block.
    whole = F.col("size") == F.col("head_bytes") + F.col("declared") + len(END)
    rows = rows.withColumns({"digest": F.when(whole, payload_digest(F.col("payload"))), "bytes": F.when(whole, F.octet_length("payload").cast("long"))})
    rows = rows.drop("http", "payload").checkpoint()

    # Bytes before each row: those of earlier blocks of the file, and of earlier rows.
    spans = F.col("size") + len(MAGIC)
    totals = rows.groupBy("file", "block").agg(F.sum(spans).alias("total"))
    totals = totals.withColumn("before", F.sum("total").over(Window.partitionBy("file").orderBy("block")) - F.col("total"))
    inside = F.sum(spans).over(Window.partitionBy("file", "block").orderBy("row")) - spans
    placed = rows.withColumn("inside", inside).join(totals, ["file", "block"]).withColumn("at", F.col("before") + F.col("inside"))
    placed = placed.withColumn("next", F.col("at") + F.col("head_bytes") + F.col("declared") + len(END) + len(MAGIC)).checkpoint()
    chained = _reachable(placed.filter(F.col("next").isNotNull()).select("file", "at", "next"))
    records = placed.join(chained, ["file", "at"])
    records = records.join(_broken(spark, path, placed, records), ["file", "at"], "left")
    digest, size = F.coalesce("digest", "whole_digest"), F.coalesce("bytes", "whole_bytes")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "record_type", "page_id", "url", "refers_to",
        F.when(revisit, F.col("http_bytes")).otherwise(size).alias("payload_bytes"),
        F.when(revisit, F.col("stated")).otherwise(digest).alias("payload_digest"),
        (revisit | (digest == F.col("stated"))).alias("intact"),
    )


def _broken(spark: SparkSession, path: str, placed: DataFrame, records: DataFrame) -> DataFrame:
    """Length and digest of payloads that candidates inside them cut into several rows."""
    cut = records.filter("digest is null").select("file", F.col("at").alias("first"), F.col("next").alias("stop"))
    rows = placed.join(cut, "file").filter("at >= first and at < stop").select("file", "block", "row", "at", "first")
    pieces = _candidates(spark, path).join(rows, ["file", "block", "row"]).groupBy("file", "first")
    text = pieces.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("value"))
    text = text.select("file", F.col("first").alias("at"), _payload(_after_headers(F.col("value"))).alias("value"))
    return text.select("file", "at", payload_digest(F.col("value")).alias("whole_digest"), F.octet_length("value").cast("long").alias("whole_bytes"))


def archive_round_trip(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes `pages` to new archives below `folder` and returns their records as read."""
    path = f"{folder}/archives-{uuid.uuid4().hex}"
    write_pages(pages, path, least_bytes)
    return read_records(pages.sparkSession, path)
