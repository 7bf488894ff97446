"""Removes lines that nearly repeat a line of the same or another document.

Signatures of character shingles put similar lines into common bands; lines of a band are
compared exactly, and similar lines form components. The first line of each stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from turnstile.llm.components import linked_components
from turnstile.llm.count_tree import count_points
from turnstile.llm.membership import may_belong, member_filter
from turnstile.llm.spans import LOWER, SHORT_SLICE, mix, ranges, span_hashes, text_slices, window_hashes, word_spans

#: Characters in a shingle.
SHINGLE = 8

#: Signature values in a band, and bands. Lines of Jaccard similarity 0.8 share a band in
#: 99.5 of 100 cases, those of 0.9 in all but one of 40,000.
ROWS, BANDS = 4, 10

NOT_BREAK = np.ones(256, dtype=bool)
NOT_BREAK[10] = False
#: Bytes and lines that are signed at a time, so that many short lines take no more memory.
STEP_BYTES, STEP_LINES = 1 << 16, 1 << 11

#: Matches every line that isn't blank: one with a byte above that of a space.
SEEN = re.compile(r"[^\x00-\x20]")

#: Bytes that begin a character in UTF-8.
LEADING = (np.arange(256) & 0xC0) != 0x80
VISIBLE_START = np.arange(256) > 32


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line that has a visible character, its text, and its number
    in that text from 0."""
    starts, ends, before = word_spans(data, offsets, NOT_BREAK)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    seen = np.concatenate([[0], np.cumsum(VISIBLE_START[data])])
    keep = seen[ends] > seen[starts]
    return starts[keep], ends[keep], text[keep], (breaks[starts] - breaks[offsets[text]])[keep]


def shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each line, and the number of them. Shorter lines are one."""
    leads = np.append(np.flatnonzero(LEADING[data]), len(data))
    first, last = np.searchsorted(leads, starts), np.searchsorted(leads, ends)
    counts = np.maximum(last - first - SHINGLE + 1, 1)
    windows = np.append(window_hashes(data, leads, SHINGLE), np.zeros(SHINGLE, np.uint64))
    hashes = windows[ranges(first, counts)]
    short = np.flatnonzero(last - first < SHINGLE)
    hashes[(np.cumsum(counts) - counts)[short]] = span_hashes(data, starts[short], ends[short])
    return hashes, counts


def _bands(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    slots = ROWS * BANDS
    slot = ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
    slot += np.repeat(np.arange(0, len(counts) * slots, slots), counts)
    none = np.uint32((1 << 32) - 1)
    signature = np.full(len(counts) * slots, none)
    np.minimum.at(signature, slot, hashes.astype(np.uint32))
    signature = signature.reshape(-1, slots)
    source = np.where(signature == none, 4 * slots, np.arange(slots)).astype(np.int16)
    source = np.concatenate([source, source + slots], axis=1)
    source = np.minimum.accumulate(source[:, ::-1], axis=1)[:, ::-1][:, :slots]
    signature = np.take_along_axis(signature, source.astype(np.int64) % slots, axis=1).astype(np.uint64)
    signature |= (source - np.arange(slots)).astype(np.uint64) << np.uint64(32)
    keys = np.zeros((len(counts), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + signature[:, row::ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def bands(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Band keys of each line. The signature deals a line's shingles into slots and keeps
    the least hash of each; a slot without any takes over from the next that has one."""
    found, line = [np.zeros((0, BANDS), np.int64)], 0
    while line < len(starts):
        stop = int(np.searchsorted(ends, starts[line] + STEP_BYTES, "right"))
        stop = min(max(stop, line + 1), line + STEP_LINES)
        begin = starts[line]
        found.append(_bands(*shingles(data[begin : ends[stop - 1]], starts[line:stop] - begin, ends[line:stop] - begin)))
        line = stop
    return np.concatenate(found)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each line stands, (doc, line), the id of its content, and its bands if it is
    the first with that content among some texts."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1), SHORT_SLICE):
            data = LOWER[data]
            starts, ends, text, number = line_spans(data, offsets)
            ids = span_hashes(data, starts, ends).view(np.int64)
            one = np.sort(np.unique(ids, return_index=True)[1])
            sizes = np.zeros(len(ids) + 1, np.int32)
            sizes[one + 1] = BANDS
            keys = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), bands(data, starts[one], ends[one]).ravel())
            yield pa.RecordBatch.from_pydict({"doc": batch.column(0).take(pa.array(text + first)), "line": number, "item": ids, "keys": keys})


def _point_of_sets(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The point of each line's set of shingles."""
    line = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    return count_points(hashes[new], np.searchsorted(line[new], np.arange(len(counts) + 1)))


def _texts(wanted: Broadcast):
    """A task that gives (item, content, point) of each distinct line that may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(1), SHORT_SLICE):
                data = LOWER[data]
                starts, ends, _, _ = line_spans(data, offsets)
                ids, one = np.unique(span_hashes(data, starts, ends).view(np.int64), return_index=True)
                known = may_belong(wanted, ids)
                ids, one = ids[known], one[known]
                raw = data.tobytes()
                content = [raw[s:e] for s, e in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"item": ids, "content": pa.array(content, pa.binary()), "point": _point_of_sets(*shingles(data, starts[one], ends[one]))})

    return run


def _similar(percent: int):
    """A task that keeps pairs of lines whose shingle sets are similar enough."""

    def sets(column: pa.Array) -> list[np.ndarray]:
        found = []
        for _, data, offsets in text_slices(column.cast(pa.large_string()), SHORT_SLICE):
            hashes, counts = shingles(data, offsets[:-1], offsets[1:])
            found += map(np.unique, np.split(hashes, np.cumsum(counts)[:-1]))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` with each `text` cut to the lines that come first in their component, and
    the new columns `n_lines` and `n_removed`.

    Lines link if the Jaccard similarity of their sets of SHINGLE-character shingles is at
    least `percent` of 100, with A-Z as a-z. The first line is that of the smallest
    doc_id, then the highest in the text. Blank lines stay and count for nothing. Equal
    rows keep the same lines. Null texts stay null with 0 lines; rows without a doc_id
    come first. Columns of `docs` named like the new ones are replaced. Needs a shared
    checkpoint folder."""
    docs = docs.drop("n_lines", "n_removed")
    source = docs.select(_row_key().alias("doc"), F.col("text").cast("string").alias("text"))
    places = source.mapInArrow(_lines, "doc long, line long, item long, keys array<long>").checkpoint()
    lines = None

    def points(items: DataFrame) -> DataFrame:
        # The lines that may link are read once, with what all later comparisons need.
        nonlocal lines
        found = source.mapInArrow(_texts(member_filter(items)), "item long, content binary, point binary")
        lines = found.join(items, "item", "left_semi").dropDuplicates(["item"]).checkpoint()
        return lines.select("item", "point")

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(lines.select(F.col("item").alias("a"), F.col("content").alias("x")), "a").join(lines.select(F.col("item").alias("b"), F.col("content").alias("y")), "b")
        return both.select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long")

    components = linked_components(places.select(F.explode("keys").alias("key"), "item"), points, linked, percent)
    order = docs.select(_row_key().alias("doc"), F.col("doc_id")).distinct()
    # Only lines that occur again, or have a similar one, can go.
    places = places.drop("keys").join(components, "item", "left").withColumn("component", F.coalesce("component", "item"))
    again = places.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1").select("component")
    repeated = places.join(again, "component", "left_semi").join(order, "doc").select("component", F.struct("doc_id", "doc", "line").alias("place"))
    first = repeated.groupBy("component").agg(F.min("place").alias("first"))
    gone = repeated.join(first, "component").filter("place != first")
    removed = gone.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_set("place.line").alias("removed"))

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def cut(texts, removed):
        import pandas as pd

        rows = []
        for text, numbers in zip(texts, removed, strict=True):
            lines = [] if text is None else text.split("\n")
            gone = set() if numbers is None else set(numbers)
            kept = text if not gone else "\n".join(line for k, line in enumerate(lines) if k not in gone)
            rows.append((kept, sum(1 for line in lines if SEEN.search(line)), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])

    # The columns of `docs` stay inside a struct, so that their names can't clash.
    found = docs.select(_row_key().alias("doc"), F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")).join(removed, "doc", "left")
    found = found.select("row", cut(F.col("row.text").cast("string"), "removed").alias("cut"))
    return found.select(*(F.col("cut.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "cut.n_lines", "cut.n_removed")
