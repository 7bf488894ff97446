"""Finds passages of benchmark items in training documents.

Each task sorts the suffixes of its documents that could begin a match, and looks up
every suffix of the benchmark by binary search. Neighbouring finds join into the longest
verbatim matches, with their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from turnstile.llm.spans import LOWER, WORDLIKE, ranges, span_hashes, text_slices, word_spans

#: Characters of benchmark text that are sent to the tasks at a time.
BLOCK_CHARS = 8_000_000

MATCHES = "array<struct<start:int,length:int,item_id:string>>"


class TestSuffixes:
    """The suffixes of benchmark items, cut to `window` words. Words are numbered from 1;
    0 stands for every word that no item has."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window, self.ids = window, [i for i, _ in items]
        words, counts = [], []
        for _, data, offsets in text_slices(pa.array([t for _, t in items], pa.string())):
            data = LOWER[data]
            starts, ends, before = word_spans(data, offsets, WORDLIKE)
            words.append(span_hashes(data, starts, ends))
            counts.append(np.diff(before))
        words = np.concatenate([np.zeros(0, np.uint64), *words])
        counts = np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64)
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        first = np.cumsum(counts) - counts
        # An item shorter than the window is one suffix; others have one for each full window.
        per_item = np.where(counts == 0, 0, np.maximum(counts - window + 1, 1))
        begin = ranges(first, per_item)
        self.item = np.repeat(np.arange(len(items)), per_item)
        self.length = np.minimum(counts[self.item], window)
        padded = np.concatenate([numbers + 1, np.zeros(window, np.int64)])
        rows = padded[begin[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.length[:, None]
        self.low, self.high = keys(np.where(beyond, 0, rows)), keys(np.where(beyond, 0xFFFFFFFF, rows))
        self.shortest = int(self.length.min()) if len(begin) else 0

    def number(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def find(tests: TestSuffixes, numbers: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest matches among texts given as word numbers: first word, words, and item.
    `before` holds the number of words before each text."""
    none = np.zeros(0, np.int64)
    if not tests.shortest or not len(numbers):
        return none, none, none
    # A match lies in a run of known words in one text.
    known = np.concatenate([[0], np.cumsum(numbers == 0)])
    stops = np.repeat(before[1:], np.diff(before))
    at = np.arange(len(numbers))
    begins = np.flatnonzero((numbers > 0) & (at + tests.shortest <= stops) & (known[np.minimum(at + tests.shortest, len(numbers))] == known[at]))
    padded = np.concatenate([numbers, np.zeros(tests.window, np.int64)])
    rows = padded[begins[:, None] + np.arange(tests.window)]
    rows[begins[:, None] + np.arange(tests.window) >= stops[begins][:, None]] = 0
    suffixes = keys(rows)
    order = np.argsort(suffixes, kind="stable")  # the suffix array of this slice
    suffixes = suffixes[order]
    low, high = np.searchsorted(suffixes, tests.low, "left"), np.searchsorted(suffixes, tests.high, "right")
    which = np.repeat(np.arange(len(low)), high - low)
    start = begins[order[ranges(low, high - low)]]
    item, end = tests.item[which], start + tests.length[which]
    # Finds of one item that overlap by all but a word continue each other.
    order = np.lexsort((which, start - which, item))
    start, end, item, which = start[order], end[order], item[order], which[order]
    new = np.ones(len(start), bool)
    new[1:] = (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1) | (which[1:] != which[:-1] + 1)
    new[1:] |= np.searchsorted(before, start[1:], "right") != np.searchsorted(before, start[:-1], "right")
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    return start[first], end[last] - start[first], item[first]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds `n_words` and `matches` to each row of `docs`: every longest run of words that
    the row's `text` shares with an item of `benchmark` (`item_id`, `text`), if it has at
    least `window` words or is the whole of a shorter item.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z. Null
    and empty texts have no words and match nothing. Equal rows and equal items each count
    for themselves. Columns of `docs` that have the names of the two new ones are replaced.
    The benchmark goes to the tasks in blocks of BLOCK_CHARS characters, each in its own
    step of one pass over the documents; nothing is shuffled."""
    docs = docs.drop("n_words", "matches")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), *_match_fields()])
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)})
    for block in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = found.mapInArrow(lambda batches, sent=sent: _search(batches, TestSuffixes(sent.value, window)), schema)
    return found


def _match_fields() -> list[T.StructField]:
    return T._parse_datatype_string(f"matches {MATCHES}").fields


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of bounded size; one empty block if there are none."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def _search(batches: Iterator[pa.RecordBatch], tests: TestSuffixes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        rows, words, starts, lengths, items = [], [], [], [], []
        for first, data, offsets in text_slices(batch.column(names.index("text"))):
            data = LOWER[data]
            begin, end, before = word_spans(data, offsets, WORDLIKE)
            start, length, item = find(tests, tests.number(span_hashes(data, begin, end)), before)
            text = np.searchsorted(before, start, "right") - 1
            rows.append(text + first)
            words.append(np.diff(before))
            starts.append(start - before[text])
            lengths.append(length)
            items.append(item)
        old = batch.column(names.index("matches"))
        columns = [batch.column(k) for k in range(len(names) - 2)]
        columns.append(pa.array(np.concatenate([np.zeros(0, np.int64), *words]).astype(np.int64)))
        columns.append(_joined(old, len(batch), rows, starts, lengths, items, tests.ids))
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _joined(old: pa.Array, size: int, rows, starts, lengths, items, ids) -> pa.Array:
    """The matches found so far and the new ones, as one list for each row."""
    lists = old.to_pylist() if old.flatten() else [[] for _ in range(size)]
    for r, s, n, i in zip(*(np.concatenate([np.zeros(0, np.int64), *x]).tolist() for x in (rows, starts, lengths, items)), strict=True):
        lists[r].append({"start": s, "length": n, "item_id": ids[i]})
    return pa.array(lists, old.type)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside matches, and the items that match, as a digest.

    `n_items` counts distinct item ids; items without an id make a document contaminated
    but are in neither that count nor the digest."""
    found = benchmark_matches(docs.select("doc_id", "text"), benchmark, window)
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, m: F.struct(
            F.greatest(done["end"], m["start"] + m["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), m["start"] + m["length"] - F.greatest(done["end"], m["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
