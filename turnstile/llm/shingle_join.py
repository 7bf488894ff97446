"""Joins documents whose sets of word shingles are nearly equal.

Shingles are hashed into groups, and a document is the point of its group counts. A tree of
boxes around such points finds the documents that may share enough shingles, and what it
finds is checked on the shingles themselves. Documents reach the same tree through parts of their
sets that must be equal if so few shingles may differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from turnstile.llm.components import linked_components
from turnstile.llm.count_tree import count_points
from turnstile.llm.membership import may_belong, member_filter
from turnstile.llm.spans import LOWER, SHORT_SLICE, VISIBLE, mix, ranges, span_hashes, text_slices, word_spans

#: Sets below this size are routed by single shingles, larger ones by parts of the set.
SMALL = 64

#: Ratio of the largest to the smallest set in a size class.
WIDTH = 1.25


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in rising order, text after text, and where
    each text's begin. Texts with fewer words have one shingle, those without any none."""
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets, VISIBLE)
    counts = np.diff(before)
    per_text = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    first = ranges(before[:-1], per_text)
    hashes = span_hashes(span_hashes(data, starts, ends), first, np.minimum(first + words, before[1:][text]))
    bounds = np.concatenate([[0], np.cumsum(per_text)]).tolist()
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[begin:end].sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def set_ids(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One id for each set; equal sets have equal ids."""
    return span_hashes(hashes, before[:-1], before[1:]).view(np.int64)


def routes(hashes: np.ndarray, before: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, such that any two sets with the given Jaccard percentage share
    one: pairs of the set's position and a key.

    Small sets use their first hashes, one more than may be missing from a partner. Of
    two large sets, at most (a + b)(100 - percent)/(100 + percent) shingles differ, so if
    shingles are dealt into more parts than that, some part is the same in both. Spare
    parts make up for those that are empty."""
    sizes = np.diff(before)
    small = np.flatnonzero((sizes > 0) & (sizes < SMALL))
    counts = sizes[small] - (percent * sizes[small] + 99) // 100 + 1
    whose, keys = [np.repeat(small, counts)], [hashes[ranges(before[small], counts)]]
    largest = sizes * 100 // percent
    home, above = (np.ceil(np.log(np.maximum(x, 1)) / np.log(WIDTH) - 1e-9).astype(np.int64) for x in (sizes, largest))
    for classes, chosen in ((home, sizes >= SMALL), (above, (largest >= SMALL) & ((above != home) | (sizes < SMALL)))):
        sets = np.flatnonzero(chosen)
        parts = np.ceil(1.15 * 2 * WIDTH ** classes[sets] * (100 - percent) / (100 + percent)).astype(np.int64) + 4
        first = np.cumsum(parts) - parts
        at = ranges(before[sets], sizes[sets])
        owner = np.repeat(np.arange(len(sets)), sizes[sets])
        slot = first[owner] + ((hashes[at] >> np.uint64(20)) % parts[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        filled, begin = np.unique(slot[order], return_index=True)
        sums = np.add.reduceat(mix(hashes[at[order]]), begin) if len(begin) else np.zeros(0, np.uint64)
        owner = owner[order][begin]
        place = (classes[sets][owner] * 1_000_003 + filled - first[owner]).astype(np.uint64)
        whose.append(sets[owner])
        keys.append(mix(sums + mix(place)))
    return np.concatenate(whose), np.concatenate(keys).view(np.int64)


def _sets(words: int, percent: int, what: str, wanted: Broadcast | None = None):
    """A task that gives, for each text, its id, set size and point ("sizes"), its keys ("keys"), or, if it may be wanted, the set itself ("sets")."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), SHORT_SLICE):
                hashes, before = shingle_sets(data, offsets, words)
                items, sizes = set_ids(hashes, before), np.diff(before)
                if what == "sizes":
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(first, len(items)), "n_shingles": sizes, "item": items, "point": count_points(hashes, before)})
                elif what == "keys":
                    whose, keys = routes(hashes, before, percent)
                    first_copy = np.zeros(len(items), bool)
                    first_copy[np.unique(items, return_index=True)[1]] = True
                    keep = first_copy[whose]
                    yield pa.RecordBatch.from_pydict({"key": keys[keep], "item": items[whose[keep]]})
                else:
                    _, one = np.unique(items, return_index=True)
                    one = one[may_belong(wanted, items[one])]
                    yield pa.RecordBatch.from_pydict({"item": items[one], "shingles": pa.array([hashes[before[k] : before[k + 1]].tobytes() for k in one.tolist()], pa.binary())})

    return run


def _verify(percent: int):
    """A task that keeps pairs of sets with the Jaccard percentage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of `docs` (doc_id, text).

    Texts link if the Jaccard similarity of their sets of `words`-word shingles is at
    least `percent` of 100; component_id is the smallest doc_id reachable by links. Words
    are what white space separates, with A-Z as a-z. Null and empty texts link with
    nothing. Rows without a doc_id can link others, and have the component's smallest id
    or null. Equal rows each give a row. Needs a shared checkpoint folder."""
    source = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    sizes = source.mapInArrow(_sets(words, percent, "sizes"), "doc_id long, n_shingles long, item long, point binary").checkpoint()
    keys = source.mapInArrow(_sets(words, percent, "keys"), "key long, item long")

    def points(items: DataFrame) -> DataFrame:
        return sizes.select("item", "point").join(items, "item", "left_semi").dropDuplicates(["item"])

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct().checkpoint()
        sets = source.mapInArrow(_sets(words, percent, "sets", member_filter(wanted)), "item long, shingles binary")
        sets = sets.join(wanted, "item", "left_semi").dropDuplicates(["item"]).checkpoint()
        both = pairs.join(sets.select(F.col("item").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("item").alias("b"), F.col("shingles").alias("y")), "b")
        return both.select("a", "b", "x", "y").mapInArrow(_verify(percent), "a long, b long")

    components = linked_components(keys, points, linked, percent)
    placed = sizes.drop("point").join(components, "item", "left").withColumn("component", F.coalesce("component", "item"))
    full = placed.filter("n_shingles > 0")
    least = full.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    empty = placed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(least, "component").select("doc_id", "n_shingles", "component_id").union(empty)
