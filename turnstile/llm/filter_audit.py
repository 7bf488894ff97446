"""Shows what each of five quality filters removes, whatever order they are applied in.

Each document becomes a word of 32 bits, one for each set of filters, set if the document
passes all filters of that set. How many documents survive each set follows from counting
the bits of each position, and every order of the filters from those counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from turnstile.llm.spans import VISIBLE, mix, span_hashes, text_slices, word_spans
from turnstile.sources.store import checkpoint_root

#: A: few words. B: few different words. C: many capitals. D: symbols. E: a copy.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)

CAPITAL = np.zeros(256, bool)
CAPITAL[65:91] = True
SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))
#: Bytes that begin a character in UTF-8.
LEADING = (np.arange(256) & 0xC0) != 0x80

#: By the set of filters that a document fails: the sets of filters that it survives.
SURVIVED = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)

AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def _traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (doc_id, part, text): doc_id, part, a digest of the text, and the bits of
    filters A to D that it fails."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            starts, ends, before = word_spans(data, offsets, VISIBLE)
            words = np.diff(before)
            text = np.repeat(np.arange(len(words)), words)
            keys = mix(span_hashes(data, starts, ends) + text.astype(np.uint64))
            _, one = np.unique(keys, return_index=True)
            different = np.bincount(text[one], minlength=len(words))

            def count(marked: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(marked[data])])[offsets])

            fails = [words < 200, 100 * different < 50 * words, 100 * count(CAPITAL) > 3 * count(LEADING), count(SYMBOL) > 0]
            rows, raw = slice(first, first + len(words)), memoryview(data)
            digests = [hashlib.sha256(raw[s:e]).digest()[:16] for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            bits = sum(f.astype(np.int32) << k for k, f in enumerate(fails))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")[rows], "part": batch.column("part")[rows], "digest": pa.array(digests, pa.binary()), "fails": bits})


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words into one of sums and one of carries, which weighs
    twice as much, until two words at most are left of each weight."""
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64) << weight
        words, weight = np.concatenate(carries), weight + 1
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (part, fails, good, toxic): the documents of each part that survive each
    set of filters, and the good and toxic ones among them."""
    for batch in batches:
        part = pc.dictionary_encode(batch.column("part"))
        code, names = part.indices.to_numpy(), part.dictionary
        words, good, toxic = SURVIVED[batch.column("fails").to_numpy()], *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
        order = np.argsort(code, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
            if len(own):
                counts = [position_counts(words[x]) for x in (own, own[good[own]], own[toxic[own]])]
                yield pa.RecordBatch.from_pydict({"part": names.take(pa.array(np.full(SETS, code[own[0]]))), "filters": np.arange(SETS, dtype=np.int32), **dict(zip(("alive", "good", "toxic"), counts, strict=True))})


def _orders(survivors: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its survivors of each set of filters."""
    at = np.argsort(survivors.column("filters").to_numpy())
    alive, good, toxic = (survivors.column(c).to_numpy()[at] for c in ("alive", "good", "toxic"))
    every, rows = SETS - 1, []
    # A filter removes as much in all orders that put the same filters before it.
    shares = [sum(factorial(n := s.bit_count()) * factorial(len(FILTERS) - 1 - n) * int(alive[s] - alive[s | 1 << f]) for s in range(SETS) if not s >> f & 1) for f in range(len(FILTERS))]
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[f] for f in order)
        for step, f in enumerate(order, 1):
            after, removed = before | 1 << f, int(alive[before] - alive[before | 1 << f])
            failing, only = int(alive[0] - alive[1 << f]), int(alive[every ^ 1 << f] - alive[every])
            rows.append((name, step, int(alive[after]), removed, failing - removed, only, int(good[before] - good[after]), int(toxic[before] - toxic[after]), shares[f]))
            before = after
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.string(), pa.int32(), *[pa.int64()] * 7], strict=True)]
    part = pa.array([survivors.column("part")[0].as_py()] * len(rows), pa.string())
    return pa.table([part, *columns], names=[c.split()[0] for c in AUDIT.split(", ")])


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes from each `part` of `docs` (doc_id, text), at every step of
    every order of the filters. `labels` (doc_id, quality, toxic) tells good and toxic texts.

    A document fails A with fewer than 200 words, B if less than half of them differ, C if
    over 3 % of its characters are capitals A-Z, D if it has any of #$%&*|, and E if a row
    with a smaller doc_id has the same text. For each step, the result has the documents
    kept after it and removed by it, those failing its filter that were removed earlier,
    those failing no other filter, the good and toxic ones removed, and what its filter
    removes in all orders together.

    A null text is empty; rows whose part is null belong to the part ''. A row without a
    doc_id has no label and is no copy. Rows that repeat a doc_id count each; one of several labels
    is enough. An empty table gives no rows. Needs a shared checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text").cast("string").alias("text"))
    traits = rows.mapInArrow(_traits, "doc_id long, part string, digest binary, fails int").checkpoint()
    first = traits.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    marked = traits.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    marked = marked.select("part", (F.col("fails") + copy).alias("fails"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    survivors = marked.mapInArrow(_survivors, "part string, filters int, alive long, good long, toxic long")
    survivors = survivors.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in ("alive", "good", "toxic")))
    return survivors.groupBy("part").applyInArrow(_orders, AUDIT)
