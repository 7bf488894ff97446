"""Packs tokenized documents into training sequences of a fixed length.

Documents are placed online by the sum-of-squares rule: for every fill level the task
keeps the number of sequences filled that far, and a document goes to the level after
which the sum of the squares of these numbers is smallest. Such levels stay few, so
later documents find a sequence that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from turnstile.llm.spans import VISIBLE, ranges, span_hashes, text_slices, word_spans

#: Words whose tokens a task remembers before it starts afresh.
MEMO_WORDS = 1_000_000

PIECES = pa.schema(
    [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space. Each distinct
    word between white space is tokenized once and its ids are looked up from then on."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Normalizing and splitting go over all words at once."""
        tokenizer = self.tokenizer
        text = tokenizer.normalizer.normalize_str(" ".join(words))
        if text.count(" ") != len(words) - 1 or any(x in text for x in self.added):
            return [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        tokenize, found, word = tokenizer.model.tokenize, [[] for _ in words], 0
        ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32).tolist() + [len(text)]
        for part, (start, _) in tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while start >= ends[word]:
                word += 1
            found[word] += [x.id for x in tokenize(part)]
        return found

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Adds words that aren't known yet."""
        raw, new = data.tobytes(), []
        for k in range(0, len(starts), 2000):
            new += self._encode([raw[s:e].decode() for s, e in zip(starts[k : k + 2000].tolist(), ends[k : k + 2000].tolist(), strict=True)])
        counts = np.fromiter(map(len, new), np.int64, len(new))
        begin = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in new for i in ids), np.uint32, int(counts.sum()))])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.starts = np.concatenate([self.starts, begin])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin."""
        starts, ends, before = word_spans(data, offsets, VISIBLE)
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > MEMO_WORDS:
            self._forget()
        if len(hashes):
            new = np.ones(len(hashes), bool)
            if len(self.hashes):
                new = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes
            if new.any():
                self._learn(data, starts[first[new]], ends[first[new]], hashes[new])
        at = np.searchsorted(self.hashes, hashes)
        begin, counts = self.starts[at][which], self.counts[at][which]
        return self.ids[ranges(begin, counts)], np.concatenate([[0], np.cumsum(counts)])[before]


class SquaresPacker:
    """Fills sequences of `capacity` ids. `levels[h]` counts the open sequences that hold
    h ids; their pieces wait in `open` until the sequence is full."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def _level(self, size: int) -> int:
        """The fill level after which the sum of squares grows least; 0 opens a sequence.
        Of equal levels, the fullest."""
        levels, room = self.levels, self.capacity - size
        there = np.flatnonzero(levels[1 : room + 1]) + 1
        if not len(there):
            return 0
        after = np.where(there == room, 0, 2 * levels[there + size] + 1) - (2 * levels[there] - 1)
        best = int(len(after) - 1 - np.argmin(after[::-1]))
        return int(there[best]) if after[best] <= 2 * levels[size] + 1 else 0

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for row, start, ids, total in pieces:
            self.done.append((row, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, row: int, ids: np.ndarray) -> None:
        """Places a document: whole sequences first, then its rest by the rule."""
        rest = len(ids) % self.capacity
        for start in range(0, len(ids) - rest, self.capacity):
            self._close([(row, start, ids[start : start + self.capacity], len(ids))])
        if not rest:
            return
        level = self._level(rest)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((row, len(ids) - rest, ids[len(ids) - rest :], len(ids)))
        if level + rest == self.capacity:
            self._close(pieces)
        else:
            self.open.setdefault(level + rest, []).append(pieces)
            self.levels[level + rest] += 1

    def finish(self) -> None:
        """Pours the sequences still open into full ones, cutting pieces where a sequence
        ends. What is left fills sequences whose lengths are powers of two."""
        waiting = [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]
        left = sum(len(p[2]) for p in waiting)
        target, filled, pieces = 0, 0, []
        for row, start, ids, total in waiting:
            while len(ids):
                target = target or (self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1))
                part = ids[: target - filled]
                pieces.append((row, start, part, total))
                start, ids, filled = start + len(part), ids[len(part) :], filled + len(part)
                if filled == target:
                    self._close(pieces)
                    left, target, filled, pieces = left - target, 0, 0, []
        self.open.clear()
        self.levels[:] = 0


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per piece of a document: the `carry` columns, `start` and `length` of the
    piece among the document's ids, their CRC-32, the document's number of ids, and its
    place in a sequence.

    A document is its text's ids and `end_id`; null and empty texts are `end_id` alone.
    Repeated rows are packed once each. Every scan partition packs its own documents in
    one pass; sequence ids are distinct across partitions. Padding is needed nowhere: all
    sequences are full, but for at most log2(capacity) per partition whose lengths are
    powers of two. An empty table gives no rows."""
    carried = docs.select(*(F.col(c).alias(f"_{k}") for k, c in enumerate(carry)))
    fields = [pa.field(c, t) for c, t in zip(carry, _arrow_types(carried), strict=True)]
    schema = pa.schema([*fields, *PIECES])
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer_path)
        packer = SquaresPacker(capacity, TaskContext.get().partitionId() << 40)
        waiting: dict[int, tuple] = {}  # carried values of documents with pieces in open sequences
        row = 0

        def out() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            columns = list(zip(*done, strict=True)) or [()] * 7
            values = [waiting[r] for r in columns[0]]
            arrays = [pa.array([v[k] for v in values], f.type) for k, f in enumerate(fields)]
            arrays += [pa.array(c, pa.int64()) for c in columns[1:]]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            carried = list(zip(*(batch.column(k).to_pylist() for k in range(len(names))), strict=True)) if names else [()] * len(batch)
            for first, data, offsets in text_slices(batch.column(len(names))):
                ids, before = words.encode(data, offsets)
                for k in range(len(offsets) - 1):
                    waiting[row] = carried[first + k]
                    packer.add(row, np.append(ids[before[k] : before[k + 1]], np.uint32(end_id)))
                    row += 1
                yield out()
                still = {p[0] for level in packer.open.values() for pieces in level for p in pieces}
                waiting = {r: waiting[r] for r in still}
        packer.finish()
        yield out()

    source = docs.select(*carry, F.col("text").cast("string").alias("_text"))
    return source.mapInArrow(run, _spark_schema(schema))


def _arrow_types(frame: DataFrame) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(frame.schema).types


def _spark_schema(schema: pa.Schema):
    from pyspark.sql.pandas.types import from_arrow_schema

    return from_arrow_schema(schema)
