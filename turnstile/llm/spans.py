"""Vectorised views of text columns inside Arrow tasks: the bytes of many texts as one
array, their words as spans, and 64-bit hashes of any spans."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time, so that the arrays beside them stay small.
SLICE_BYTES = 1 << 20

#: The same where each byte takes many arrays, as for shingles.
SHORT_SLICE = 1 << 18

#: Windows that are hashed at a time.
STEP = 1 << 14

#: Byte table that lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (tab to carriage return, and space) separates.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
WORDLIKE = np.zeros(256, dtype=bool)
WORDLIKE[48:58] = WORDLIKE[97:123] = WORDLIKE[128:] = True

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about `size` bytes: the first row,
    the bytes of the run, and where each text begins in them. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, a run of bytes that `inside` marks, and the number
    of words before each text. Words end where their text ends."""
    marked = inside[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.empty_like(marked)
    before[:1] = False
    before[1:] = marked[:-1]
    after = np.empty_like(marked)
    after[-1:] = False
    after[:-1] = marked[1:]
    starts = np.flatnonzero(marked & (~before | first[:-1]))
    ends = np.flatnonzero(marked & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse."""
    up, down = (np.full(size, x % (1 << 64), dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads each hash's bits over all 64."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of `values`: bytes, or hashes of words. Equal content
    hashes alike wherever it stands."""
    size = 1 << max(12, int(len(values)).bit_length())
    up, down = _powers(size)
    terms = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((_VALUES[values] if values.dtype == np.uint8 else values) * up[: len(values)], out=terms[1:])
    return mix((terms[ends] - terms[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, edges: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the bytes from each edge to the one `width` edges later."""
    hashes = np.empty(max(len(edges) - width, 0), np.uint64)
    # Short steps stay in the processor's cache.
    for at in range(0, len(hashes), STEP):
        own = edges[at : at + STEP + width]
        part = data[own[0] : own[-1]]
        up, down = _powers(1 << max(15, int(len(part)).bit_length()))
        terms = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=terms[1:])
        own = own - own[0]
        terms = terms[own]
        found = (terms[width:] - terms[:-width]) * down[own[:-width]]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        hashes[at : at + STEP] = found
    return hashes


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
