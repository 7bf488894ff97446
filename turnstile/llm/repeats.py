"""Cuts from each document the passages that also stand in an earlier one.

Passages of LENGTH bytes that are equal contain the same anchor, the least of their short
substrings by hash, at the same place. Tasks therefore get all surroundings of an anchor,
laid out with the anchor in the same columns, and build a positional
Burrows-Wheeler index over them: column by column, rows stay sorted by what precedes the
column, and only the ends of runs of equal bytes need comparing anew. The index gives each
row's matching statistics, hence the rows that share LENGTH bytes up to a column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from turnstile.llm.spans import ranges, span_hashes, text_slices
from turnstile.sources.store import checkpoint_root

#: Bytes of a passage, and of an anchor.
LENGTH, ANCHOR = 50, 16

#: Bytes on either side of an anchor that a passage around it can reach, and of both with it.
REACH = LENGTH - ANCHOR
WIDTH = LENGTH + REACH


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all passages that lie within a text, and their hashes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, at, at + ANCHOR)
    # The least hash, and of equals the first, in each window of REACH + 1 places.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reached = 1
    while 2 * reached <= REACH + 1:
        least = np.minimum(least[:-reached], least[reached:])
        reached *= 2
    rest = REACH + 1 - reached
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    whole = np.zeros(len(data) + 1, np.int64)
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - LENGTH + 1, -1)
    places = np.unique(least[np.cumsum(whole)[: len(least)] > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, hashes[places]


class RunIndex:
    """Positional Burrows-Wheeler index of equally long rows of bytes, read column by column.

    `order` has the rows sorted by the bytes before the column, from right to left.
    `since[i]` is the column from which row i of that order equals the one before it, so
    that column - since is the matching statistic of the two."""

    def __init__(self, rows: np.ndarray):
        self.columns = np.ascontiguousarray(rows.T)
        self.order = np.arange(len(rows))
        self.since = np.zeros(len(rows), np.int64)
        self.column = 0

    def read(self) -> None:
        """Moves on by a column. Rows of a run of equal bytes stay neighbours and keep
        their statistic; a run's first row meets the last row of the run of that byte before."""
        symbols = self.columns[self.column][self.order]
        moved = np.argsort(symbols, kind="stable")
        since = self.since[moved]
        heads = np.flatnonzero(np.diff(moved) != 1) + 1
        joined = heads[symbols[moved[heads]] == symbols[moved[heads - 1]]]
        if len(joined):
            # The statistic across the rows between two runs is their least one.
            bounds = np.stack([moved[joined - 1] + 1, moved[joined] + 1], axis=1).ravel()
            since[joined] = np.maximum.reduceat(np.append(self.since, 0), bounds)[::2]
        self.column += 1
        since[:1] = self.column
        since[heads[symbols[moved[heads]] != symbols[moved[heads - 1]]]] = self.column
        ends = np.flatnonzero(np.diff(symbols[moved].astype(np.int16))) + 1
        since[ends] = self.column
        self.order, self.since = self.order[moved], since

    def first_owner(self, owners: np.ndarray, length: int) -> np.ndarray:
        """For each row, the least owner of rows equal to it in the last `length` columns."""
        heads = np.flatnonzero(self.since > self.column - length)
        least = np.minimum.reduceat(owners[self.order], heads)
        found = np.empty_like(owners)
        found[self.order] = np.repeat(least, np.diff(np.append(heads, len(owners))))
        return found


def repeated(rows: np.ndarray, owners: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of columns that passages cover which a row of a smaller owner has too: the
    row, the first column and the column after the last. `first` and `last` bound the
    columns that belong to a row's text."""
    index, found = RunIndex(rows), []
    running, began = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
    for column in range(1, WIDTH + 2):
        start = column - LENGTH
        again = np.zeros(len(rows), bool)
        if column <= WIDTH:
            index.read()
            if start >= 0:
                again = (index.first_owner(owners, LENGTH) < owners) & (first <= start) & (last >= column)
        ended = np.flatnonzero(running & ~again)
        found.append(np.stack([ended, began[ended], np.full(len(ended), column - 1)]))
        began[again & ~running] = start
        running = again
    return tuple(np.concatenate(found, axis=1))


def _spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal runs."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > stops[:-1]
    heads = np.flatnonzero(new)
    return starts[heads], stops[np.append(heads[1:], len(starts)) - 1] if len(heads) else stops


def _parts(hashes: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Positions of hashes by the part they belong to."""
    part = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, begin = np.unique(part[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, begin[1:]), strict=True)) if len(found) else []


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text, by the id in the first column, no earlier row of the task has."""
    seen = set()
    for batch in batches:
        ids, rows = np.unique(batch.column(0).to_numpy(), return_index=True)
        ids = ids.tolist()
        rows = np.sort(rows[np.array([i not in seen for i in ids], bool)])
        seen.update(ids)
        yield batch if len(rows) == len(batch) else batch.take(pa.array(rows))


def _list(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """`text_id` of each distinct text that holds passages of texts with a smaller
    `doc_id`, and the `starts` and `stops` of the maximal runs of such bytes.

    `docs` has doc_id, text_id (equal for equal texts) and text; of equal texts the one
    with the smallest doc_id counts. A task passes on each text once, and what several
    tasks found in the same text is merged, so copies don't add up."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = docs.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(batches):
            for row, data, offsets in text_slices(batch.column(1)):
                places, hashes = anchors(data, offsets)
                owner = np.searchsorted(offsets, places, "right") - 1
                ids = batch.column(0).to_numpy()[row:]
                rows = [{"part": p, "ids": ids[(u := np.unique(owner[k], return_counts=True))[0]], "counts": u[1], "places": (places - offsets[owner])[k], "anchors": hashes[k].astype(np.uint32).view(np.int32)} for p, k in ((p, np.sort(k)) for p, k in _parts(hashes, parts))]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())), ("anchors", pa.list_(pa.int32()))]))

    def shared(table: pa.Table) -> pa.Table:
        """Anchors that two different texts have, each place once."""
        texts = np.repeat(_list(table, "ids"), _list(table, "counts"))
        keys, places = _list(table, "anchors"), _list(table, "places")
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        several = np.minimum.reduceat(texts[order], heads) != np.maximum.reduceat(texts[order], heads)
        kept = order[np.repeat(several, np.diff(np.append(heads, len(keys))))]
        texts, places = texts[kept], places[kept]
        order = np.lexsort((places, texts))
        texts, places = texts[order], places[order]
        new = np.append(True, (texts[1:] != texts[:-1]) | (places[1:] != places[:-1]))[: len(texts)]
        return by_text(texts[new], places[new])

    def by_text(texts: np.ndarray, places: np.ndarray) -> pa.Table:
        """Places in lists for the texts of each part, so that a part is one row."""
        part = (texts.view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((texts, part))
        texts, places, part = texts[order], places[order], part[order]
        new = np.flatnonzero(np.diff(part, prepend=-1))
        heads = np.flatnonzero(np.append(True, texts[1:] != texts[:-1])) if len(texts) else new
        counts = np.diff(np.append(heads, len(texts)))
        per_text, per_place = (np.append(np.searchsorted(x, new), len(x)).astype(np.int32) for x in (heads, np.arange(len(texts))))
        columns = {"ids": (per_text, texts[heads]), "counts": (per_text, counts.astype(np.int32)), "places": (per_place, places.astype(np.int32))}
        return pa.table({"part": part[new].astype(np.int32), **{c: pa.ListArray.from_arrays(*x) for c, x in columns.items()}})

    def gather(table: pa.Table) -> pa.Table:
        """All shared places of each text."""
        texts, places = np.repeat(_list(table, "ids"), _list(table, "counts")), _list(table, "places")
        order = np.argsort(texts, kind="stable")
        ids, begin = np.unique(texts[order], return_index=True)
        return pa.table({"text_id": ids, "places": pa.ListArray.from_arrays(np.append(begin, len(order)).astype(np.int32), places[order])})

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(batches):
            for row, data, offsets in text_slices(batch.column(2)):
                lists = batch.column(3).slice(row, len(offsets) - 1)
                places, owner = lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
                at = places + offsets[owner]
                hashes = span_hashes(data, at, at + ANCHOR)
                padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(REACH, np.uint8)])
                ids, docs_, sizes = batch.column(0).to_numpy()[row:], batch.column(1).to_numpy()[row:], np.diff(offsets)
                rows = [{"part": p, "rows": pa.compress(padded[at[k][:, None] + np.arange(WIDTH)].tobytes(), "zstd", asbytes=True), "ids": ids[owner[k]], "docs": docs_[owner[k]], "places": places[k], "sizes": sizes[owner[k]]} for p, k in _parts(hashes, parts)]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int32()), ("rows", pa.binary()), *((c, pa.list_(pa.int64())) for c in ("ids", "docs", "places", "sizes"))]))

    def match(table: pa.Table) -> pa.Table:
        sizes = [len(x) * WIDTH for x in table.column("ids")]
        rows = b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(table.column("rows").to_pylist(), sizes, strict=True))
        rows = np.frombuffer(rows, np.uint8).reshape(-1, WIDTH)
        ids, owners, places, sizes = (_list(table, c) for c in ("ids", "docs", "places", "sizes"))
        begin = places - REACH
        row, start, stop = repeated(rows, owners, np.maximum(-begin, 0), np.minimum(sizes - begin, WIDTH))
        return pa.table({"text_id": ids[row], "start": begin[row] + start, "stop": begin[row] + stop})

    found = docs.select("text_id", "text").mapInArrow(find, "part int, ids array<long>, counts array<int>, places array<int>, anchors array<int>")
    places = found.groupBy("part").applyInArrow(shared, "part int, ids array<long>, counts array<int>, places array<int>")
    places = places.groupBy("part").applyInArrow(gather, "text_id long, places array<int>").join(first, "text_id")
    around = docs.join(places, ["doc_id", "text_id"]).select("text_id", "doc_id", "text", "places")
    around = around.mapInArrow(surround, "part int, rows binary, ids array<long>, docs array<long>, places array<long>, sizes array<long>")
    spans = around.groupBy("part").applyInArrow(match, "text_id long, start long, stop long")
    return spans.groupBy("text_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with the bytes that stay, `kept`, the text's length `n_bytes`,
    and the `starts` and `stops` of what was removed.

    A byte goes if a passage of LENGTH bytes around it also stands in a document with a
    smaller doc_id. Passages never cross documents and are judged on the whole texts.
    Null texts count as empty. Rows without a doc_id come after all others and don't
    affect each other; rows of equal doc_id neither. Equal rows give equal results. Needs
    a shared checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    last = (1 << 63) - 1
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("text_id", F.xxhash64("text"))
    spans = repeated_passages(source)
    # Copies of a text go as a whole; what the first of them loses is in `spans`.
    ids = source.select("doc_id", "text_id").distinct()
    first = ids.groupBy("text_id").agg(F.min("doc_id").alias("first"))
    fate = ids.join(first, "text_id").withColumn("copy", F.col("doc_id") > F.col("first"))
    fate = fate.join(spans.withColumn("copy", F.lit(False)), ["text_id", "copy"], "left").filter("copy or starts is not null").drop("first")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, all_starts, all_stops = [], [], [], []
            for text, copy, starts, stops in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3, 4)), strict=True):
                data = text.encode()
                if copy:
                    starts, stops = ([0], [len(data)]) if len(data) >= LENGTH else ([], [])
                elif starts:
                    starts, stops = (x.tolist() for x in _spans(np.array(starts), np.array(stops)))
                else:
                    starts, stops = [], []
                kept.append(b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)], strict=True)))
                sizes.append(len(data))
                all_starts.append(starts)
                all_stops.append(stops)
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(all_starts, lists), pa.array(all_stops, lists)], names=["doc_id", "kept", "n_bytes", "starts", "stops"])

    found = source.join(fate, ["doc_id", "text_id"], "left").select(F.when(F.col("doc_id") != last, F.col("doc_id")).alias("doc_id"), "text", "copy", "starts", "stops")
    return found.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, starts array<long>, stops array<long>")
