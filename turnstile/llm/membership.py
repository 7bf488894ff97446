"""A small filter that lets tasks drop most rows that a join would drop anyway, before
they are shuffled. Its size is fixed; what passes it still has to be joined."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from turnstile.llm.spans import mix

#: Bits of the filter, 4 MB in all, and the blocks they are put together in.
BITS, BLOCKS = 1 << 25, 32


def _places(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(BITS)).astype(np.int64)


def member_filter(ids: DataFrame) -> Broadcast:
    """The filter for a frame of one long column without nulls."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(BITS // 8, np.uint8)
        for batch in batches:
            at = _places(batch.column(0).to_numpy())
            np.bitwise_or.at(marked, at >> 3, (128 >> (at & 7)).astype(np.uint8))
        for k, block in enumerate(np.split(marked, BLOCKS)):
            if block.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "bits": [block.tobytes()]})

    def join(table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in table.column("bits").to_pylist()])
        return pa.table({"block": table.column("block")[:1], "bits": [bits.tobytes()]})

    schema, found = "block int, bits binary", np.zeros((BLOCKS, BITS // BLOCKS // 8), np.uint8)
    for row in ids.mapInArrow(mark, schema).groupBy("block").applyInArrow(join, schema).toLocalIterator():
        found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return ids.sparkSession.sparkContext.broadcast(found.ravel())


def may_belong(bits: Broadcast, ids: np.ndarray) -> np.ndarray:
    """False only for ids that aren't in the filter."""
    at = _places(ids)
    return (bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
