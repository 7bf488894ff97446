"""Approximate search for the vectors with the highest inner products.

Every vector is described by its nearest pivots, in order. Each segment of the index posts
its vectors in an inverted file: one list for each pivot, with the vectors that have it
among their nearest and its rank there. Vectors that see the pivots in nearly the same order as
a query are likely near it; the most promising are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from turnstile.llm.spans import ranges
from turnstile.sources.store import checkpoint_root

#: Pivots, and how many of its nearest describe a vector.
PIVOTS, NEAREST = 256, 64

#: Vectors from which the pivots are learned, at most, and the rounds of learning.
SAMPLE_ROWS, LEARNING_ROUNDS = 8192, 8

#: Vectors in a segment, and the queries that meet it in one piece.
SEGMENT_ROWS, QUERY_ROWS = 8192, 1024

#: Of a segment's vectors, one in RERANKED is compared exactly with a query, but RERANKED_LEAST at least.
RERANKED, RERANKED_LEAST = 6, 512

PACKED = "ids binary, vectors binary"


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots, and the packed vectors with their inverted files. Vectors have `width`
    components and one more that gives them all the same length, `reach`."""

    pivots: Broadcast
    segments: DataFrame
    width: int
    reach: float


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can take part, in double precision."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return rows.filter(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))


def _packed(width: int, rows: int):
    """A task that packs `rows` vectors at a time: int64 ids, and float64 values by row.
    Shorter vectors end in zeros, longer ones are cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, width))
        for batch in (*batches, None):
            if batch is not None:
                lists = batch.column(1)
                sizes, whole = lists.value_lengths().to_numpy(), np.zeros((len(lists), width))
                at = ranges(np.zeros(len(sizes), np.int64), sizes)
                row, values = np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy()
                whole[row[at < width], at[at < width]] = values[at < width]
                ids, vectors = np.concatenate([ids, batch.column(0).to_numpy()]), np.concatenate([vectors, whole])
            while len(ids) >= rows or (batch is None and len(ids)):
                yield pa.RecordBatch.from_pydict({"ids": [ids[:rows].tobytes()], "vectors": [vectors[:rows].tobytes()]})
                ids, vectors = ids[rows:], vectors[rows:]

    return run


def _levelled(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with one more component, so that all are `reach` long. Among such
    vectors, the highest inner product is also the nearest."""
    return np.append(vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1, keepdims=True), 0)), axis=1)


def learn_pivots(sample: np.ndarray) -> np.ndarray:
    """Centres of the sample's clusters, all of length 1."""
    random = np.random.default_rng(7)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    pivots = sample[random.permutation(len(sample))[:PIVOTS]]
    for _ in range(LEARNING_ROUNDS):
        nearest, sums = (sample @ pivots.T).argmax(axis=1), np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), pivots)
    return pivots


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, in order."""
    near, n = vectors @ pivots.T, min(NEAREST, len(pivots))
    return np.argsort(-near, axis=1, kind="stable")[:, :n]


def inverted_file(order: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pivot, the vectors that have it among their nearest, by its rank there:
    the list's start, the vectors and the ranks."""
    rank = np.broadcast_to(np.arange(order.shape[1]), order.shape).ravel()
    vector = np.repeat(np.arange(len(order)), order.shape[1])
    by_pivot = np.lexsort((rank, order.ravel()))
    return np.searchsorted(order.ravel()[by_pivot], np.arange(pivots + 1)), vector[by_pivot], rank[by_pivot]


def closeness(query: np.ndarray, posted: tuple[np.ndarray, np.ndarray, np.ndarray], vectors: int) -> np.ndarray:
    """How far each vector's footrule distance to the query stays below the greatest one.
    The distance adds up the differences of each pivot's ranks; a pivot that isn't among
    the nearest ranks after them. Only lists of the query's own pivots are read."""
    (starts, vector, rank), found = posted, np.zeros(vectors, np.int64)
    for own, pivot in enumerate(query.tolist()):
        own_list = slice(starts[pivot], starts[pivot + 1])
        found[vector[own_list]] += len(query) - np.maximum(rank[own_list], own)
    return found


def build_index(vectors: DataFrame) -> PermutationIndex:
    """Indexes every usable row of `vectors` (vec_id, embedding). The pivots are learned from
    SAMPLE_ROWS rows at most, chosen by a hash of their ids. Needs a shared checkpoint
    folder."""
    spark, rows = vectors.sparkSession, _usable(vectors)
    checkpoint_root(spark)
    size = F.aggregate("embedding", F.lit(0.0), lambda n, x: n + x * x)
    width, reach = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1)), F.coalesce(F.sqrt(F.max(size)), F.lit(1.0))).first()
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).coalesce(1).mapInArrow(_packed(width, SAMPLE_ROWS), PACKED).collect()
    sample = np.concatenate([np.frombuffer(r["vectors"]).reshape(-1, width) for r in chosen] or [np.ones((1, width))])
    pivots = spark.sparkContext.broadcast(learn_pivots(_levelled(sample, reach)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                order = nearest_pivots(_levelled(np.frombuffer(row["vectors"]).reshape(-1, width), reach), pivots.value)
                starts, vector, rank = inverted_file(order, len(pivots.value))
                posted = {"starts": starts.astype(np.int64), "posted": vector.astype(np.int32), "ranks": rank.astype(np.int16)}
                yield pa.RecordBatch.from_pylist([row | {name: values.tobytes() for name, values in posted.items()}])

    segments = rows.mapInArrow(_packed(width, SEGMENT_ROWS), PACKED).mapInArrow(post, f"{PACKED}, starts binary, posted binary, ranks binary")
    return PermutationIndex(pivots, segments.checkpoint(), width, reach)


def search(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    """The `k` nearest rows found for each row of `queries` (vec_id, embedding): query_id,
    rank from 1, vec_id, and score, the inner product in double precision.

    Null vectors, vectors of zeros only, and those with null or non-finite components take
    no part; missing last components count as zero. A query never meets rows with its own
    id; if its id is repeated, the rows answer together. Equal scores rank by vec_id; rows
    that repeat an id and score count once. Fewer candidates give fewer rows, an empty table none."""
    pivots, width, reach = index.pivots, index.width, index.reach

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors, asked = (np.frombuffer(row[c]).reshape(-1, width) for c in ("vectors", "queries"))
                posted = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["posted"], np.int32), np.frombuffer(row["ranks"], np.int16)
                # Whatever the length of a query, it lies level with the pivots' first components.
                order = nearest_pivots(np.append(asked, np.zeros((len(asked), 1)), axis=1), pivots.value)
                reranked, found = max(RERANKED_LEAST, k, len(ids) // RERANKED), []
                for q, query in enumerate(asked):
                    near = closeness(order[q], posted, len(ids))
                    near[ids == query_ids[q]] = -1
                    best = np.argpartition(-near, reranked - 1)[:reranked] if len(ids) > reranked else np.arange(len(ids))
                    best = best[near[best] >= 0]
                    score = (vectors[best] * query).sum(axis=1)
                    top = np.lexsort((ids[best], -score))[:k]
                    found.append((np.full(len(top), query_ids[q]), ids[best[top]], score[top]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    # Every part of the segments meets every block of queries.
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _usable(queries).mapInArrow(_packed(width, QUERY_ROWS), PACKED).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    segments = index.segments.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    found = segments.join(asked, "part").mapInArrow(answer, "query_id long, vec_id long, score double").dropDuplicates()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
