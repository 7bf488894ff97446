"""Connected components of graphs that are spread over a cluster, and of groups of similar
sets whose likeness must be checked pair by pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from turnstile.llm.count_tree import CountTree, coordinates, may_be_similar
from turnstile.sources.store import checkpoint_root

#: Rounds in which one member of each group is compared with the others.
STAR_ROUNDS = 2

#: Items of a group that are compared in one task; larger groups are cut into blocks.
BLOCK = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """(item, component) for every item of `edges` (a, b): the smallest item reachable.

    Distributed union-find: in turns, every item's larger and smaller neighbours are hung
    on its smallest neighbour, until all items hang on their root. The rounds needed grow
    with the logarithm of the number of items."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        root = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        larger = both.join(root, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.filter("a > b").distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a > b")
        edges = smaller.union(root).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, item) in order: each item once for each key that it shares with others."""
    # The last pair waits for what follows; `joined` tells that its key had an item before.
    key = item = np.zeros(0, np.int64)
    joined = False
    for batch in _ended(batches):
        if batch is not None:
            key, item = (np.concatenate([x, batch.column(c).to_numpy()]) for c, x in (("key", key), ("item", item)))
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (item[1:] != item[:-1])
            key, item = key[new], item[new]
        same = np.concatenate([[joined], key[1:] == key[:-1], [False]])
        keep = (same[:-1] | same[1:])[: len(key)]
        if batch is not None:
            keep[-1], joined = False, bool(same[-2])
        yield pa.RecordBatch.from_pydict({"key": key[keep], "item": item[keep]})
        key, item = key[-1:], item[-1:]


def _near_leader(percent: int):
    """A task that keeps rows (a, b, point, other) whose points allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = may_be_similar(coordinates(batch.column(2)), coordinates(batch.column(3)), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _near_in_cell(percent: int):
    """A task that takes rows (key, cell, side, item, component, point) in order of key and
    cell, and gives the pairs of each cell that lie in different components and whose
    points allow the similarity. With sides 0 and 1, only pairs across them count."""

    def pairs(cell: pa.Table) -> np.ndarray:
        item, component, side = (cell.column(c).to_numpy() for c in ("item", "component", "side"))
        if component.min() == component.max():
            return np.zeros((0, 2), np.int64)
        points = coordinates(cell.column("point"))
        crossed = side.min() != side.max()
        within, asking = (np.flatnonzero(side == s) if crossed else np.arange(len(item)) for s in (0, 1))
        tree, found = CountTree(points[within]), []
        for k in asking.tolist():
            near = within[tree.search(points[k], percent)]
            near = near[component[near] != component[k]]
            if not crossed:
                near = near[near > k]
            found.append(np.stack([np.minimum(item[near], item[k]), np.maximum(item[near], item[k])], axis=1))
        return np.concatenate(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _ended(batches):
            if batch is not None:
                rest = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if rest is None:
                return
            key, cell = rest.column("key").to_numpy(), rest.column("cell").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(key) != 0) | (np.diff(cell) != 0)) + 1, [len(key)]])
            # The last cell may go on in the next batch.
            whole = cuts if batch is None else cuts[:-1]
            found = [pairs(rest.slice(s, e - s)) for s, e in zip(whole[:-1].tolist(), whole[1:].tolist(), strict=True)]
            rest = rest.slice(int(whole[-1]))
            if found:
                found = np.unique(np.concatenate(found), axis=0)
                yield pa.RecordBatch.from_pydict({"a": found[:, 0].copy(), "b": found[:, 1].copy()})

    return run


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches with rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def linked_components(keys: DataFrame, points: Callable[[DataFrame], DataFrame], linked: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(item, component) for sets that link with others. Two sets can link only if they
    share a key in `keys` (key, item) and their points allow the Jaccard percentage.
    `points` gives (item, point) for a frame of items; `linked` takes pairs (a, b) and
    keeps those that link.

    In each round, the most central set of a group, that with most company in all its
    groups, is compared with the others. That joins nearly all copies of one text without
    pairing them. A tree over the points of each group then finds the pairs that are left,
    between different components, so no link is lost."""
    checkpoint_root(keys.sparkSession)
    # Most keys have one item, so they are dealt out as they come, once.
    members = keys.select("key", "item").repartition("key").sortWithinPartitions("key", "item").mapInArrow(_shared, "key long, item long").checkpoint()
    company = members.groupBy("key").agg(F.count("*").alias("n"))
    weight = members.join(company, "key").groupBy("item").agg(F.sum("n").alias("weight")).checkpoint()
    places = weight.join(points(weight.select("item")), "item").checkpoint()
    links = tried = components = None
    for last in [False] * STAR_ROUNDS + [True]:
        if components is None:
            placed = places.withColumn("component", F.col("item"))
        else:
            placed = places.join(components, "item", "left").withColumn("component", F.coalesce("component", "item"))
        if tried is not None and not last:
            # Leaders have met their whole group; the next round is led by others.
            led = tried.select(F.col("leader").alias("item")).distinct().withColumn("led", F.lit(True))
            placed = placed.join(led, "item", "left").withColumn("weight", F.when(F.col("led"), 0).otherwise(F.col("weight"))).drop("led")
        state = members.join(placed.select("item", "component", "weight"), "item")
        open_ = state.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.max(F.struct("weight", "item", "component")).alias("top"), F.count("*").alias("n")).filter("x != y")
        point = places.select("item", "point")
        if last:
            # Blocks of a group meet in pairs, each pair in a cell of its own.
            open_ = open_.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
            left = state.join(open_, "key").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
            left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            left = left.select("key", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("cell"), (F.col("own") > F.col("other")).cast("int").alias("side"), "item", "component")
            pairs = left.join(point, "item").select("key", "cell", "side", "item", "component", "point")
            pairs = pairs.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(_near_in_cell(percent), "a long, b long")
            pairs = pairs.distinct()
        else:
            pairs = state.join(open_.select("key", "top"), "key").filter("component != top.component").select("item", F.col("top.item").alias("leader")).distinct()
            pairs = pairs.join(point, "item").join(point.select(F.col("item").alias("leader"), F.col("point").alias("other")), "leader")
            pairs = pairs.selectExpr("item as a", "leader as b", "point", "other").mapInArrow(_near_leader(percent), "a long, b long")
        pairs = pairs.checkpoint()
        if pairs.isEmpty():
            continue
        if not last:
            tried = pairs.select(F.col("b").alias("leader")) if tried is None else tried.union(pairs.select(F.col("b").alias("leader")))
        found = linked(pairs).select("a", "b").checkpoint()
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        components = connected_components(links)
    return members.select("item", F.col("item").alias("component")).limit(0) if components is None else components
