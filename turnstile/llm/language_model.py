"""Log-probabilities of texts under a hashed maximum-entropy language model.

The chance of a token is that of its class, given the tokens before it, times that of the
token within its class. Both follow a softmax over the same kinds of features: each of the
last two tokens, and both as a pair. Features are hashed to the rows of a table
that has a weight for every class, or for every token with a slot of its own in a class.
Tokens without one share a slot and are told apart by counts.

Tasks train the table by gradient steps over their own texts. What they learned about a row
is then averaged, by how often each of them met it. The table grows with the fourth root of
the number of tokens, so that every task can hold it: 32 MB for a gigabyte of text, half a GB for
100 TB. The counts of tokens grow with the texts and stay spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from turnstile.llm.spans import LOWER, VISIBLE, mix, span_hashes, text_slices, word_spans
from turnstile.sources.store import checkpoint_root

#: Hash of the token that ends every text.
END = np.uint64(1)

#: Tokens that make up more than this share of all are frequent; there are fewer than its inverse.
FREQUENT = 1 / 20_000

#: Classes of tokens by their last two bytes, and slots in each; the last is for tokens without their own.
CLASSES = SLOTS = 32

#: How many tokens back each feature of a single token looks.
BACK = (1, 2)

#: Rows of the table for each unit of the fourth root of the number of tokens.
ROWS = 1600

#: Rows that are averaged in one group.
RANGE = 64

#: Tokens in a batch of the model, and size of the gradient steps.
BATCH, RATE = 4096, 0.4

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of each text with its end, their last two bytes, and the number
    of tokens before each text."""
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets, VISIBLE)
    stops = before[1:] + np.arange(len(before) - 1)
    hashes, endings = np.full(len(starts) + len(stops), END), np.zeros(len(starts) + len(stops), np.int64)
    inside = np.ones(len(hashes), bool)
    inside[stops] = False
    hashes[inside] = span_hashes(data, starts, ends)
    endings[inside] = data[ends - 1].astype(np.int64) * 256 + np.where(ends - starts > 1, data[ends - 2], 0)
    return hashes, endings, before + np.arange(len(before))


def classes_of(endings: np.ndarray) -> np.ndarray:
    """The class of tokens with these last two bytes."""
    return endings * 40_503 % 65_521 % CLASSES


class Vocabulary:
    """Counts of frequent tokens, and totals over all tokens by class."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, classes: np.ndarray, totals: np.ndarray, distinct: int):
        """`totals` has the tokens of each class, and those seen once."""
        order = np.argsort(frequent)
        self.frequent, self.counts = frequent[order], counts[order]
        self.size, self.distinct = int(totals[0].sum()), distinct
        # The most frequent tokens of each class have slots of their own.
        classes, self.slots = classes[order], np.full(len(order), SLOTS - 1)
        ranked = np.lexsort((self.frequent, -self.counts, classes))
        place = np.arange(len(order)) - np.searchsorted(classes[ranked], classes[ranked])
        own = ranked[place < SLOTS - 1]
        self.slots[own] = place[place < SLOTS - 1]
        shares = np.zeros((CLASSES, SLOTS))
        shares[classes[own], self.slots[own]] = self.counts[own]
        rest = totals[0] - shares.sum(axis=1)
        shares[:, -1] = rest + 0.5
        #: Where both softmaxes start: the shares of classes, and of slots in each.
        self.start = np.log((totals[0] + 0.5) / (self.size + 0.5 * CLASSES)).astype(np.float32)
        self.inner = np.log(np.maximum(shares / shares.sum(axis=1, keepdims=True), 1e-30)).astype(np.float32)
        # The chance of a token never seen in its class is that of one seen once.
        self.rest = np.maximum(rest, 1.0)
        self.unseen = np.where(rest > 0, np.clip((totals[1] + 0.5) / (self.rest + 1), 1e-9, 0.5), 1.0)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not frequent) and slot of each token."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), SLOTS - 1)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        known = self.frequent[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.slots[at], SLOTS - 1)

    def within(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 chance of tokens among those of their class without a slot of their own."""
        unseen = self.unseen[classes]
        return np.log10(np.where(counts > 0, np.maximum(counts, 1) * np.maximum(1 - unseen, 1e-9) / self.rest[classes], unseen))

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 chance of tokens by smoothed counts alone."""
        return np.log10((counts + 0.5) / (self.size + 0.5 * (self.distinct + 1)))


def features(hashes: np.ndarray, endings: np.ndarray, usual: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of what stands before each token of its text, a row for each kind of feature.
    Alone, tokens that aren't `usual` count by their last two bytes."""
    place = np.arange(len(hashes)) - np.repeat(before[:-1], np.diff(before))
    names = np.where(usual, hashes, endings.astype(np.uint64) + np.uint64(2))
    alone = [np.where(place >= n, np.roll(names, n), np.uint64(0)) for n in BACK]
    one, two = (np.where(place >= n, np.roll(hashes, n), np.uint64(0)) for n in (1, 2))
    kinds = np.arange(1, len(BACK) + 2, dtype=np.uint64)[:, None] * _SPREAD
    return mix(np.stack([*alone, one * _SPREAD + two]) + kinds)


class MaximumEntropy:
    """Softmax over classes, then over the slots of a class, with weights for hashed features."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights
        #: How often training met each row, and the squares of the steps of each cell.
        self.met, self.squares = np.zeros(len(weights), np.float32), np.ones(weights.size, np.float32)
        self.random = np.random.default_rng(0)

    def chances(self, found: np.ndarray, classes: np.ndarray, slots: np.ndarray, train: bool = False) -> np.ndarray:
        """Natural logarithm of the chance of each token's class and slot, given its
        features. In training, a gradient step follows each batch."""
        chances, last = np.zeros(len(classes)), np.uint64(len(self.weights) - 1)
        for at in range(0, len(classes), BATCH):
            own, inner, kinds = classes[at : at + BATCH], slots[at : at + BATCH], found[:, at : at + BATCH]
            chances[at : at + BATCH] = self._softmax(self.vocabulary.start, (kinds & last).astype(np.int64), own, train)
            kinds = mix(kinds + (own.astype(np.uint64) + np.uint64(1)) * _SPREAD)
            chances[at : at + BATCH] += self._softmax(self.vocabulary.inner[own], (kinds & last).astype(np.int64), inner, train)
        return chances

    def _softmax(self, start: np.ndarray, rows: np.ndarray, own: np.ndarray, train: bool) -> np.ndarray:
        scores = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            scores += self.weights.take(row, axis=0)
        scores += start
        scores -= scores.max(axis=1, keepdims=True)
        each = np.arange(len(own))
        top = scores[each, own]
        np.exp(scores, out=scores)
        total = scores.sum(axis=1)
        if train:
            self._learn(rows, scores, own, 1 - np.exp(top) / total)
        return top - np.log(total)

    def _learn(self, rows: np.ndarray, chances: np.ndarray, own: np.ndarray, lacking: np.ndarray) -> None:
        """A gradient step. The column that came is raised by what it lacks to certainty, and
        one of the others, drawn by their chances, is lowered by as much: on average that is
        the full gradient, but two cells change instead of all. Those that moved much move less."""
        size = chances.shape[1]
        chances[np.arange(len(own)), own] = 0
        sums = np.cumsum(chances, axis=1, out=chances)
        drawn = (sums > (self.random.random(len(own), np.float32) * sums[:, -1])[:, None]).argmax(axis=1)
        cells = np.concatenate([rows * size + own, rows * size + drawn], axis=1).ravel()
        steps = np.tile(np.concatenate([lacking, -lacking]), len(rows)).astype(np.float32)
        np.add.at(self.squares, cells, steps * steps)
        np.add.at(self.weights.ravel(), cells, np.float32(RATE) * steps / np.sqrt(self.squares.take(cells)))
        np.add.at(self.met, rows.ravel(), np.float32(1))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(batch, first row, bytes, offsets) of every slice of texts, the last column."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
            yield batch, first, data, offsets


def _vocabulary(texts: DataFrame, parts: int) -> Vocabulary:
    """Counts tokens over all of `texts`. Tasks sum up a batch before tokens are dealt out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(data, offsets)[:2] for _, _, data, offsets in _texts([batch])]
            if not found:
                continue
            hashes, endings = (np.concatenate(x) for x in zip(*found, strict=True))
            hashes, one, counts = np.unique(hashes, return_index=True, return_counts=True)
            classes = classes_of(endings[one])
            part = (hashes % np.uint64(parts)).astype(np.int64)
            for p in np.unique(part).tolist():
                k = part == p
                yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "hashes": [hashes[k].tobytes()], "classes": [classes[k].astype(np.uint8).tobytes()], "counts": [counts[k].astype(np.uint32).tobytes()]})

    def total(table: pa.Table) -> pa.Table:
        hashes, classes, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("hashes", np.uint64), ("classes", np.uint8), ("counts", np.uint32)))
        hashes, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        counts, classes = np.bincount(which, counts).astype(np.int64), classes[one].astype(np.int64)
        totals = np.stack([np.bincount(classes, counts, CLASSES), np.bincount(classes, counts == 1, CLASSES)]).astype(np.int64)
        top = np.argsort(-counts, kind="stable")[: int(1 / FREQUENT)]
        return pa.table({"distinct": [len(hashes)], "totals": [totals.tobytes()], "words": [np.stack([hashes[top].view(np.int64), counts[top], classes[top]]).tobytes()]})

    found = texts.mapInArrow(count, "part int, hashes binary, classes binary, counts binary").groupBy("part")
    found = found.applyInArrow(total, "distinct long, totals binary, words binary").checkpoint()
    totals, distinct = np.zeros((2, CLASSES), np.int64), 0
    for row in found.select("distinct", "totals").toLocalIterator():
        totals = totals + np.frombuffer(row["totals"], np.int64).reshape(2, CLASSES)
        distinct += row["distinct"]
    least = FREQUENT * totals[0].sum()

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(w, np.int64).reshape(3, -1) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"words": pa.array([w[:, w[1] > least].tobytes() for w in words], pa.binary())})

    words = [np.frombuffer(row["words"], np.int64).reshape(3, -1) for row in found.select("words").mapInArrow(frequent, "words binary").collect()]
    words = np.concatenate([np.zeros((3, 0), np.int64), *words], axis=1)
    return Vocabulary(words[0].view(np.uint64), words[1], words[2], totals, distinct)


def _train(texts: DataFrame, vocabulary) -> np.ndarray:
    """The table of weights, from all of `texts`.

    A task learns from at least a third as many tokens as the table has cells, so that what
    tasks send stays in proportion to the texts."""
    size = vocabulary.value.size
    rows = 1 << max(10, int(ROWS * size**0.25).bit_length())
    tasks = max(1, 3 * size // (rows * SLOTS))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaximumEntropy(vocabulary.value, np.zeros((rows, SLOTS), np.float32))
        for _, _, data, offsets in _texts(batches):
            hashes, endings, before = tokens(data, offsets)
            counts, slots = model.vocabulary.look_up(hashes)
            model.chances(features(hashes, endings, counts > 0, before), classes_of(endings), slots, train=True)
        for first in range(0, rows, RANGE):
            met = model.met[first : first + RANGE]
            if met.any():
                weights = model.weights[first : first + RANGE].astype(np.float16)
                yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int32()), "met": [met.tobytes()], "weights": [weights.tobytes()]})

    def average(table: pa.Table) -> pa.Table:
        total, met = np.zeros((RANGE, SLOTS), np.float32), np.zeros((RANGE, 1), np.float32)
        for times, weights in zip(table.column("met"), table.column("weights"), strict=True):
            times = np.frombuffer(times.as_py(), np.float32)[:, None]
            total += times * np.frombuffer(weights.as_py(), np.float16).reshape(RANGE, SLOTS)
            met += times
        return pa.table({"first": table.column("first")[:1], "weights": [(total / np.maximum(met, 1)).astype(np.float16).tobytes()]})

    learned = texts.coalesce(tasks).mapInArrow(descend, "first int, met binary, weights binary")
    weights = np.zeros((rows, SLOTS), np.float32)
    for row in learned.groupBy("first").applyInArrow(average, "first int, weights binary").collect():
        weights[row["first"] : row["first"] + RANGE] = np.frombuffer(row["weights"], np.float16).reshape(RANGE, SLOTS)
    return weights


RESULT = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, learn: Column) -> tuple[DataFrame, int]:
    """For each row of `docs` (doc_id, text): the tokens of its text, how many of them the
    learned texts have, and its log10 probability by counts alone and by the model. Also
    returns the number of tokens learned from.

    The model learns from all rows where `learn` holds. Tokens are what white space
    separates, with A-Z as a-z, and an end; null and empty texts are an end alone. A token
    that was never seen counts as the one event "unseen", in the model once per class.
    Repeated rows each give a row. Without rows to learn from, all tokens are unseen.
    Needs a shared checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.col("text").cast("string").alias("text")
    known = docs.filter(learn).select(text)
    vocabulary = context.broadcast(_vocabulary(known, parts))
    weights = context.broadcast(_train(known, vocabulary))
    fields = [("part", pa.int32()), ("group", pa.int64()), *((c, pa.binary()) for c in ("hashes", "texts", "classes", "counts", "sums"))]

    def record(part: int, group: int, **columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": [part], "group": [group], **{c: [columns[c].tobytes() if c in columns else None] for c, _ in fields[2:]}}, schema=pa.schema(fields))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text, and its rare tokens to look up, each once a text, together
        with how often they stand in learned texts."""
        words, group = vocabulary.value, TaskContext.get().partitionId() << 32
        model = MaximumEntropy(words, weights.value)
        for batch, first, data, offsets in _texts(batches):
            hashes, endings, before = tokens(data, offsets)
            counts, slots = words.look_up(hashes)
            sizes, usual, classes = np.diff(before), counts > 0, classes_of(endings)
            chances = model.chances(features(hashes, endings, usual, before), classes, slots) / np.log(10)
            chances += np.where(usual & (slots == SLOTS - 1), words.within(counts, classes), 0)
            text = np.repeat(np.arange(len(sizes)), sizes)

            def total(x: np.ndarray, text=text, size=len(sizes)) -> np.ndarray:
                return np.bincount(text, x, size)

            ids = batch.column(0).slice(first, len(sizes))
            sums = np.stack([total(usual), total(np.where(usual, words.base(counts), 0)), total(chances), sizes])
            head = np.concatenate([ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)])
            yield record(int(mix(np.array([group], np.uint64))[0] % np.uint64(parts)), group, sums=sums, hashes=head)
            rare = np.flatnonzero(~usual)
            learned = batch.column(1).slice(first, len(sizes)).to_numpy(zero_copy_only=False).astype(bool)
            order = rare[np.lexsort((text[rare], hashes[rare]))]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
            heads = np.flatnonzero(new)
            often = np.diff(np.append(heads, len(order)))
            order = order[heads]
            part = (hashes[order] % np.uint64(parts)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[by_part], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(bounds)).tolist():
                k = by_part[bounds[p] : bounds[p + 1]]
                where = text[order[k]]
                signed = np.where(learned[where], often[k], -often[k]).astype(np.int32)
                yield record(p, group, hashes=hashes[order[k]], texts=where.astype(np.int32), classes=classes[order[k]].astype(np.uint8), counts=signed)
            group += 1

    def look_up(table: pa.Table) -> pa.Table:
        """The rare tokens' counts, and their part of each text's sums."""
        words = vocabulary.value
        columns = {c: table.column(c).to_pylist() for c in table.column_names}
        heads = [k for k, s in enumerate(columns["sums"]) if s is not None]
        rest = [k for k, s in enumerate(columns["hashes"]) if s is not None and columns["sums"][k] is None]
        groups, sums, heads_ = [columns["group"][k] for k in heads], [columns["sums"][k] for k in heads], [columns["hashes"][k] for k in heads]
        if rest:
            hashes = np.frombuffer(b"".join(columns["hashes"][k] for k in rest), np.uint64)
            often = np.frombuffer(b"".join(columns["counts"][k] for k in rest), np.int32)
            _, which = np.unique(hashes, return_inverse=True)
            counts, at = np.bincount(which, np.maximum(often, 0)).astype(np.int64)[which], 0
            for k in rest:
                size = len(columns["counts"][k]) // 4
                text, classes = np.frombuffer(columns["texts"][k], np.int32), np.frombuffer(columns["classes"][k], np.uint8)
                c, n = counts[at : at + size], np.abs(often[at : at + size])
                at += size
                found, which = np.unique(text, return_inverse=True)
                part = np.stack([np.bincount(which, x) for x in ((c > 0) * n, words.base(c) * n, words.within(c, classes) * n)])
                groups.append(columns["group"][k])
                sums.append(np.concatenate([found.astype(float), part.ravel()]).tobytes())
                heads_.append(None)
        return pa.table({"group": pa.array(groups, pa.int64()), "head": pa.array(heads_, pa.binary()), "sums": pa.array(sums, pa.binary())})

    def join(table: pa.Table) -> pa.Table:
        """The sums of a slice of texts from all tasks."""
        heads, sums = table.column("head").to_pylist(), table.column("sums").to_pylist()
        own = next(k for k, h in enumerate(heads) if h)
        ids, valid = np.frombuffer(heads[own], np.int64).reshape(2, -1)
        total = np.frombuffer(sums[own]).reshape(4, -1).copy()
        for k, part in enumerate(sums):
            if k != own:
                part = np.frombuffer(part).reshape(4, -1)
                total[:3, part[0].astype(np.int64)] += part[1:]
        return pa.table({"doc_id": pa.array(ids, mask=valid == 0), "n_tokens": total[3].astype(np.int64), "n_known": total[0].astype(np.int64), "base_score": total[1], "score": total[2]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)), text)
    found = rows.mapInArrow(score, "part int, group long, hashes binary, texts binary, classes binary, counts binary, sums binary")
    found = found.groupBy("part").applyInArrow(look_up, "group long, head binary, sums binary")
    return found.groupBy("group").applyInArrow(join, RESULT), vocabulary.value.size
