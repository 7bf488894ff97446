"""Scores texts for toxicity with a weighted grammar over clauses.

A lexical step turns the words of a clause into symbols. Small transducers then follow
the symbols: one each for targets, negation and reported speech, which relabel the insult
or threat they govern. Their composition reads a clause once and gives its patterns, such
as "insult, aimed at someone, not negated". Stems of insults and the weight of every
pattern are learned from labelled texts.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled texts of each class, at most, from which the grammar is learned.
SAMPLE_ROWS = 4000

#: Toxic texts that a stem must occur in, their least share, and how much more often it
#: must be in toxic texts than in others to count as an insult.
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = 5, 0.02, 30

#: Fewest letters of a stem.
STEM_LETTERS = 4

#: Function words and verbs of English, German, French and Spanish, by symbol.
WORDS = {
    "target": "you your youre they he she du dich dir ihr euch sie tu toi te vous il elle ils usted ustedes eres ellos ella",
    "negation": "not never no none isnt arent nicht kein keine nie niemals pas jamais aucun aucune nunca ningún ninguna tampoco",
    "report": "said says wrote called quoted claims sagte schrieb nannte behauptet dit écrit appelé prétend dijo escribió llamó afirma",
    "threat": "kill hurt destroy beat töten schlagen vernichten tuer frapper détruire matar golpear destruir",
}
CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+")


class Transducer:
    """Reads symbols and writes one for each. An arc maps (state, symbol) to (state,
    symbol); without an arc, the state stays and the symbol passes."""

    def __init__(self, arcs: dict[tuple, tuple]):
        self.arcs = arcs

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol))

    def compose(self, after: Transducer, symbols: Iterable[str]) -> Transducer:
        """The transducer that does what this one does, then what `after` does."""
        arcs, todo, seen = {}, [(0, 0)], {(0, 0)}
        symbols = {*symbols, *(out for _, out in self.arcs.values()), *(out for _, out in after.arcs.values())}
        while todo:
            state = todo.pop()
            for symbol in symbols:
                first, middle = self.step(state[0], symbol)
                second, out = after.step(state[1], middle)
                arcs[(state if state != (0, 0) else 0, symbol)] = ((first, second) if (first, second) != (0, 0) else 0, out)
                if (first, second) not in seen:
                    seen.add((first, second))
                    todo.append((first, second))
        return Transducer(arcs)


def _governed(by: str, mark: str, heads: list[str], reach: int) -> Transducer:
    """Adds `mark` to each head within `reach` symbols after the symbol `by`."""
    arcs = {}
    for state in range(reach + 1):
        arcs[(state, by)] = (reach, by)
        for other in ("word", "target", "negation", "report"):
            if other != by:
                arcs[(state, other)] = (max(state - 1, 0), other)
        for head in heads:
            arcs[(state, head)] = (max(state - 1, 0), f"{head} {mark}" if state else head)
    return Transducer(arcs)


def grammar() -> Transducer:
    """The composed transducer for targets, negation and reported speech."""
    heads, machine = ["insult", "threat"], None
    for by, mark, reach in (("target", "aimed", 6), ("negation", "negated", 3), ("report", "reported", 8)):
        part = _governed(by, mark, heads, reach)
        machine = machine.compose(part, [*heads, "word", "target", "negation", "report"]) if machine else part
        heads += [f"{h} {mark}" for h in heads]
    return machine


class Scorer:
    """The grammar with its learned stems and weights."""

    def __init__(self, stems: Iterable[str], weights: dict[str, float], rest: float | None):
        self.stems, self.weights, self.rest = set(stems), weights, rest
        self.symbols = {w: symbol for symbol, words in WORDS.items() for w in words.split()}
        self.machine = grammar()
        heads = sorted([*self.stems, *WORDS["threat"].split()])
        self.head = re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, heads)) + ")")
        self.lengths = sorted({len(s) for s in self.stems})

    def symbol(self, word: str) -> str:
        if any(word[:n] in self.stems for n in self.lengths):
            return "insult"
        return self.symbols.get(word, "word")

    def patterns(self, text: str) -> Iterator[str]:
        """The pattern of every insult and threat, clause by clause."""
        text, done = text.lower(), 0
        for found in self.head.finditer(text):
            if found.start() < done:
                continue
            start = max(text.rfind(c, done, found.start()) for c in ".!?;\n") + 1
            end = CLAUSE.search(text, found.end())
            done = end.start() if end else len(text)
            state = 0
            for word in WORD.findall(text, max(start, 0), done):
                state, out = self.machine.step(state, self.symbol(word))
                if out.startswith(("insult", "threat")):
                    yield out

    def score(self, text: str) -> float | None:
        """The chance that at least one matched pattern is toxic, from 0 to 1; None if
        nothing was learned."""
        if self.rest is None:
            return None
        clean = 1 - self.rest
        for pattern in self.patterns(text):
            clean *= 1 - self.weights.get(pattern, self.rest)
        return 1 - clean


def learn(rows: list[tuple[str, int]], stand_for: tuple[float, float] = (1.0, 1.0)) -> Scorer:
    """Stems that are far more frequent in toxic texts, and for each pattern the share of
    toxic texts among those that have it. A stem is left out if a longer one tells as much.

    `stand_for` has how many labelled texts a row stands for, clean and toxic. Only their
    ratio counts, so that a few rows don't pass for more evidence than they are."""
    clean, bad = (n / min(stand_for) for n in stand_for)
    sizes = Counter(y for _, y in rows)
    counts = {0: Counter(), 1: Counter()}
    for text, toxic in sorted(rows, key=lambda row: -row[1]):
        if not toxic and counts[1] and not counts[0]:  # only what toxic texts have matters
            least = max(LEAST_TEXTS, LEAST_SHARE * sizes[1])
            counts[1] = Counter({w: n for w, n in counts[1].items() if n >= least})
        words = set(WORD.findall(text.lower()))
        found = {w[:n] for w in words for n in range(STEM_LETTERS, len(w) + 1)}
        counts[toxic].update(found if toxic else counts[1].keys() & found)

    def ratio(stem: str) -> float:
        return (counts[1][stem] + 0.5) / (sizes[1] + 1) / ((counts[0][stem] + 0.5) / (sizes[0] + 1))

    telling = {w: ratio(w) for w, n in counts[1].items() if n >= max(LEAST_TEXTS, LEAST_SHARE * sizes[1])}
    telling = {w: r for w, r in telling.items() if r >= LEAST_RATIO}
    longer = {w[:n] for w, r in telling.items() for n in range(STEM_LETTERS, len(w)) if telling.get(w[:n], r + 1) <= r}
    stems = telling.keys() - longer
    scorer = Scorer(stems, {}, 0.0)
    having, without = {0: Counter(), 1: Counter()}, Counter()
    for text, toxic in rows:
        patterns = set(scorer.patterns(text))
        having[toxic].update(patterns)
        without[toxic] += not patterns
    scorer.weights = {p: (bad * having[1][p] + 0.5) / (clean * having[0][p] + bad * having[1][p] + 1) for p in {*having[0], *having[1]}}
    scorer.rest = (bad * without[1] + 0.5) / (clean * without[0] + bad * without[1] + 1)
    return scorer


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from learning. Rows without an id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learns from at most SAMPLE_ROWS texts of each class outside the held-out fold,
    chosen by a hash of their ids and weighted by how many labels the class has. One task
    reads them; the learned grammar, a few hundred words, comes back."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    stand_for = tuple(max(1.0, sizes.get(y, 0) / SAMPLE_ROWS) for y in (0, 1))
    parts = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for y in (0, 1)]
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(parts[0].union(parts[1])), "doc_id").filter("text is not null")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
        if not rows:
            return
        made = learn(rows, stand_for)
        yield pa.RecordBatch.from_pydict({"model": [json.dumps([sorted(made.stems), made.weights, made.rest])]})

    model = texts.select("text", "toxic").repartition(1).mapInArrow(fit, "model string").first()
    return Scorer(*json.loads(model[0])) if model else Scorer([], {}, None)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds `toxicity`, from 0 to 1, to each row of `docs` by its `text`.

    `labels` (doc_id, toxic) is used for learning alone; a document with several labels
    counts as toxic if one says so, and null labels are ignored. Null and empty texts get
    the share of toxic texts among those without any pattern. Without labels every score
    is null. A column of `docs` named toxicity is replaced."""
    docs = docs.drop("toxicity")
    sent = docs.sparkSession.sparkContext.broadcast(_parts(train(docs, labels)))

    @F.pandas_udf("double")
    def score(texts):
        scorer = Scorer(*sent.value)
        return texts.map(lambda t: scorer.score(t or ""))

    return docs.withColumn("toxicity", score(F.col("text").cast("string")))


def _parts(scorer: Scorer) -> tuple:
    return sorted(scorer.stems), scorer.weights, scorer.rest
