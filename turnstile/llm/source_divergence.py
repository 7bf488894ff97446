"""Shows how the sources of each language differ in their words, pair by pair and word by
word.

For a pair, a value is summed over the whole vocabulary. Terms with equal counts in all
sources are put together and the rest sorted, so that each source's counts become few long
runs. The value is then worked out once for each stretch where the runs of both sources
overlap, and multiplied by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from turnstile.llm.spans import LOWER, mix, span_hashes, text_slices, word_spans
from turnstile.sources.store import checkpoint_root

#: Documents of a language that a term needs, and terms listed for each source.
LEAST_DOCUMENTS, TOP_TERMS = 3, 200

#: Chances are whole numbers out of this.
ONE = 1_000_000_000

#: Terms of a language that are compared in one task, about; more if it has more pairs of
#: sources than that, so that there are never more sums than terms.
BLOCK = 1 << 14

#: Columns by which the vocabulary is sorted, fullest first.
SORTED_BY = 8

#: Bytes of terms: letters and everything beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (lang, source, text): the occurrences of each term in each source, and the
    documents that hold it."""
    for batch in batches:
        names = [batch.column(c) for c in ("lang", "source")]
        codes = [pc.dictionary_encode(c).indices.to_numpy().astype(np.uint64) for c in names]
        group = codes[0] << np.uint64(32) | codes[1]
        for first, data, offsets in text_slices(batch.column("text")):
            data = LOWER[data]
            starts, ends, before = word_spans(data, offsets, LETTER)
            if not len(starts):
                continue
            text = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(before))
            keys = mix(span_hashes(data, starts, ends) + mix(group[text] + np.uint64(1)))
            # Texts stay in order, so that each term's documents lie side by side.
            order = np.argsort(keys, kind="stable")
            keys, text = keys[order], text[order]
            new = np.append(True, keys[1:] != keys[:-1])
            at = np.flatnonzero(new)
            documents = np.add.reduceat(np.append(True, text[1:] != text[:-1]) | new, at, dtype=np.int64)
            one, raw = order[at], data.tobytes()
            terms = [raw[s:e] for s, e in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
            rows = pa.array(text[at])
            yield pa.RecordBatch.from_pydict({"lang": names[0].take(rows), "source": names[1].take(rows), "term": pa.array(terms, pa.binary()), "n": np.diff(np.append(at, len(keys))), "documents": documents})


def _chance(count: Column, total: Column) -> Column:
    """1 + floor(ONE * (count + 1) / total), exactly."""
    whole = (count + 1).cast("decimal(20,0)") * F.lit(ONE).cast("decimal(10,0)")
    return F.call_function("div", whole, total.cast("decimal(20,0)")) + 1


def chances(counts: np.ndarray, total: int) -> np.ndarray:
    """The same for an array, in steps of three digits so that nothing overflows."""
    rest, found = counts + 1, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def _runs(column: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of runs of equal counts, and where each run ends in the vocabulary."""
    last = np.append(np.flatnonzero(np.diff(column)), len(column) - 1)
    return column[last], ends[last]


def _divergence(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> int:
    """The value of two run-length columns of chances, summed over all terms."""
    ends = np.union1d(x[1], y[1])
    p, q = (values[np.searchsorted(stops, ends)] for values, stops in (x, y))
    return int(((p - q) ** 2 // q * np.diff(ends, prepend=0)).sum())


def _pairs(patterns: pa.Table, groups: pa.Table) -> pa.Table:
    """The value of each pair of sources over one block of a language's vocabulary.
    `patterns`: counts (a list of source and n), and how many terms have them."""
    sources = groups.column("source").combine_chunks()
    totals, found = groups.column("total").to_numpy(), []
    if len(patterns):
        counts = patterns.column("counts").combine_chunks()
        row = np.repeat(np.arange(len(counts)), pc.list_value_length(counts).to_numpy())
        entries = counts.flatten()
        source, n = pc.index_in(entries.field("source"), value_set=sources).to_numpy(), entries.field("n").to_numpy()
        by_source = np.argsort(source, kind="stable")
        held = np.split(by_source, np.searchsorted(source[by_source], np.arange(1, len(sources))))

        def column(s: int) -> np.ndarray:
            whole = np.zeros(len(counts), np.int64)
            whole[row[held[s]]] = n[held[s]]
            return whole

        fullest = sorted(range(len(sources)), key=lambda s: len(held[s]))[-SORTED_BY:]
        order = np.lexsort([column(s) for s in fullest])
        ends = np.cumsum(patterns.column("terms").to_numpy()[order])
        runs = [_runs(column(s)[order], ends) for s in range(len(sources))]
        runs = [(chances(values, total), stops) for (values, stops), total in zip(runs, totals.tolist(), strict=True)]
        found = [[0 if s == o else _divergence(x, y) for o, y in enumerate(runs)] for s, x in enumerate(runs)]
    values = np.array(found, np.int64) if found else np.zeros((len(sources), len(sources)), np.int64)
    own, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([groups.column("lang")[0].as_py()] * len(own), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(own)), "item": sources.take(pa.array(other)), "value": values[own, other]})


def source_divergence(docs: DataFrame) -> DataFrame:
    """How each source of a language differs from every other one (part 'pair'), and which
    terms it uses more than the language as a whole (part 'term', 200 at most), from `docs`
    (text, lang, source): lang, source, part, item, value and rank, from 1.

    Terms are runs of letters, with A-Z as a-z; characters beyond ASCII count as letters.
    A term counts if it stands in three documents of its language. With p and q as the
    chances of a term in a source and in what it is compared with, out of ONE, and one
    occurrence added to each, its value is (p - q)**2 / q, rounded down. All is exact up to
    9 * 10**15 terms a language.

    Nulls count as ''. A source without terms is compared like any other; a language
    without terms gives 0 for every pair. Equal values rank by item. A language's only
    source has no pairs. An empty table gives no rows. Needs a shared checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.mapInArrow(_terms, "lang string, source string, term binary, n long, documents long")
    found = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    found = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("all"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    kept = found.filter(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "all", "counts").checkpoint()

    single = kept.select("lang", "term", "all", F.inline("counts"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("all"))
    groups = rows.select("lang", "source").distinct().join(single.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = groups.join(vocabulary, "lang", "left").fillna(0, ["n", "terms", "all"])
    groups = groups.select("lang", "source", "terms", (F.col("n") + F.col("terms")).alias("total"), (F.col("all") + F.col("terms")).alias("lang_total")).checkpoint()

    by_lang = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count("*").alias("sources"))
    by_lang = by_lang.selectExpr("lang", f"cast(terms div greatest({BLOCK}, sources * sources) as int) + 1 as blocks")
    patterns = kept.groupBy("lang", "counts").agg(F.count("*").alias("terms")).join(by_lang, "lang")
    patterns = patterns.withColumn("block", F.pmod(F.xxhash64("counts"), "blocks").cast("int")).select("lang", "block", "counts", "terms")
    asked = groups.join(by_lang, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total")
    pairs = patterns.groupBy("lang", "block").cogroup(asked.groupBy("lang", "block")).applyInArrow(_pairs, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = _chance(F.col("n"), F.col("total")), _chance(F.col("all"), F.col("lang_total"))
    terms = single.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").cast("string").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    terms = terms.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [f.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")) for part, f in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= TOP_TERMS))
