"""The two corpus audits and the permutation index against plain versions over small rows.
All texts are made up."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from turnstile.llm import filter_audit, permutation_index, source_divergence

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 4))) for _ in range(150)] + ["Ünïcode", "東京", "ß"]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source), with null, empty, repeated and very long texts, null
    keys, a repeated and a missing doc_id, and texts that only just pass or fail a filter."""
    copy = prose(230)
    texts = [prose(RANDOM.randint(1, 400)) for _ in range(60)]
    texts += [None, "", " \n ", copy, copy, copy, prose(20_000), "word " * 300, "one two " * 100, "A" * 3 + "b" * 97, "A" * 4 + "b" * 96, prose(200) + " #", "A B C"]
    made = [(k * 7 % 101, t, RANDOM.choice(["en", "de", None]), RANDOM.choice(["web", "books", "news", None])) for k, t in enumerate(texts)]
    return [*made, (5000, copy, "en", "web"), (5000, prose(9), "en", "web"), (None, copy, "de", "web"), (5001, "1 2 3", "xx", "only"), (5002, "", "yy", "a"), (5003, None, "yy", "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last columns clash with names that the operators use themselves.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, n int, part string")


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {f for f, fails in found.items() if fails}


def test_filter_audit_equals_applying_the_filters_in_turn(spark, docs, rows):
    labels = [(k, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for k in range(0, 101, 2)] + [(5000, 1, 0), (5000, 0, 1), (None, 1, 1)]
    ids, first, fails, expected, removed = {}, {}, [], {}, Counter()
    for i, quality, toxic in labels:
        good, bad = ids.get(i, (False, False))
        ids[i] = (good or quality == 1, bad or toxic == 1)
    for i, text, _, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang, _ in rows:
        copy = {"E"} if i is not None and first[text or ""] < i else set()
        fails.append((lang or "", failed(text or "") | copy, *(ids.get(i, (False, False)) if i is not None else (False, False))))
    for order in permutations("ABCDE"):
        for part, own, good, toxic in fails:
            gone = min((order.index(f) for f in own), default=5)
            for step, f in enumerate(order):
                at = expected.setdefault((part, "".join(order), step + 1), np.zeros(6, int))
                at += [gone > step, gone == step, f in own and gone < step, own == {f}, gone == step and good, gone == step and toxic]
                removed[part, f] += gone == step
    found = filter_audit.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected)
    for part, order, step, *counts in found:
        assert counts == [*expected[part, order, step], removed[part, order[step - 1]]]


def test_carry_save_counts_equal_plain_ones():
    words = np.random.default_rng(1).integers(0, 1 << 32, 10_001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 10_001):
        assert filter_audit.position_counts(words[:n]).tolist() == [sum(int(w) >> b & 1 for w in words[:n]) for b in range(32)]


def plain_divergence(rows):
    """(lang, source, part, item, value, rank), worked out term by term."""
    counts, documents, sources, found = {}, {}, {}, set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources.setdefault(lang, set()).add(source)
        counts.setdefault((lang, source), Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))

    def ranked(values):
        return enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode())), 1)

    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def chances(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q = {s: chances(counts[lang, s]) for s in own}, chances(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own - {s}]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            found |= {(lang, s, "pair", item, value, k) for k, (value, item) in ranked(pairs)}
            found |= {(lang, s, "term", item, value, k) for k, (value, item) in ranked(terms) if k <= 200}
    return found


@pytest.mark.parametrize("block", [1 << 14, 20])
def test_divergence_equals_a_sum_over_terms(docs, rows, monkeypatch, block):
    """Also with a vocabulary that is cut into many blocks."""
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    found = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)


def test_chances_are_exact_for_very_large_counts():
    counts, total = [0, 1, 10**12, 4 * 10**15], 9 * 10**15
    assert source_divergence.chances(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_permutation_index_finds_nine_in_ten(spark, monkeypatch):
    """Vectors of different lengths in several segments, and rows that can't take part."""
    monkeypatch.setattr(permutation_index, "SEGMENT_ROWS", 1500)
    monkeypatch.setattr(permutation_index, "RERANKED_LEAST", 100)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(4000, 32)) * random.uniform(0.5, 1.5, (4000, 1))
    vectors[7] = vectors[20]
    odd = [(4000, None), (4020, [0.0] * 32), (4040, [math.nan] * 32), (4060, [None] * 32), (4080, [math.inf] * 32), (None, [1.0] * 32), (4001, [0.5])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in [*enumerate(vectors.tolist()), *odd]], "vec_id long, embedding array<double>, score int")
    found = permutation_index.search(permutation_index.build_index(frame), frame.filter("vec_id % 20 = 0"), 10).collect()
    hits, by_query = 0, {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    assert set(by_query) == set(range(0, 4000, 20))
    everything = np.append(vectors, [[0.5] + [0] * 31], axis=0)
    for q, rows in by_query.items():
        scores = everything @ vectors[q]
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 11)) and [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)
        assert all(v != q and -s == pytest.approx(scores[v], abs=1e-12) for _, s, v in rows)
        scores[q] = -np.inf
        hits += len({v for _, _, v in rows} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * len(found)


def test_few_vectors_answer_in_full(spark):
    frame = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(4)], "vec_id long, embedding array<float>")
    found = permutation_index.search(permutation_index.build_index(frame), frame.filter("vec_id = 0"), 20)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert source_divergence.source_divergence(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert permutation_index.search(permutation_index.build_index(vectors), vectors, 20).count() == 0
