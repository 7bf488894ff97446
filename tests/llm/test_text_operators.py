"""Each operator against a plain version over small rows. All texts are made up."""

import base64
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from turnstile.llm import archives, benchmarks, components, count_tree, jobs, language_model, line_dedup, main_text, packing, repeats, shingle_join, toxicity

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Odd rows among ordinary ones: null, empty, blank, repeated and very long texts."""
    long, near = prose(6000), prose(200)
    rows = [prose(RANDOM.randint(1, 120)) for _ in range(20)]
    rows += [None, "", " \n ", "Ünïcode ß 東京 " * 9, long, near, near + " more", "x " + near, near, prose(40) + "\n" + near[:300]]
    return [(k * 3 % 41, t) for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # `item` and `matches` clash with names that operators use themselves.
    return spark.createDataFrame([(i, t, "a", 1) for i, t in texts], "doc_id long, text string, item string, matches int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_passages_equal_a_set_of_all_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone, passages = set(), [data[k : k + 50] for k in range(len(data) - 49)]
        for k, p in enumerate(passages):
            if p in seen:
                gone.update(range(k, k + 50))
        seen.update(passages)
        expected[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.cut_repeats(docs).collect()} == expected


def test_copies_of_a_text_add_no_places_to_compare(spark):
    """Each place is compared once, however many rows hold the text, with equal ids or not."""
    first, own = prose(60), prose(60)
    rows = [(0, first, 0), *((k, f"{own} {first}", 1) for k in [1] * 20 + list(range(1, 40)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_id long")
    once, copied = (repeats.repeated_passages(f.coalesce(1)).collect() for f in (frame.dropDuplicates(["text_id"]), frame))
    assert [r.text_id for r in copied] == [1] and len(copied[0].starts) == len(once[0].starts)
    spread = repeats.repeated_passages(frame.repartition(4)).collect()
    assert set(spread[0].starts) == set(once[0].starts) and len(spread[0].starts) <= 4 * len(once[0].starts)


def test_benchmark_matches_mark_the_words_of_each_window(spark, docs, texts):
    target = next(t for i, t in texts if t and len(t.split()) > 100)
    items = [(1, " ".join(target.split()[5:30])), (2, prose(30)), (3, " ".join(target.split()[50:53])), (4, None), (5, "")]
    found = benchmarks.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    hits = {r.doc_id: (r.n_hit, r.items_sha256) for r in found.filter("contaminated").collect()}
    owner = next(i for i, t in texts if t == target)
    assert hits[owner] == (28, hashlib.sha256(b"1,3").hexdigest())
    assert found.count() == len(texts)


def test_archives_keep_records_whose_payload_looks_like_a_record(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "<p>a</p>"), (2, "u\r\nv", inner * 2), (3, None, "<p>a</p>"), (4, "u", None), (5, "u", ""), (6, "u", "x" + inner)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in archives.archive_round_trip(frame, spark.conf.get("spark.checkpoint.dir")).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert found[i].intact and found[i].payload_bytes == len(data)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 5: 4}


def test_repeated_lines_keep_the_first(spark):
    line = prose(30)
    rows = [(2, f"{line}\n{prose(20)}"), (1, f"{line}x\n\nshort"), (3, line), (4, None), (5, "short")]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[1][1] and found[2].text == rows[0][1].split("\n")[1]
    assert (found[3].text, found[5].text, found[4].text) == ("", "", None)


def test_packing_is_an_exact_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokenizer(path).tokenizer
    pieces = packing.pack(docs, path, capacity=256).collect()
    sizes, fill = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}, {}
    for i, size in sizes.items():
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert sum(n for _, n in own) == size and [s for s, _ in own] == list(np.cumsum([0, *(n for _, n in own)])[:-1])
    for p in sorted(pieces, key=lambda p: p.offset):
        assert fill.get(p.sequence_id, 0) == p.offset
        fill[p.sequence_id] = p.offset + p.length
    assert all(n & (n - 1) == 0 for n in fill.values())


def test_main_text_leaves_out_what_surrounds_the_article():
    page = f"""<nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1>
    <p><b>{'Long text here. ' * 9}<br><p>Short.</p></article><div id=comments><p>{'I disagree with this. ' * 9}</p></div><footer>Imprint</footer>"""
    assert main_text.main_text(page) == "Title & more " + " ".join(["Long text here."] * 9) + " Short."
    assert main_text.main_text("") == main_text.main_text("<script>var a = '<p>';</script>") == ""


@pytest.mark.parametrize("size", [1, 2, 3, 7, 500])
def test_shared_keys_are_found_across_batches(size):
    rows = sorted(RANDOM.choices([(k * k, i) for k in range(60) for i in range(3)], k=150) + [(-5, 1)] * 9 + [(9000, 1)] * 4 + [(9000, 2)])
    batches = [components.pa.RecordBatch.from_pylist([{"key": k, "item": i} for k, i in rows[at : at + size]]) for at in range(0, len(rows), size)]
    found = [tuple(r.values()) for b in components._shared(iter(batches)) for r in b.to_pylist()]
    assert found == [(k, i) for k, i in sorted(set(rows)) if len({j for key, j in rows if key == k}) > 1]
    assert not [b for b in components._shared(iter([])) if b.num_rows]


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := words(t)) else set() for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = shingle_join.near_duplicates(docs, 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_toxicity_finds_held_out_insults():
    rows = [(f"{prose(20)}. you {RANDOM.choice(['gruntle', 'gruntling', 'snorbit'])} {prose(3)}" if k % 4 == 0 else prose(24), int(k % 4 == 0)) for k in range(400)]
    scorer = toxicity.learn(rows)
    assert scorer.score("well, you gruntled fool") > 0.8 > 0.1 > scorer.score(prose(50)) >= 0


def test_toxicity_weights_do_not_depend_on_the_sample(spark, monkeypatch):
    """The share of toxic texts stays a tenth when most clean ones are left out."""
    frame = spark.createDataFrame([(k, prose(8), int(k % 10 == 0)) for k in range(4000)], "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 100)
    assert toxicity.train(frame.drop("toxic"), frame.drop("text")).rest == pytest.approx(0.1, abs=0.02)


def test_documents_have_a_score_without_labels(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.document_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == docs.count() and {(r.score, r.predicted) for r in found} == {(0.0, 0)}


def test_language_model_counts_and_beats_them(spark):
    """Texts of two made-up languages: what came before tells which words follow."""
    rows = [(k, " ".join(RANDOM.choices(WORDS[:50] if k % 2 else WORDS[50:100], k=60))) for k in range(200)] + [(200, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored, size = language_model.score_texts(frame, F.col("doc_id") < 150)
    learned = [w for i, t in rows if i < 150 for w in [*words(t), None]]
    counts = {w: learned.count(w) for w in set(learned)}
    assert size == len(learned)
    found = scored.collect()
    for r in found:
        own = [*words(dict(rows)[r.doc_id]), None]
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own)) and r.base_score == pytest.approx(base)
    assert sum(r.score - r.base_score for r in found if r.doc_id >= 150) > 0


def test_language_model_tells_many_pairs_apart(spark):
    """Every third word of these made-up texts follows from the two before it alone."""
    random = np.random.default_rng(3)
    follows = random.integers(0, 200, (200, 200))
    first, second = random.integers(0, 200, (2, 1000, 250))
    chosen = np.stack([first, second, follows[first, second]], axis=2).reshape(1000, -1)
    frame = spark.createDataFrame([(k, " ".join(WORDS[i] for i in row)) for k, row in enumerate(chosen.tolist())], "doc_id long, text string")
    scored, _ = language_model.score_texts(frame, F.col("doc_id") < 950)
    gain = scored.filter("doc_id >= 950").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.1


@pytest.mark.parametrize("run", [repeats.cut_repeats, line_dedup.drop_repeated_lines, shingle_join.near_duplicates])
def test_empty_tables_give_no_rows(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_within_cells_equal_all_pairs(spark, monkeypatch):
    """A family of made-up texts around the threshold, compared in small blocks only."""
    monkeypatch.setattr(components, "BLOCK", 4)
    monkeypatch.setattr(components, "STAR_ROUNDS", 0)
    base = prose(150).split()
    rows = [(k, " ".join("new%d" % RANDOM.randint(0, 3) if RANDOM.random() < 0.02 else w for w in base)) for k in range(25)]
    test_near_duplicates_equal_all_pairs(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_points_never_rule_out_a_similar_set():
    """Also where a group holds more than a byte can count."""
    random = np.random.default_rng(5)
    whole = random.integers(0, 1 << 63, 60_000, dtype=np.uint64)
    sets = [whole[:n] for n in (0, 1, 9, 10, 50_000, 59_000, 60_000)]
    points = count_tree.coordinates(count_tree.count_points(np.concatenate(sets), np.cumsum([0, *map(len, sets)])))
    assert points.sum(axis=1).tolist() == [len(s) for s in sets]
    for k, a in enumerate(sets):
        similar = {j for j, b in enumerate(sets) if 10 * min(len(a), len(b)) >= 9 * max(len(a), len(b))}
        assert similar <= set(count_tree.CountTree(points).search(points[k], 90).tolist())


def test_bands_bring_similar_lines_together():
    """Of made-up lines around a Jaccard similarity of 0.8 to 0.85, 99 in 100 share a band."""
    shared = similar = 0
    for _ in range(600):
        a = prose(40)
        cut = list(a)
        for _ in range(RANDOM.randint(1, 4)):
            cut[RANDOM.randrange(len(cut))] = RANDOM.choice("0123456789")
        data = np.frombuffer(f"{a}\n{''.join(cut)}".encode(), np.uint8)
        spans = np.array([0, len(a) + 1]), np.array([len(a), len(data)])
        hashes, counts = line_dedup.shingles(data, *spans)
        x, y = set(hashes[: counts[0]].tolist()), set(hashes[counts[0] :].tolist())
        if 0.8 <= len(x & y) / len(x | y) <= 0.85:
            similar += 1
            keys = line_dedup.bands(data, *spans)
            shared += bool((keys[0] == keys[1]).any())
    assert similar > 50 and shared >= 0.97 * similar


def test_similar_lines_go_as_in_a_plain_comparison(spark):
    """Made-up lines with small changes, short and blank ones, and lines of other scripts; the
    columns clash with names that the operator could use."""
    families = [prose(25) for _ in range(12)]
    rows = []
    for k in range(40):
        lines = []
        for _ in range(RANDOM.randint(0, 5)):
            line = RANDOM.choice(families)
            at = RANDOM.randrange(len(line))
            lines.append(RANDOM.choice([line[:at] + "Q" + line[at + 1 :], line, line.upper(), prose(12), "", " \t", " ", "ok", "東京" * 9]))
        rows.append((k, "\n".join(lines)))

    def sets(line):
        line = re.sub("[A-Z]", lambda m: m[0].lower(), line)
        return {line[i : i + 8] for i in range(max(1, len(line) - 7))}

    places = [(i, n, sets(line)) for i, text in rows for n, line in enumerate(text.split("\n")) if re.search(r"[^\x00-\x20]", line)]
    group = list(range(len(places)))
    for _ in range(3):
        for a in range(len(places)):
            for b in range(a):
                if 10 * len(places[a][2] & places[b][2]) >= 8 * len(places[a][2] | places[b][2]):
                    group[a] = group[b] = min(group[a], group[b])
    gone = {places[k][:2] for k in range(len(places)) if group[k] != k}
    frame = spark.createDataFrame([(*r, 1, "x", None) for r in rows], "doc_id long, text string, removed int, _doc string, _cut string")
    found = line_dedup.drop_repeated_lines(frame)
    assert found.columns == [*frame.columns, "n_lines", "n_removed"]
    for r in found.collect():
        lines = rows[r.doc_id][1].split("\n")
        assert r.text == "\n".join(line for n, line in enumerate(lines) if (r.doc_id, n) not in gone)
        assert (r.n_lines, r.n_removed) == (sum(p[0] == r.doc_id for p in places), sum(g[0] == r.doc_id for g in gone))


ARTICLE = " ".join(["The council met on Monday and agreed on a new plan for the harbour."] * 6)
NAVIGATION = "<ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="single right-sidebar"><nav>{NAVIGATION}</nav><article class="post comments-open"><p>{ARTICLE}</p></article></body>',
        f'<body class="no-sidebar"><div class=content><h1></h1><p>{ARTICLE}</p></div><footer>Imprint</footer></body>',
        f"<form action=/><header>{NAVIGATION}</header><article><p>{ARTICLE}</p></article><footer>Imprint</footer></form>",
        f"<nav>{NAVIGATION}<article><p>{ARTICLE}</p></article>",
        f"<article><a title=it's></a><p>{ARTICLE}</p></article><footer>It's ours</footer>",
        f"<article><p>{ARTICLE}</p></article><div id=comments><article class=comment><p>{ARTICLE * 3}</p></article></div>",
    ],
)
def test_main_text_of_unusual_pages(page):
    """Made-up pages whose outer elements or quotes could be misread."""
    assert main_text.main_text(page) == ARTICLE


def test_broken_markup_takes_linear_time():
    for piece in ("<a title='", '<a b="', "<a ", "<!", "<p class=x'>"):
        times = []
        for n in (20_000, 80_000):
            start = time.perf_counter()
            list(main_text.MARKUP.finditer(piece * n))
            times.append(time.perf_counter() - start)
        assert times[1] < 12 * times[0] + 0.05


def test_minimum_cut_equals_the_best_labelling():
    for _ in range(60):
        n = RANDOM.randint(1, 7)
        terminals = [(RANDOM.random() * 3, RANDOM.random() * 3) for _ in range(n)]
        edges = [(a, b, RANDOM.random()) for a in range(n) for b in range(a) if RANDOM.random() < 0.6]

        def cost(labels):
            own = sum(sink if keep else source for keep, (source, sink) in zip(labels, terminals, strict=True))
            return own + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(cost([m >> k & 1 == 1 for k in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(terminals, edges)) == pytest.approx(best)
