"""The language model's chances, and odd tables. All texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import language_model as lm


def test_chances_of_all_classes_and_slots_sum_to_one():
    """Also after training, and for features that were never met."""
    random = np.random.default_rng(1)
    hashes = np.arange(2, 302, dtype=np.uint64)
    counts, classes = random.integers(1, 50, 300), random.integers(0, lm.CLASSES, 300)
    totals = np.stack([np.bincount(classes, counts, lm.CLASSES) + 3, np.full(lm.CLASSES, 2)]).astype(np.int64)
    words = lm.Vocabulary(hashes, counts, classes, totals, 400)
    model = lm.MaximumEntropy(words, np.zeros((1024, lm.SLOTS), np.float32))
    seen = random.integers(0, 300, 5000)
    _, slots = words.look_up(hashes[seen])
    found = lm.features(hashes[seen], classes[seen], np.ones(5000, bool), np.array([0, 5000]))
    first = model.chances(found, classes[seen], slots).mean()
    for _ in range(3):
        model.chances(found, classes[seen], slots, train=True)
    assert model.chances(found, classes[seen], slots).mean() > first
    every = np.arange(lm.CLASSES * lm.SLOTS)
    for place in (found[:, 7], random.integers(0, 1 << 60, len(found)).astype(np.uint64)):
        chances = model.chances(np.repeat(place[:, None], len(every), axis=1), every // lm.SLOTS, every % lm.SLOTS)
        assert np.exp(chances).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("learn", [True, False])
def test_odd_rows_and_clashing_names(spark, learn):
    """Null, empty, repeated and long texts each give a row, with or without texts to learn from."""
    rows = [(1, None), (2, ""), (3, "a b a"), (3, "a b a"), (None, " \n "), (5, "long " * 300_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit(1)).withColumn("group", F.lit("x"))
    scored, size = lm.score_texts(frame, F.lit(learn))
    found = scored.collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 1, 4, 4, 300_001] and size == (300_012 if learn else 0)
    assert all(r.n_known == (r.n_tokens if learn else 0) and np.isfinite(r.score) and r.score <= 0 for r in found)


def test_an_empty_table_gives_no_rows(spark):
    scored, size = lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True))
    assert (scored.count(), size) == (0, 0)
