"""Base scores against plain counting, and the filter's answers against true counts. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfold.llm import language_model
from tickfold.llm.language_model import build_filter, frequent_words, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent", [2**18, 3])
def test_base_score_and_order_of_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    random.seed(2)
    phrases = ["the cat sat on a mat", "É has seen the dog", "on and on it went"]
    texts = [" ".join(random.choices(phrases, k=random.randint(1, 5))) for _ in range(80)]
    texts += [None, "", "unseen words only", "THE CAT SAT", "cat the sat"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "the")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, gram int")
    found = score_texts(documents, F.coalesce(F.col("doc_id") < 80, F.lit(False))).collect()
    assert len(found) == len(rows)
    counts = Counter(t for i, text in rows if i is not None and i < 80 for t in tokens(text))
    total, space = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    by_id = dict(rows)
    for row in found:
        own = tokens(by_id[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / space) for t in own), rel_tol=1e-9)
    scores = {r.doc_id: r.score for r in found}
    assert scores[83] > scores[84]


def test_filter_returns_count_levels(spark):
    random = np.random.default_rng(1)
    grams = random.integers(-(2**63), 2**63 - 1, 5000)
    times = (2.0 ** random.uniform(0, 20, 5000)).astype(int)
    model = build_filter(spark.createDataFrame(list(zip(grams.tolist(), times.tolist(), strict=True)), "gram long, times long"))
    found = model.counts(grams.view(np.uint64))
    assert (found[times == 1] == 1).mean() > 0.999
    assert np.allclose(found[times > 1], 1.5 * 2.0 ** np.floor(np.log2(times[times > 1])))
    assert (model.counts(random.integers(0, 2**63, 10000).view(np.uint64)) == 0).mean() > 0.999


def test_many_frequent_ngrams_leave_room_for_rare_ones(spark):
    times = F.when(F.col("id") < 1000, 1 + F.col("id") % 2).otherwise(2**40)
    counts = spark.range(701_000).select(F.xxhash64("id").alias("gram"), times.alias("times"), "id")
    rare = np.array([r.gram for r in counts.where("id < 1000").collect()])
    assert (build_filter(counts).counts(rare.view(np.uint64)) > 0).all()


@pytest.mark.parametrize("asked", [2_000_000, 20_000])
def test_same_scores_where_the_filter_stays_a_table(spark, monkeypatch, asked):
    monkeypatch.setattr(language_model, "ASKED", asked)  # the smaller number makes copies of all slices
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(300_000)] + ["w1", "w2"] * 50_000
    texts = [" ".join(random.choices(vocabulary, k=random.randint(0, 4000))) for _ in range(200)] + [None, "unseen words"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "w1 w2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    learn_from = F.coalesce(F.col("doc_id") < 150, F.lit(False))
    monkeypatch.setattr(language_model, "SLICE_BYTES", 200_000)
    shared = sorted(map(tuple, score_texts(documents, learn_from).collect()), key=str)
    monkeypatch.setattr(language_model, "SHARED_FILTER_BYTES", 0)
    by_slice = sorted(map(tuple, score_texts(documents, learn_from).collect()), key=str)
    assert len(shared) == len(rows)
    for one, other in zip(shared, by_slice, strict=True):
        assert one[:4] == other[:4]
        assert np.allclose(one[4:], other[4:])


def test_no_probability_above_one(spark):
    documents = spark.createDataFrame([(i, "") for i in range(4)], "doc_id long, text string")
    assert all(r.score <= 0 for r in score_texts(documents, F.lit(True)).collect())


def test_frequent_words_are_the_most_frequent_and_never_too_many(spark):
    words = spark.range(2000).select(F.col("id").alias("gram"), (F.lit(10**6) / (F.col("id") + 1)).cast("long").alias("times"))
    for most in (0, 1, 50, 5000):
        found = sorted(r.gram for r in frequent_words(words, most).collect())
        assert found == list(range(len(found))) and most * 0.8 - 1 <= len(found) <= most or len(found) == 2000 < most
