"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

import random
import re

import pytest

from tickfold.llm import similar
from tickfold.llm.similar import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i is not None and j is not None and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted(((i, len(s), label[i]) for i, s in sets), key=str)


@pytest.mark.parametrize(("seed", "few", "block"), [(1, 40, 1000), (2, 1, 1000), (3, 1, 3)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, seed, few, block):
    monkeypatch.setattr(similar, "FEW", few)
    monkeypatch.setattr(similar, "BLOCK", block)
    random.seed(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß,"]
    texts = [None, "", " \n", "one", "ONE", "one two three four", "One two  three\tfour", "a b c d e f"]
    for _ in range(40):
        base = random.choices(vocabulary, k=random.choice([3, 5, 6, 9, 14, 30, 80, 300]))
        texts.append(" ".join(base))
        for _ in range(random.choice([0, 1, 3, 6])):
            copy = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 5])):
                at = random.randrange(len(copy))
                copy[at : at + random.choice([0, 1])] = random.choices(vocabulary, k=random.choice([0, 1])) if len(copy) > 1 else ["x"]
            texts.append(" ".join(copy))
    ids = random.sample(range(1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    rows += [rows[9], (None, texts[9])]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    found = similar_documents(documents).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == brute(rows)
    for row in found:
        assert (row.linked_to is None) == (len({r.doc_id for r in found if r.component_id == row.component_id}) == 1 or row.doc_id is None)
        if row.linked_to is not None:
            own, other = ([shingles(t) for i, t in rows if i == k] for k in (row.doc_id, row.linked_to))
            assert any(100 * len(a & b) >= 80 * len(a | b) for a in own for b in other)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowds_with_one_label_do_not_meet(spark):
    # Under one common shingle: many sets with label 1, and three others, of which one shares it soon enough for a partner.
    rows = spark.range(2000).selectExpr("7L shingle", "id doc_id", "100L n", "1L label", "if(id < 5, 110D, 90D) reach")
    others = spark.createDataFrame([(7, 9001, 100, 2, 101.0), (7, 9002, 100, 3, 99.0), (7, 9003, 300, 4, 310.0)], rows.schema)
    alone = spark.createDataFrame([(8, 1, 100, 1, 110.0), (8, 2, 100, 1, 110.0), (9, 3, 100, 1, 110.0)], rows.schema)
    able = similar._able_rows(rows.unionByName(others).unionByName(alone))
    assert {r.doc_id for r in able.collect()} == {0, 1, 2, 3, 4, 9001}
