"""Leaked passages against a search of every window in every text. All texts are made up."""

import random
import re

import pytest

from tickfold.llm.decontaminate import find_leaks, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    words, hit, found = tokens(text), set(), set()
    for name, item in items:
        own = tokens(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own and name is not None else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [500_000, 30])
def test_equals_search_of_every_window(spark, block_words):
    random.seed(3)
    vocabulary = ["a", "B", "cé", "d4", "ß", "e"]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([2, 3, 9, 10, 11, 14])))) for i in range(12)]
    items += [(50, None), (51, ""), (None, "a b"), (52, "--"), (3, "e e e e")]
    texts = [None, "", "...", "a"]
    for _ in range(60):
        parts = random.choices(vocabulary + ["zz"], k=random.randint(1, 40))
        if random.random() < 0.6:
            parts[random.randint(0, len(parts)) :] = random.choice(items)[1] and random.choice(items[:12])[1].split() or []
        texts.append(random.choice([" ", "-", ", "]).join(parts))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in find_leaks(documents, benchmark, ["doc_id"], block_words=block_words).collect():
        hit = sum(s["end"] - s["first"] for s in row.spans)
        assert (row.n_words, hit, row["items"]) == brute(texts[row.doc_id], items), texts[row.doc_id]


def test_cuts_passages_and_keeps_the_rest(spark):
    leak = "one two three four five six seven eight nine ten"
    rows = [(1, f"Früher text, that stays here as it was written. {leak.upper()}! And after, më.", "x"), (2, leak, "x"), (3, None, None), (3, "clean  text\n", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    kept = {(r.doc_id, r.text, r["items"]) for r in without_leaks(documents, benchmark).collect()}
    assert kept == {(1, "Früher text, that stays here as it was written. ! And after, më.", "x"), (3, None, None), (3, "clean  text\n", "x")}


def test_no_items_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents, benchmark, ["doc_id"]).first().spans == []
    assert find_leaks(documents.limit(0), benchmark, ["doc_id"]).count() == 0
