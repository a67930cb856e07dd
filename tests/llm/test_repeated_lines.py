"""Dropped lines against a plain count of every line. All texts are made up."""

import random
import re

import pytest

from tickfold.llm.repeated_lines import remove_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def brute(rows, characters=20, documents=3):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else ():
            holders.setdefault(key(line), set()).add(i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < characters or len(holders[key(x)]) < documents or i == max(holders[key(x)])]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept).encode()))
    return sorted(found, key=str)


@pytest.mark.parametrize(("seed", "batches"), [(1, 4), (2, 1), (3, 11)])
def test_equals_plain_count(spark, seed, batches):
    random.seed(seed)
    shared = ["All rights reserved, 2031.", "x" * 19, "x" * 20, "é" * 19, "é" * 20, "", " ", "\t" * 30, "Ärger im Straßenverkehr heute"]
    shared += [f"line number {k} of the page footer" for k in range(12)]
    rows = [(None, "\n".join(shared)), (9001, None), (9002, ""), (9003, "\n"), (9004, "\n\n" + shared[0] + "\n")]
    for i in random.sample(range(9000), 150):
        lines = random.choices(shared, k=random.choice([0, 1, 3, 9])) + [f"only here {i} {k}, some more words" for k in range(random.choice([0, 2]))]
        lines = [random.choice(["", " ", "\r", "\v\f"]) + random.choice([str, str.upper])(x) + random.choice(["", "\r", "  "]) for x in lines]
        random.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [rows[20], rows[20], (rows[21][0], shared[9]), (rows[22][0], shared[10] + "\n" + shared[10])]
    found = remove_repeated_lines(spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, print string, position int"), batches=batches)
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, bytes(r.kept)) for r in found.collect()), key=str) == brute(rows)


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_line_between_short_texts(spark):
    long = "word " * 600_000
    rows = [(1, "a\n" + long), (2, long.upper()), (3, "b"), (4, long + "\nc")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == {1: b"a", 2: b"", 3: b"b", 4: (long + "\nc").encode()}
