"""Vector codes against a search through all entries."""

import math

import numpy as np
import pytest

from tickfold.llm.vector_codes import compress_vectors, nearest_entries


@pytest.mark.parametrize("spread", [1, 3, 40, 5000])
def test_walk_finds_nearest_entry(spread):
    random = np.random.default_rng(spread)
    for entries in (1, 2, 7, 64):
        book = random.integers(-spread, spread + 1, (entries, 3))  # small spreads repeat entries and distances
        points = random.integers(-spread * 2, spread * 2 + 1, (500, 3))
        every = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        best, distance = nearest_entries(points, book)
        assert (best == every.argmin(axis=1)).all()
        assert (distance == every.min(axis=1)).all()


def brute(vectors, parts, entries, rounds):
    whole = {i: [[math.floor(256 * x) for x in v[k : k + len(v) // parts]] for k in range(0, len(v), len(v) // parts)] for i, v in vectors}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]

    def assign(part, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), k) for k, e in enumerate(books[part]))

    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for v in whole.values():
                held.setdefault(assign(p, v[p])[1], []).append(v[p])
            for k, some in held.items():
                books[p][k] = [sum(c) // len(some) for c in zip(*some, strict=True)]
    found = {i: [assign(p, v[p]) for p in range(parts)] for i, v in whole.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_equals_search_through_all_entries(spark):
    random = np.random.default_rng(5)
    vectors = [(int(i), random.normal(0, 0.2, 12).round(2).tolist()) for i in random.permutation(300)]
    odd = [(900, None), (901, []), (902, [0.0, None] * 6), (903, [math.nan] * 12), (904, [math.inf] + [0.0] * 11), (905, [1.0] * 3)]
    frame = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<double>, part string").repartition(5)
    coded, books = compress_vectors(frame, parts=4, entries=10, rounds=2)
    want_books, want = brute(vectors, 4, 10, 2)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want | {905: (None, None)}


def test_few_equal_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (None, [0.5, 0.25]), (4, [3e300, 0.0])], "vec_id long, embedding array<double>")
    coded, books = compress_vectors(frame, parts=2)
    assert books.shape == (2, 4, 1)
    assert coded.count() == 4
    assert compress_vectors(frame.limit(0))[0].count() == 0
