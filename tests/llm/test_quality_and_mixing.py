"""Held-out accuracy of the quality score, and sums of the source mix."""

import os

import pytest

from tickfold.llm.mixing import source_mix
from tickfold.llm.quality import document_quality


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = document_quality(spark, folder).where("held_out")
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0


def test_targets_are_met(spark, tmp_path):
    words = [("a", 5), ("a", 900), (None, 40), ("c", 300), ("c", 200), ("b", 0)] + [("d", 10 + i % 7) for i in range(400)]
    rows = [(i, "w " * n if n else None, source, 1) for i, (source, n) in enumerate(words)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size int").write.parquet(f"{tmp_path}/documents.parquet")
    first, again = (sorted(source_mix(spark, str(tmp_path)).collect()) for _ in range(2))
    assert first == again and len(first) == len(rows)
    assert all(r.taken <= 3 * r["size"] for r in first)
    # Sources a, b, c, d and null weigh 1, 2, 3, 1 and 2.
    total = sum(n for _, n in words)
    targets = {source: row.target for (source, _), row in zip(words, first, strict=True)}
    assert targets["b"] == 0 and targets[None] == 120
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["a"] == pytest.approx(targets["d"])
    taken = sum(row.taken for (source, _), row in zip(words, first, strict=True) if source == "d")
    assert abs(taken - targets["d"]) <= 16
