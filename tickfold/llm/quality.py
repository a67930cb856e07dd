"""Text quality scores from random-indexing word vectors and a small network.

Every word gets a fixed sparse random index vector. A word's vector is the sum
of the index vectors of the words next to it in the training texts, so words
used alike get vectors alike. A document is the mean of its words' vectors,
taken in two views: the spelling itself, and the word's form (letter case,
symbols, digits, length, a repeat of the word before), which carries over to
words never met in training. A network with one hidden layer turns the pooled
vector into a probability, calibrated by a temperature fitted on rows that the
network did not learn from.

The model has a fixed size (word table, network), so it travels inside the
task's closure. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.words import LOWER, NOT_SPACE, codes, mix, slices, split_words, text_bytes
from tickfold.operators.joins import materialize

# At most so many labelled documents train the model, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000

DIMENSIONS = 64
NON_ZEROS = 4
SPELLINGS = 4096
FORMS = 1024
HIDDEN = 24


def _byte_class(*ranges) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    for lo, hi in ranges:
        table[lo : hi + 1] = 1
    return table


_UPPER = _byte_class((65, 90))
_DIGIT = _byte_class((48, 57))
_SYMBOL = _byte_class((33, 33), (35, 38), (42, 43), (47, 47), (60, 64), (91, 96), (123, 126))
_PAUSE = _byte_class((33, 33), (44, 44), (46, 46), (58, 59), (63, 63))


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's spelling and form number, and where each text's words begin."""
    words = split_words(texts, NOT_SPACE)
    data, offsets = text_bytes(texts)
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.first
    inside = NOT_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)

    def count(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data], starts)

    length = count(NOT_SPACE.astype(np.int32))
    upper, digits, symbols, pauses = (count(t) for t in (_UPPER, _DIGIT, _SYMBOL, _PAUSE))
    repeat = np.zeros(n, dtype=np.int64)
    repeat[1:] = words.hashes[1:] == words.hashes[:-1]
    repeat[words.first[:-1][words.first[:-1] < n]] = 0
    form = repeat
    for value, bound in (
        (np.minimum(upper, 2), 3),
        (np.minimum(symbols, 2), 3),
        (np.minimum(pauses, 1), 2),
        (np.minimum(digits, 1), 2),
        (symbols == length, 2),
        (np.digitize(length, (3, 7, 13, 25)), 5),
    ):
        form = form * bound + value
    return (words.hashes % np.uint64(SPELLINGS)).astype(np.int64), form, words.first


def _index_vectors() -> np.ndarray:
    """The fixed sparse vectors of all spelling and form numbers: a few entries of +1 or -1."""
    rows = np.arange(SPELLINGS + FORMS)
    vectors = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
    for k in range(NON_ZEROS):
        bits = mix(codes(len(rows), seed=10 + k))
        vectors[rows, (bits % np.uint64(DIMENSIONS)).astype(int)] += np.where(bits >> np.uint64(63), 1, -1)
    return vectors


def neighbour_counts(texts: pa.Array) -> np.ndarray:
    """How often each form stands next to each word, as a (words, forms) matrix."""
    spelling, form, first = word_ids(texts)
    counts = np.zeros((SPELLINGS + FORMS) * FORMS, dtype=np.float32)
    inner = np.ones(max(len(form) - 1, 0), dtype=bool)
    ends = first[1:-1] - 1
    inner[ends[(ends >= 0) & (ends < len(inner))]] = False
    for word, near in ((spelling, form), (form + SPELLINGS, form)):
        for left, right in ((word[:-1], near[1:]), (word[1:], near[:-1])):
            cells, n = np.unique(left[inner] * FORMS + right[inner], return_counts=True)
            counts[cells] += n
    return counts.reshape(SPELLINGS + FORMS, FORMS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature of its probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def pooled(self, texts: pa.Array) -> np.ndarray:
        return pooled_vectors(texts, self.vectors)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = (pooled - self.centre) / self.scale
        h = np.tanh(np.c_[x, np.ones(len(x))] @ self.hidden)
        return np.c_[h, np.ones(len(h))] @ self.output

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(self.pooled(texts)) / self.temperature)


def pooled_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words, once by spelling and once by form; no words, zeros."""
    spelling, form, first = word_ids(texts)
    out = np.zeros((len(texts), 2 * DIMENSIONS), dtype=np.float64)
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if b > a:
            for part, table, ids, size in (
                (0, vectors[:SPELLINGS], spelling[a:b], SPELLINGS),
                (1, vectors[SPELLINGS:], form[a:b], FORMS),
            ):
                if b - a < size:
                    mean = table[ids].mean(axis=0)
                else:
                    mean = np.bincount(ids, minlength=size) @ table / (b - a)
                out[i, part * DIMENSIONS : (part + 1) * DIMENSIONS] = mean
    return out


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 7) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest.

    Both classes weigh the same whatever their share. Without rows of both
    classes every text gets the share of label 1 (or one half without rows).
    """
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (0.0, 1.0)
    width = x.shape[1]
    random = np.random.default_rng(seed)
    hidden = random.normal(0, width**-0.5, (width + 1, HIDDEN))
    output = random.normal(0, HIDDEN**-0.5, HIDDEN + 1)
    model = QualityModel(np.zeros(0), centre, scale, hidden, output)
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        model.output[:] = 0
        model.output[-1] = np.log(share / (1 - share))
        return model
    kept_back = np.arange(len(y)) % 5 == 4
    if len(set(y[~kept_back].tolist())) < 2:
        kept_back[:] = False
    inputs = np.c_[(x - centre) / scale, np.ones(len(x))]
    train, target = inputs[~kept_back], y[~kept_back].astype(float)
    weight = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean())) / len(target)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (hidden, output)]
    for step in range(1, steps + 1):
        h = np.tanh(train @ hidden)
        h1 = np.c_[h, np.ones(len(h))]
        error = (_sigmoid(h1 @ output) - target) * weight
        back = np.outer(error, output[:-1]) * (1 - h * h)
        for p, gradient, (m, v) in zip(
            (hidden, output), (train.T @ back + 1e-4 * hidden, h1.T @ error + 1e-4 * output), moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    check = kept_back if kept_back.any() else ~kept_back
    logits, truth = model.logits(x[check]), y[check]
    trials = np.geomspace(0.5, 8, 33)
    losses = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in trials]
    model.temperature = float(trials[int(np.argmin(losses))])
    return model


def fit_quality(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Train on ``labels`` (doc_id, quality 0 or 1) and the texts of ``documents``.

    ``learn_from`` is a condition on ``doc_id``. Of the labelled documents, at
    most ``most`` are used (the smallest by a hash of the id); their whole
    texts are read. Rows with a null id or label are left out; an id labelled
    twice counts with its lower label.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    if learn_from is not None:
        chosen = chosen.where(learn_from)
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = materialize(sample, "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SPELLINGS + FORMS, FORMS), dtype=np.float32)
        for piece in slices(batches):
            total += neighbour_counts(piece.column("text"))
        vectors = (total @ _index_vectors()[SPELLINGS:]).astype(np.float32)
        data = np.c_[total.sum(axis=1), vectors].astype(np.float32).tobytes()
        yield pa.RecordBatch.from_pydict({"sums": pa.array([data], pa.binary())})

    sums = np.zeros((SPELLINGS + FORMS, DIMENSIONS + 1), dtype=np.float64)
    few = sample.select("text").coalesce(12)
    for row in few.mapInArrow(count, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums, dtype=np.float32).reshape(sums.shape)
    vectors = (sums[:, 1:] / np.maximum(sums[:, :1], 1) + _index_vectors()).astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            rows = pooled_vectors(piece.column("text"), vectors).tolist()
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("label").cast(pa.int32()), pa.array(rows, pa.list_(pa.float64()))],
                names=["doc_id", "label", "pooled"],
            )

    rows = sample.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(
        pool, "doc_id long, label int, pooled array<double>"
    )
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.pooled))
    x = np.array([r.pooled for r in rows], dtype=np.float64).reshape(len(rows), 2 * DIMENSIONS)
    model = train_network(x, np.array([r.label for r in rows], dtype=np.int64))
    model.vectors = vectors
    return model


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability of good quality, for each row.

    Only the text is looked at. A null or empty text gets the score of a text
    without words. Rows are neither dropped nor merged.
    """
    schema = documents.select(*keep).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "__text"):
            texts = piece.column(piece.num_columns - 1)
            columns = [piece.column(i) for i in range(piece.num_columns - 1)]
            scores = pa.array(model.probabilities(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*columns, scores], names=[*keep, "score"])

    return documents.select(*keep, F.col("text").alias("__text")).mapInArrow(score, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; labels of one id in four are held out of training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(documents, labels, learn_from=~held_out)
    scored = score_quality(documents, model, ["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
