"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are refined in a few passes over all vectors. A pass assigns every
part and adds up the parts of each entry on the executors; only the sums per
entry, whose number is fixed, come back. All arithmetic is on integers, so the
result does not depend on how rows are dealt out.

The nearest entry is found by walking from entry to entry. Every entry has a
list of the others, the closest first. A search goes down the list of its best
entry so far, jumps to the list of a better one as soon as it meets it, and
passes over entries that it has seen. It ends where the list is further away from
the best entry than twice the distance of the vector: by the triangle inequality, nothing
behind that can be nearer. All vectors of a batch walk at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.operators.joins import join_by_size, materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

# Scaled components are held within this range, in which sums of squares stay exact.
LARGEST = 1 << 25

# Vectors that are searched for at once.
BATCH = 4096


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, all entries by distance, itself first, and their squared distances."""
    apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")
    gaps = np.take_along_axis(apart, order, axis=1)
    gaps[:, 0] = 0
    return order, gaps


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; of equally near ones, the first."""
    order, gaps = neighbour_lists(entries)
    best = np.zeros(len(points), dtype=np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), dtype=bool)
    seen[:, 0] = True
    place = np.ones(len(points), dtype=np.int64)
    walking = np.arange(len(points) if len(entries) > 1 else 0)
    while len(walking):
        at, own = place[walking], best[walking]
        # Twice the distance is four times its square.
        within = gaps[own, at] <= 4 * distance[walking]
        walking, at, own = walking[within], at[within], own[within]
        met = order[own, at]
        place[walking] = at + 1
        new = ~seen[walking, met]
        fresh, met = walking[new], met[new]
        seen[fresh, met] = True
        far = ((points[fresh] - entries[met]) ** 2).sum(axis=1)
        better = (far < distance[fresh]) | ((far == distance[fresh]) & (met < best[fresh]))
        jump = fresh[better]
        best[jump], distance[jump], place[jump] = met[better], far[better], 1
        walking = walking[place[walking] < len(entries)]
    return best, distance


def _part_width(length: int, parts: int) -> int:
    return -(-length // parts)


def _scaled(vectors: pa.Array, length: int, parts: int) -> np.ndarray:
    """Vectors of one length as integers, by vector, part and component; zeros fill up the last part."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    width = _part_width(length, parts)
    return np.pad(whole, ((0, 0), (0, width * parts - length))).reshape(-1, parts, width)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield batch.slice(start, BATCH)


def _refined(vectors: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """Codebooks (part, entry, component) after one pass: each entry is the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for piece in _pieces(batches):
            points = _scaled(piece.column("embedding"), length, parts)
            for part in range(parts):
                best, _ = nearest_entries(points[:, part], books[part])
                counts[part] += np.bincount(best, minlength=entries)
                np.add.at(sums[part], best, points[:, part])
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "held", *names])

    names = [f"s{k}" for k in range(width)]
    schema = ", ".join(f"{name} long" for name in ["part", "entry", "held", *names])
    found = vectors.select("embedding").mapInArrow(add_up, schema)
    total = found.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in ["held", *names]])
    refined = books.copy()
    for part, entry, held, *sums in total.collect():
        refined[part, entry] = [s // held for s in sums]
    return refined


def _codes(books: np.ndarray, length: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            fits = pc.equal(pc.list_value_length(piece.column("embedding")), length)
            points = _scaled(piece.column("embedding").filter(fits), length, books.shape[0])
            best, far = zip(*(nearest_entries(points[:, k], books[k]) for k in range(books.shape[0])), strict=True)
            texts = np.array([row.tobytes().hex() for row in np.stack(best, axis=1).astype(np.uint8)], dtype=object)
            # Where each vector's code is, null for vectors of another length.
            at = pc.if_else(fits, pa.array(np.cumsum(fits.to_numpy(zero_copy_only=False)) - 1), pa.scalar(None, pa.int64()))
            code, error = pa.array(texts, pa.string()).take(at), pa.array(np.sum(far, axis=0), pa.int64()).take(at)
            columns = [piece.column(name) for name in piece.schema.names if name != "embedding"]
            names = [name for name in piece.schema.names if name != "embedding"]
            yield pa.RecordBatch.from_arrays([*columns, code, error], names=[*names, "code", "error"])

    return encode


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code all ``vectors`` (vec_id, embedding, ...), and return the codebooks as (part, entry, component) too.

    The result has the other columns, ``code`` (two hex digits per part, so at
    most 256 entries) and ``error``, the squared distance to what the code stands
    for, in units of 1/256. Codebooks start with the vectors of the smallest
    ids; an entry that no vector uses stays as it is. Fewer vectors than
    entries make a smaller codebook.

    Rows whose vector is null or empty, or holds a null or non-finite
    component, are left out. All vectors should have the length of the first
    one; others get a null code and count for no codebook. Components count up
    to 131,072 in size, larger ones as that.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    length = len(first[0].embedding) if first else 1
    start = [row.embedding for row in first if len(row.embedding) == length]
    books = _scaled(pa.array(start, pa.list_(pa.float64())), length, parts).transpose(1, 0, 2).copy()
    fitting = usable.where(F.size("embedding") == length)
    for _ in range(rounds if first else 0):
        books = _refined(fitting, books, length)
    schema = T.StructType([f for f in usable.schema if f.name != "embedding"]).add("code", "string").add("error", "long")
    return usable.mapInArrow(_codes(books, length), schema), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings in 16 parts, with the error of each one and of its label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    coded = materialize(coded.withColumns({"text": F.coalesce(F.col("label").cast("string"), F.lit(""))}), "vector-codes")
    labels = coded.groupBy("text").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.ravel().tolist()))
    return join_by_size(coded, labels, "text", spread="vec_id").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )
