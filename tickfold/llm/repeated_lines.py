"""Lines that many documents share, such as menus, licences and footers: all copies but the last one go.

What is known of lines is kept in sorted runs of line hashes: in how many
documents of the run a line stands, and the largest id among them. A batch of
documents first drops the lines that some run already settles (enough documents,
one of them later), by an anti-join, and adds a run of its own for the rest. So
a line that stands everywhere is written a few times, not once per batch. When
a level has enough runs, they are merged into one run of the next level; each
row is rewritten about as often as there are levels.

Documents come in batches from the largest ids down, which settles a line as
soon as enough documents have been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.words import LOWER, codes, slices, span_hashes, text_bytes
from tickfold.operators.joins import join_by_size, materialize

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3

# Batches that a whole table is cut into, and runs of a level that are merged into one.
BATCHES = 4
RUNS = 3

LINE = ["line_a", "line_b"]

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

# Byte codes and an odd factor for each of the two halves of a line's hash.
_HALVES = [(codes(256, seed=61), 0x9E3779B97F4A7C15), (codes(256, seed=62), 0xD1342543DE82EF95)]


def line_hashes(texts: pa.Array, least: int = LEAST_CHARACTERS) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Row, position in its text and two hashes of every line with ``least`` or more characters.

    White space at both ends of a line and the case of A-Z do not count.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.r_[offsets[:-1], breaks + 1])
    ends = np.sort(np.r_[offsets[1:], breaks])
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    row = np.repeat(np.arange(len(texts)), lines)
    position = np.arange(len(row)) - np.repeat(np.cumsum(lines) - lines, lines)
    solid = np.flatnonzero(~_BLANK[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(first < last)
    row, position = row[filled], position[filled]
    starts, ends = solid[first[filled]], solid[last[filled] - 1] + 1
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    long = characters[ends] - characters[starts] >= least
    row, position, starts, ends = row[long], position[long], starts[long], ends[long]
    low = LOWER[data]
    hashes = [span_hashes(table[low], starts, ends, factor) for table, factor in _HALVES]
    return row, position, hashes


def _line_rows(documents: DataFrame, least: int) -> DataFrame:
    """(doc_id, print, position, line_a, line_b) of every line that is long enough to count."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            row, position, hashes = line_hashes(piece.column("text"), least)
            at = pa.array(row)
            keys = [piece.column("doc_id").take(at), piece.column("print").take(at), pa.array(position.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(h.view(np.int64)) for h in hashes)], names=["doc_id", "print", "position", *LINE]
            )

    return documents.mapInArrow(read, "doc_id long, print long, position int, line_a long, line_b long")


@dataclass
class LineRuns:
    """Sorted runs of line hashes by level; every row has line_a, line_b, documents and last_id.

    Each document belongs to one batch. ``least`` documents settle a line.
    """

    least: int = LEAST_DOCUMENTS
    levels: list[list[DataFrame]] = field(default_factory=list)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (doc_id, line_a, line_b); a line may stand in a document more than once."""
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("documents") >= self.least).toDF("a", "b", "documents", "last_id").drop("documents")
            same = (F.col("line_a") == F.col("a")) & (F.col("line_b") == F.col("b")) & (F.col("doc_id") <= F.col("last_id"))
            lines = join_by_size(lines, settled, same, how="left_anti")
        new = lines.select("doc_id", *LINE).distinct().groupBy(*LINE)
        self._write(new.agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id")), 0)

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(rows.sortWithinPartitions(*LINE), f"line-run-{level}"))
        if len(self.levels[level]) == RUNS:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        every = reduce(DataFrame.unionByName, runs)
        return every.groupBy(*LINE).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def frequent(self) -> DataFrame:
        """(line_a, line_b, last_id) of the lines that stand in enough documents of all batches."""
        merged = self._merged([run for level in self.levels for run in level])
        return merged.where(F.col("documents") >= self.least).drop("documents")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches):
        counts, gone, kept = [], [], []
        data, offsets = text_bytes(piece.column("text"))
        text = data.tobytes()
        for i, positions in enumerate(piece.column("positions").to_pylist()):
            own = text[offsets[i] : offsets[i + 1]]
            counts.append(own.count(b"\n") + 1)
            gone.append(len(positions or ()))
            if positions:
                drop = set(positions)
                own = b"\n".join(line for at, line in enumerate(own.split(b"\n")) if at not in drop)
            kept.append(own)
        columns = [piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "kept"])


def remove_repeated_lines(
    documents: DataFrame,
    least_characters: int = LEAST_CHARACTERS,
    least_documents: int = LEAST_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) of every row: ``kept`` is its text as UTF-8 without the dropped lines.

    A line of ``least_characters`` or more that stands in ``least_documents`` or
    more documents is dropped from all but the one with the largest id, where
    all its copies stay. A null or empty text is one empty line. Rows with the
    same id count as one document. Rows with a null id count for no line and
    keep theirs.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("print"), "text")
    # The same row twice has each of its positions once.
    lines = materialize(_line_rows(rows.where("doc_id is not null"), least_characters), "lines")
    shares = F.array(*[F.lit(k / batches) for k in range(1, batches)])
    borders = lines.agg(F.percentile_approx("doc_id", shares)).first()[0] if batches > 1 else []
    borders = sorted(set(borders or ()), reverse=True)
    runs = LineRuns(least_documents)
    for low, high in zip([*borders, None], [None, *borders], strict=True):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    repeated = join_by_size(lines, runs.frequent(), LINE, spread="doc_id").where("doc_id < last_id")
    dropped = repeated.groupBy("doc_id", "print").agg(F.collect_set("position").alias("positions"))
    found = join_by_size(rows, dropped, ["doc_id", "print"], how="left").select("doc_id", "text", "positions")
    return found.mapInArrow(_without_lines, "doc_id long, n_lines long, n_dropped long, kept binary")


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its lines go because later documents have them too, and a hash of what stays."""
    found = remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
