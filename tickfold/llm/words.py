"""Words and word shingles of whole Arrow string columns as 64-bit hashes.

A text column is one byte buffer, so lower-casing, splitting and hashing run
over all documents of a slice at once in numpy. Slices are bounded in bytes,
which bounds a Python worker's memory however long single texts are (one text
always stays whole).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at once; the arrays made from them take about 40 times as much.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible mixer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def codes(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd pseudo-random 64-bit numbers, the same in every process."""
    step = np.uint64(0x9E3779B97F4A7C15)
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * step) | np.uint64(1)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words end at white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are letters and digits; every byte of a non-ASCII character counts as one.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_BYTE_CODES = codes(256)
_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` (or more) powers of one odd factor, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        step = np.full(max(n, 4096), 0x9E3779B97F4A7C15, dtype=np.uint64)
        step[0] = 1
        _powers = np.multiply.accumulate(step)
    return _powers


@dataclass
class Words:
    """All words of a slice of texts; those of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, the codes of a slice's bytes; spans may overlap. ``factor`` is odd."""

    def steps(base: int, n: int) -> np.ndarray:
        found = np.full(n, base, dtype=np.uint64)
        found[:1] = 1
        return np.multiply.accumulate(found)

    # A span's part of the running sum, taken back to the power at which every span starts.
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(values * steps(factor, len(values)))]
    back = steps(pow(factor, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts])


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z, split each text into runs of ``word_bytes`` and hash every run."""
    data, offsets = text_bytes(texts)
    low = LOWER[data]
    inside = word_bytes[low]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    low = low[starts[0] :]
    place = np.arange(len(low), dtype=np.int32)
    place -= np.repeat((starts - starts[0]).astype(np.int32), np.diff(starts, append=len(data)))
    value = np.where(word_bytes, _BYTE_CODES, np.uint64(0))[low]
    value *= powers(int(place.max()) + 1)[place]
    return Words(mix(np.add.reduceat(value, starts - starts[0])), first)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds at most ``most`` text bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted; a shorter text is one run; no words, none."""
    factors = codes(max(size, 1), seed=2)
    n = len(words.hashes) - size + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    for j in range(size if n > 0 else 0):
        runs += words.hashes[j : j + n] * factors[j]
    runs = mix(runs)
    for i in range(len(words)):
        a, b = words.first[i], words.first[i + 1]
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield mix(np.array([(words.hashes[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
