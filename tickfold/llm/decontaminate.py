"""Removing passages of evaluation items from training texts.

The items' words form one generalised suffix automaton. Reading a document
word by word through it gives, at every word, the longest run ending there
that also stands in some item. Where a run reaches the window length, its last
window is a leaked passage; items shorter than a window count as a whole.

Only stretches of words that all occur in the items can match, so the
automaton walks those and skips everything else; they are found with numpy.
The items are taken in blocks of bounded size, so the automaton that travels
to the executors is bounded however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickfold.llm.words import ALPHANUMERIC, LOWER, slices, split_words, text_bytes
from tickfold.operators.joins import materialize

# Words in a window, and item words held by one automaton (about 200 bytes each).
WINDOW = 10
BLOCK_WORDS = 500_000

FOUND = "n_words long, spans array<struct<first:long,end:long,from:long,to:long>>, items array<string>"
SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "end", "from", "to")]))


@dataclass
class ItemAutomaton:
    """Suffix automaton of all items' word sequences, with the items of every window.

    ``longest`` and ``link`` are the usual state tables. ``windows`` maps the
    state of a whole window to its items; ``whole`` maps the state of an item
    shorter than a window to (its length, its items).
    """

    window: int = WINDOW
    longest: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    windows: dict[int, set] = field(default_factory=dict)
    whole: dict[int, tuple[int, set]] = field(default_factory=dict)
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    shortest: int = 0
    short_above: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> ItemAutomaton:
        """Build from (item id, text) pairs; null texts and texts without words add nothing."""
        self = cls(window)
        items = [(i, t) for i, t in items if t]
        words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
        known = [(name, words.of(k).tolist()) for k, (name, _) in enumerate(items)]
        known = [(name, sequence) for name, sequence in known if sequence]
        for _, sequence in known:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        for name, sequence in known:
            state = length = 0
            size = min(window, len(sequence))
            for word in sequence:
                state, length = self._advance(state, length, word, size)
                if length == size:
                    if size == window:
                        self.windows.setdefault(state, set()).add(name)
                    else:
                        self.whole.setdefault(state, (size, set()))[1].add(name)
        self.vocabulary = np.unique(words.hashes)
        self.shortest = min((min(len(s), window) for _, s in known), default=0)
        self._mark_short_items()
        return self

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last`` of the item being read."""
        known = self.step[last].get(word)
        if known is not None:
            if self.longest[known] == self.longest[last] + 1:
                return known
            return self._split(last, known, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        at = last
        while at != -1 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at != -1:
            target = self.step[at][word]
            if self.longest[target] != self.longest[at] + 1:
                target = self._split(at, target, word)
            self.link[new] = target
        return new

    def _state(self, longest: int, step: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, target: int, word: int) -> int:
        """Give the shorter runs of ``target`` that end after ``at`` a state of their own."""
        copy = self._state(self.longest[at] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while at != -1 and self.step[at].get(word) == target:
            self.step[at][word] = copy
            at = self.link[at]
        return copy

    def _advance(self, state: int, length: int, word: int, most: int) -> tuple[int, int]:
        """The state and length of the longest matching run after ``word``, at most ``most`` words."""
        while state and word not in self.step[state]:
            state = self.link[state]
            length = self.longest[state]
        state = self.step[state].get(word, 0)
        length = length + 1 if state else 0
        if length > most:
            length = most
        while state and self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state, length

    def _mark_short_items(self) -> None:
        """For each state, the nearest state on its way of ever shorter runs that is a short item."""
        self.short_above = [0] * len(self.link)
        if self.whole:
            for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
                above = self.link[state]
                self.short_above[state] = above if above in self.whole else self.short_above[above]

    def hits(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Merged word ranges [start, end) covered by windows, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set = set()
        if not self.shortest or len(words) < self.shortest:
            return ranges, items
        place = np.searchsorted(self.vocabulary, words)
        place[place == len(self.vocabulary)] = 0
        known = np.r_[False, self.vocabulary[place] == words, False]
        borders = np.flatnonzero(known[1:] != known[:-1])
        for start, end in zip(borders[::2], borders[1::2], strict=True):
            if end - start < self.shortest:
                continue
            state = length = 0
            for at, word in enumerate(words[start:end].tolist(), int(start) + 1):
                state, length = self._advance(state, length, word, self.window)
                covered = 0
                if length == self.window and state in self.windows:
                    covered = length
                    items |= self.windows[state]
                short = state if state in self.whole else self.short_above[state]
                while short:
                    size, names = self.whole[short]
                    if size <= length:
                        covered = max(covered, size)
                        items |= names
                    short = self.short_above[short]
                if covered:
                    begin = at - covered
                    while ranges and ranges[-1][1] >= begin:
                        begin = min(begin, ranges.pop()[0])
                    ranges.append((begin, at))
        return ranges, items


def item_blocks(benchmark: DataFrame, most_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, str]]]:
    """The items' (id as text, text), in lists of at most ``most_words`` words (or one item)."""
    rows = benchmark.where("item_id is not null and text is not null")
    block, size = [], 0
    for row in rows.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        n = len(row.text.split()) + row.text.count("-") + 1
        if block and size + n > most_words:
            yield block
            block, size = [], 0
        block.append((row.item, row.text))
        size += n
    yield block


def _word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of all words of a slice, from the slice's first byte."""
    data, offsets = text_bytes(texts)
    inside = np.r_[False, ALPHANUMERIC[LOWER[data]], False]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Each row's ``keep`` columns, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged word ranges [first, end) of leaked passages, with
    their byte ranges [from, to) in the text; ``items`` the sorted ids of the
    items whose windows occur. Null and empty texts have no words and no
    spans. Items with a null id or text are left out, and rows are neither
    dropped nor merged. One block of items takes one pass; each further block
    takes another over the texts written by the pass before.
    """
    spark = documents.sparkSession
    kept = documents.select(*keep).schema.fields
    rows = documents.select(*keep, F.col("text").alias("__text"))
    blocks = item_blocks(benchmark, block_words)
    block = next(blocks)
    while True:
        following = next(blocks, None)
        automaton = spark.sparkContext.broadcast(ItemAutomaton.of(block, window))
        if following is None:
            schema = StructType([*kept, *StructType.fromDDL(FOUND).fields])
            return rows.mapInArrow(_scan(automaton, len(keep), schema.names), schema)
        schema = StructType([*kept, *StructType.fromDDL(f"__text string, {FOUND}").fields])
        rows = materialize(rows.mapInArrow(_scan(automaton, len(keep), schema.names), schema), "leaks")
        block = following


def _scan(automaton: Broadcast, n_keep: int, names: list[str]):
    """The pass of one automaton over record batches of (kept columns, text[, earlier findings])."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "__text"):
            texts = piece.column(n_keep)
            words = split_words(texts, ALPHANUMERIC)
            earlier = piece.num_columns > n_keep + 1
            old_spans = piece.column(n_keep + 2).to_pylist() if earlier else None
            old_items = piece.column(n_keep + 3).to_pylist() if earlier else None
            begins = None
            spans, items = [], []
            for i in range(len(words)):
                ranges, found = automaton.value.hits(words.of(i))
                if earlier:
                    ranges = merged([*ranges, *((s["first"], s["end"]) for s in old_spans[i])])
                    found |= set(old_items[i])
                if ranges and begins is None:
                    begins, ends = _word_places(texts)
                    _, offsets = text_bytes(texts)
                base = words.first[i]
                spans.append([(a, b, begins[base + a] - offsets[i], ends[base + b - 1] - offsets[i]) for a, b in ranges])
                items.append(sorted(found))
            columns = [piece.column(k) for k in range(n_keep + ("__text" in names))]
            columns += [pa.array(np.diff(words.first), pa.int64()), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return scan


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, most_covered: float = 0.5) -> DataFrame:
    """``documents`` with leaked passages cut out of ``text``; all other columns stay as they are.

    A document is dropped when more than ``most_covered`` of its words are
    leaked. Where a passage goes, one space stays between the words around it.
    Documents without leaks keep their text unchanged, null included.
    """
    found = find_leaks(documents.select(F.struct("*").alias("row"), "text"), benchmark, ["row"])
    leaked = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    found = found.where(leaked <= F.col("n_words") * most_covered)
    text = F.col("row.text")
    raw = F.encode(text, "UTF-8")
    # What is kept runs from the end of one passage to the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["to"]))
    stops = F.concat(F.transform("spans", lambda s: s["from"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(
        starts, stops, lambda a, b: F.trim(F.decode(F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    )
    cut = F.array_join(F.filter(pieces, lambda piece: piece != ""), " ")
    row = F.when(F.size("spans") > 0, F.col("row").withField("text", cut)).otherwise(F.col("row"))
    return found.select(row.alias("row")).select("row.*")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat 10-word passages of evaluation items, and which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
