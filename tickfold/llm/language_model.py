"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are summed over the training texts. What stays
of a count is its level, the number of its binary digits. The filter holds each
n-gram once per level, so repeated membership probes, level by level, give the
level back; n-grams it does not hold are almost always answered with none.

The filter grows with the corpus and holds every n-gram, those seen once
included. It is built in slices on the executors, each n-gram's bits lying in
one slice. A filter of moderate size travels to the workers. A larger one stays
a table of slices, and the texts' n-grams are sent to their slices instead.

Beside the model's score, every text gets an exact base score from smoothed
word counts. The most frequent words' counts travel to the workers; all others
are joined, which leaves no word frequent enough to crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.words import NOT_SPACE, SLICE_BYTES, codes, mix, slices, split_words, text_bytes
from tickfold.operators.joins import join_by_size, materialize

# Each slice of the filter has 2 to this power bits.
SLICE_BITS = 22
PROBES = 4
BITS_PER_ENTRY = 16

# The largest filter that travels to the workers, each of which holds a copy.
SHARED_FILTER_BYTES = 128 << 20

# About so many questions for n-grams of one slice meet in a task; a slice that is asked for more is copied.
ASKED = 2_000_000

# How much of a probability comes from the word before, where the model knows it.
PAIR_SHARE = 0.6

# So many of the most frequent words travel to the workers with their counts.
FREQUENT_WORDS = 2**18

# Tokens that a task gathers before it sums equal ones.
GATHERED = 3_000_000

END = np.uint64(0x1F83D9ABFB41BD6B)
LOWER_BITS = np.uint64(2**32 - 1)
_PAIR = codes(2, seed=31)
_LEVELS = codes(64, seed=32)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a slice with one end token after each text, and where each text begins."""
    words = split_words(texts, NOT_SPACE)
    tokens = np.insert(words.hashes, words.first[1:], END)
    return tokens, words.first + np.arange(len(words.first))


def pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token's pair with the one before; an end token stands before a text's first word."""
    return mix(np.r_[END, tokens[:-1]] * _PAIR[0] + tokens * _PAIR[1])


def ngram_counts(texts: DataFrame) -> DataFrame:
    """(gram, words, times): counts of single tokens (``words`` 1) and pairs (2) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def summed() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate(gathered)
            gathered.clear()
            for words, grams in ((1, tokens), (2, pairs(tokens))):
                found, times = np.unique(grams, return_counts=True)
                for a in range(0, len(found), 500_000):
                    part = slice(a, a + 500_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[part].view(np.int64)), pa.array(np.full(len(found[part]), words, np.int32)), pa.array(times[part])],
                        names=["gram", "words", "times"],
                    )

        for piece in slices(batches):
            gathered.append(token_stream(piece.column("text"))[0])
            if sum(map(len, gathered)) >= GATHERED:
                yield from summed()
        if gathered:
            yield from summed()

    rows = texts.select("text").mapInArrow(count, "gram long, words int, times long")
    return rows.groupBy("gram", "words").agg(F.sum("times").alias("times"))


@dataclass
class CountFilter:
    """Quantised n-gram counts in ``bits``, all slices one after the other."""

    bits: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The middle of each n-gram's count level, 0 for those not held."""
        number = _slice_of(grams, len(self.bits) * 8 >> SLICE_BITS)
        return middle_counts(count_levels(self.bits, grams, number << np.uint64(SLICE_BITS)))


def count_levels(bits: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each n-gram's count level, one byte each. Its slice begins at bit ``first`` of ``bits``."""
    level = np.zeros(len(grams), dtype=np.uint8)
    left = np.arange(len(grams))
    for step in range(64):
        held = np.ones(len(left), dtype=bool)
        for place in _places(grams[left], step):
            place |= first[left]
            held &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        left = left[held]
        if not len(left):
            break
        level[left] += 1
    return level


def middle_counts(levels: np.ndarray) -> np.ndarray:
    """The count in the middle of each level; 0 for none."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1.0), levels)


def _slice_of(grams: np.ndarray, count: int) -> np.ndarray:
    """The number of each n-gram's slice in a filter of ``count`` slices."""
    return (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)


def _slice_number(count: int) -> Column:
    """The same number for a column ``gram``."""
    return F.shiftright(F.shiftrightunsigned("gram", 32) * F.lit(count).cast("long"), 32)


def _places(grams: np.ndarray, step: int) -> Iterator[np.ndarray]:
    """The bit positions of n-grams' entries for one level, within the n-gram's slice.

    Only the lower 32 bits count: with so few n-grams in a slice, they tell them apart.
    """
    own = mix((grams & LOWER_BITS) ^ _LEVELS[step])
    jump = own >> np.uint64(40) | np.uint64(1)
    for probe in range(PROBES):
        yield (own + np.uint64(probe) * jump) & np.uint64((1 << SLICE_BITS) - 1)


def filter_slices(counts: DataFrame) -> tuple[int, DataFrame]:
    """How many slices hold all n-grams of ``counts``, and (number, bits) of those that are not empty."""
    level = (F.floor(F.log2("times") + 1e-9) + 1).cast("byte")
    grams = counts.select("gram", level.alias("level"))
    entries = grams.agg(F.sum("level")).first()[0] or 0
    count = (entries * BITS_PER_ENTRY >> SLICE_BITS) + 1

    def build(number: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.gram.to_numpy().view(np.uint64)
        held = np.zeros(1 << SLICE_BITS, dtype=bool)
        depth = rows.level.to_numpy()
        for step in range(int(depth.max())):
            for place in _places(own[depth > step], step):
                held[place.astype(np.int64)] = True
        return pd.DataFrame({"number": [number[0]], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    lower = F.col("gram").bitwiseAND(F.lit(int(LOWER_BITS)))
    grams = grams.select(_slice_number(count).alias("number"), lower.alias("gram"), "level")
    return count, grams.groupBy("number").applyInPandas(build, "number long, bits binary")


def gathered_filter(count: int, parts: DataFrame) -> CountFilter:
    """The whole filter from its slices."""
    width = (1 << SLICE_BITS) // 8
    bits = np.zeros(count * width, dtype=np.uint8)
    for row in parts.toLocalIterator():
        bits[row.number * width : (row.number + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return CountFilter(bits)


def build_filter(counts: DataFrame) -> CountFilter:
    """Put all n-grams of ``counts`` into a filter."""
    return gathered_filter(*filter_slices(counts))


def text_scores(first: np.ndarray, single: np.ndarray, both: np.ndarray, space: int) -> np.ndarray:
    """Each text's log10 probability from the counts of its tokens and of their pairs with the one before."""
    before = np.r_[0.0, single[:-1]]
    before[first[:-1]] = single[first[1:] - 1]
    chance = np.minimum(1.0, (single + 1) / space)  # a count's level may lie above all tokens of a tiny corpus
    both = np.minimum(1.0, both / np.maximum(before, 1.0))
    chance = np.where(before > 0, (1 - PAIR_SHARE) * chance + PAIR_SHARE * both, chance)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.bincount(row, np.log10(chance), minlength=len(first) - 1)


def frequent_words(words: DataFrame, most: int | None = None) -> DataFrame:
    """The words of ``words`` (gram, times) counted most often: at most ``most``, whole steps of frequency only.

    A few hundred step sizes tell where to stop, so no task sends words that are not taken.
    """
    most = FREQUENT_WORDS if most is None else most
    step = F.floor(F.log2("times") * 8)
    sizes = words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect()
    least, taken = None, 0
    for row in sorted(sizes, key=lambda r: -r.step):
        taken += row.words
        if taken > most:
            break
        least = row.step
    return words.where(step >= F.lit(least)) if least is not None else words.limit(0)


def crowded_slices(counts: DataFrame, count: int, pieces: int, share: float) -> DataFrame:
    """(number, copies) of the slices that texts in ``pieces`` pieces will ask for more than ``ASKED`` n-grams.

    A piece asks for an n-gram once. ``share`` of all texts are in ``counts``, so
    one counted ``times`` there is expected in ``times / share`` pieces at most.
    """
    asked = F.sum(F.least(F.col("times") / F.lit(share), F.lit(float(pieces))))
    slices_asked = counts.groupBy(_slice_number(count).alias("number")).agg(F.ceil(asked / ASKED).alias("copies"))
    return slices_asked.where("copies > 1")


def _with_values(rows: pa.Table, name: str, values: np.ndarray, ends: np.ndarray) -> pa.Table:
    """``rows`` with a binary column: row ``i`` gets ``values[ends[i]:ends[i + 1]]``."""
    offsets = (ends * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return rows.append_column(name, pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers))


def _scores_by_slice(rows: DataFrame, counts: DataFrame, count: int, parts: DataFrame, space: int, share: float) -> DataFrame:
    """(doc_id, print, modelled) of all different ``rows``, under a filter that stays a table.

    Texts are dealt into pieces of bounded size. A piece asks for each of its
    n-grams once, so a frequent one does not crowd its slice. N-grams ascend with
    the numbers of their slices. So the answers, one byte each, need no n-grams
    beside them: put together by slice, they are in the order of the piece's own.
    """
    pieces = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    texts = rows.withColumn("piece", F.pmod("print", F.lit(pieces).cast("long")))
    texts = texts.repartition("piece").dropDuplicates(["piece", "doc_id", "print"])

    def stream(piece: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return token_stream(pa.concat_arrays(piece.column("text").chunks))

    def ask(piece: pa.Table) -> pa.Table:
        tokens, _ = stream(piece)
        grams = np.unique(np.r_[tokens, pairs(tokens)])
        number, first = np.unique(_slice_of(grams, count), return_index=True)
        asked = pa.table({"number": number.view(np.int64), "piece": np.full(len(number), piece.column("piece")[0].as_py())})
        return _with_values(asked, "grams", (grams & LOWER_BITS).astype(np.uint32), np.r_[first, len(grams)])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"piece": pa.array([], pa.int64()), "number": pa.array([], pa.int64()), "levels": pa.array([], pa.binary())})
        data, ends = text_bytes(pa.concat_arrays(asked.column("grams").chunks))
        grams = data.view(np.uint32)
        levels = np.zeros(len(grams), np.uint8)
        if held.num_rows:
            bits = np.frombuffer(held.column("bits")[0].as_py(), dtype=np.uint8)
            levels = count_levels(bits, grams.astype(np.uint64), np.zeros(len(grams), np.uint64))
        return _with_values(asked.select(["piece", "number"]), "levels", levels, ends // grams.itemsize)

    def score(piece: pa.Table, known: pa.Table) -> pa.Table:
        tokens, first = stream(piece)
        both = pairs(tokens)
        grams = np.unique(np.r_[tokens, both])
        levels, _ = text_bytes(pa.concat_arrays(known.sort_by("number").column("levels").chunks))
        times = middle_counts(levels)
        single, both = (times[np.searchsorted(grams, own)] for own in (tokens, both))
        return piece.select(["doc_id", "print"]).append_column("modelled", pa.array(text_scores(first, single, both, space)))

    crowded = materialize(crowded_slices(counts, count, pieces, share), "crowded-slices")
    asked = texts.groupBy("piece").applyInArrow(ask, "number long, piece long, grams binary")
    asked = join_by_size(asked, crowded, "number", how="left", written=True)
    asked = asked.withColumn("copy", F.coalesce(F.pmod("piece", "copies"), F.lit(0))).drop("copies")
    every = F.explode(F.expr("sequence(0L, coalesce(copies, 1L) - 1)"))
    parts = join_by_size(materialize(parts, "filter-slices"), crowded, "number", how="left", written=True).withColumn("copy", every).drop("copies")
    slice_copy = ["number", "copy"]
    known = asked.groupBy(slice_copy).cogroup(parts.groupBy(slice_copy)).applyInArrow(answer, "piece long, number long, levels binary")
    known = materialize(known, "ngram-levels")  # the questions' shuffle files go before texts are sent again
    return texts.groupBy("piece").cogroup(known.groupBy("piece")).applyInArrow(score, "doc_id long, print long, modelled double")


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probabilities of every row's text under counts from the rows that meet ``learn_from``.

    Columns: doc_id, n_tokens (words and one end token), n_known (tokens seen in
    training), train_tokens, base_score (smoothed word counts) and score (the
    model). A null text is an empty one: an end token alone. Repeated rows get
    equal scores, and count as often as they stand there in training.
    """
    spark = documents.sparkSession
    counts = materialize(ngram_counts(documents.where(learn_from)), "ngram-counts")
    words = counts.where("words = 1").select("gram", "times")
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    top = frequent_words(words).toPandas().sort_values("gram")
    count, parts = filter_slices(counts)
    model = gathered_filter(count, parts) if count << SLICE_BITS <= 8 * SHARED_FILTER_BYTES else None
    shared = spark.sparkContext.broadcast((top.gram.to_numpy(), top.times.to_numpy(), model))
    space = total + distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times, model = shared.value
        for piece in slices(batches):
            tokens, first = token_stream(piece.column("text"))
            n = len(piece)
            row = np.repeat(np.arange(n), np.diff(first))
            place = np.searchsorted(frequent, tokens.view(np.int64))
            place[place == len(frequent)] = 0
            known = frequent[place] == tokens.view(np.int64) if len(frequent) else np.zeros(len(tokens), bool)
            seen = np.bincount(row[known], minlength=n)
            exact = np.bincount(row[known], np.log10(times[place[known]] + 1.0), minlength=n)

            modelled = np.zeros(n)
            if model is not None:
                modelled = text_scores(first, model.counts(tokens), model.counts(pairs(tokens)), space)

            ids, prints = piece.column("doc_id"), piece.column("print")
            yield _rows(ids, prints, prints, np.ones(n, np.int64), np.diff(first), seen, exact, modelled)
            rare = np.flatnonzero(~known)
            zeros = np.zeros(len(rare))
            whole = zeros.astype(np.int64)
            at = pa.array(row[rare])
            yield _rows(ids.take(at), prints.take(at), pa.array(tokens[rare].view(np.int64)), whole, whole, whole, zeros, zeros)

    columns = "doc_id long, print long, gram long, copies long, n_tokens long, n_known long, exact double, modelled double"
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("print"), "text")
    texts, rows = rows, rows.mapInArrow(score, columns)
    # A text's own row stands under a number that is no word; a rare word's row gets its count here.
    rest = words.join(F.broadcast(spark.createDataFrame(top[["gram"]])), "gram", "left_anti") if len(top) else words
    rows = rows.join(rest, "gram", "left")
    if model is None:
        none = {name: F.lit(0) for name in ("copies", "n_tokens", "n_known", "exact")}
        size = F.octet_length("text")
        size, learned = documents.agg(F.sum(size), F.sum(F.when(learn_from, size))).first()
        share = (learned or 1) / (size or 1)
        scored = _scores_by_slice(texts, counts, count, parts, space, share)
        rows = rows.unionByName(scored.withColumns(none), allowMissingColumns=True)
    met = (F.col("times").isNotNull() & (F.col("copies") == 0)).cast("long")
    rows = rows.groupBy("doc_id", "print").agg(
        F.sum("copies").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + met).alias("n_known"),
        F.sum(F.col("exact") + met * F.log10(F.coalesce("times", F.lit(0)) + 1.0)).alias("exact"),
        F.min("modelled").alias("modelled"),  # 0 in all rows but the text's own
    )
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    share = {name: (F.col(name) / F.col("copies")).alias(name) for name in ("n_tokens", "n_known", "exact")}
    rows = rows.select("doc_id", "modelled", *share.values())
    return rows.select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("exact") - F.col("n_tokens") * F.log10(F.lit(float(space)))).alias("base_score"),
        F.col("modelled").alias("score"),
    )


def _rows(ids, prints, grams, *numbers: np.ndarray) -> pa.RecordBatch:
    names = ["doc_id", "print", "gram", "copies", "n_tokens", "n_known", "exact", "modelled"]
    return pa.RecordBatch.from_arrays([ids, prints, grams, *map(pa.array, numbers)], names=names)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; one id in seven is held out of the model's training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
