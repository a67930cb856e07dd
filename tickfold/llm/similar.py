"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two similar sets differ in few shingles. So the range of shingle hashes is cut
into more segments than two partners of a size band may differ in: in at least
one segment they hold the same subset. Each set is indexed under a hash of its
subset in every segment, and sets that share such a signature are candidates.
Wider segments may differ by one shingle, and are indexed under their subset
and everything that remains after one deletion. They are more selective but
take more signatures; for each band, the mix with the lowest expected cost is
used.

Empty subsets say nothing, so they are left out, and a band has spare segments
for them. A set with more empty segments than that is indexed again under
another hash. Candidates are always checked on their whole texts, so the links
found are exactly those with the similarity asked for.

Equal sets are one class from the start, and within a signature every set is
compared to the smallest id first. Only sets that are still unconnected after
that meet in pairs, and only under signatures that few sets have. Sets under
the others are often copies of one text, each changed so much that hardly two
are similar. What they share tells nothing, so they meet by their rarest
shingles instead: two similar sets must share one of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.llm.graph import components
from tickfold.llm.words import NOT_SPACE, codes, mix, shingle_sets, slices, split_words
from tickfold.operators.joins import join_by_size, materialize

SHINGLE_WORDS = 5
PERCENT = 80

# A size band ends where sets are a quarter larger than at its start.
BAND_GROWTH = 1.25

# Hashes under which a set is indexed while it has too many empty segments; the last one indexes those too.
LEVELS = 3

# For the cost of an index: the share of shingles that come from widely repeated passages,
# and the share of all documents that hold such a passage and are of one size band.
COMMON_SHINGLES = 0.05
COMMON_DOCUMENTS = 0.0005

# Sets that are still unconnected meet in pairs under signatures that at most so many have.
FEW = 40

# 64-bit words in the parity map of a shingle set.
PARITY_WORDS = 8

# Documents whose shingles tell common from rare ones. Any order finds all pairs; a good one compares fewer.
ORDER_SAMPLE = 256

# Cells in which their shingles are counted.
LOAD_CELLS = 1 << 20

# Sets with one rare shingle that a task compares to others at once.
BLOCK = 1000


@dataclass(frozen=True)
class Band:
    """How sets whose larger partner has ``low`` to ``high`` shingles are indexed.

    The first ``plain`` segments are one unit wide, the ``loose`` ones two.
    ``spare`` units may be empty.
    """

    number: int
    low: int
    high: int
    plain: int
    loose: int
    spare: int

    @property
    def units(self) -> int:
        return self.plain + 2 * self.loose

    def borders(self) -> np.ndarray:
        """Upper hash borders of all segments but the last."""
        ends = np.cumsum(np.r_[np.ones(self.plain), np.full(self.loose, 2.0)])[:-1]
        return (ends / self.units * 2.0**64).astype(np.uint64)


def allocate(low: int, high: int, percent: int, documents: int) -> tuple[int, int, int]:
    """The cheapest (plain, loose, spare) for partners of up to ``high`` shingles.

    The cost of a plan is the number of signatures of a set plus the number of
    unrelated sets it is expected to meet: those that share a widely repeated
    passage and nothing else in a segment.
    """
    differ = 2 * high * (100 - percent) // (100 + percent)
    if not differ:
        return 1, 0, 0
    best = None
    for part in (0.0, 0.25, 0.5, 0.75, 1.0):
        spare = 0
        for _ in range(12):
            units = differ + 1 + spare
            loose = int(units * part / 2)
            plain = units - 2 * loose
            each = low * percent / 100 / units
            empty, thin = exp(-each), exp(-2 * each) * (1 + 2 * each)
            mean = plain * empty + 2 * loose * thin
            spread = sqrt(plain * empty * (1 - empty) + 4 * loose * thin * (1 - thin))
            wanted = min(int(mean + 2 * spread + 1), differ + 1)
            if wanted <= spare:
                break
            spare = wanted
        rest = each * (1 - COMMON_SHINGLES)
        met = plain * (exp(-rest) - empty) + loose * (exp(-2 * rest) * (1 + 2 * rest) - thin)
        cost = plain + loose * (1 + 2 * each) + met * COMMON_DOCUMENTS * documents
        if best is None or cost < best[0]:
            best = (cost, plain, loose, spare)
    return best[1:]


@lru_cache(maxsize=8)
def _bands(percent: int, documents: int) -> list[Band]:
    return []


def bands_for(size: int, percent: int, documents: int) -> list[Band]:
    """The bands of all possible larger partners of a set, its own band included."""
    bands = _bands(percent, documents)
    largest = size * 100 // percent
    while not bands or bands[-1].high < largest:
        low = bands[-1].high + 1 if bands else 1
        high = max(low, int(low * BAND_GROWTH) - 1)
        bands.append(Band(len(bands), low, high, *allocate(low, high, percent, documents)))
    return [b for b in bands if b.high >= size and b.low <= largest]


@lru_cache(maxsize=4096)
def _index_parts(band: Band, level: int) -> tuple[np.ndarray, np.ndarray]:
    tags = codes(band.plain + band.loose, seed=1000 + band.number * LEVELS + level)
    return band.borders(), tags


def signatures(shingles: np.ndarray, percent: int, documents: int) -> Iterator[tuple[np.ndarray, int]]:
    """Signature hashes of one set, and how many a similar set shares with it at least."""
    for band in bands_for(len(shingles), percent, documents):
        for level in range(LEVELS):
            last = level == LEVELS - 1
            borders, tags = _index_parts(band, level)
            own = np.sort(mix(shingles + codes(1, seed=50 + level)))
            values = mix(own)
            sums = np.r_[np.zeros(1, np.uint64), np.cumsum(values)]
            cuts = np.r_[0, np.searchsorted(own, borders), len(own)]
            held = np.diff(cuts)
            subset = sums[cuts[1:]] - sums[cuts[:-1]]
            found = mix(subset ^ tags)
            loose = np.arange(len(held)) >= band.plain
            weak = int((held[~loose] == 0).sum() + 2 * (held[loose] <= 1).sum())
            enough = last or weak <= band.spare
            if not last:
                found = found[held > 0]
            if band.loose:
                segment = np.repeat(np.arange(len(held)), held)
                shrunk = loose[segment] & ((held[segment] > 1) | last)
                rest = subset[segment[shrunk]] - values[shrunk]
                found = np.r_[found, mix(rest ^ tags[segment[shrunk]])]
            need = 1 if last else max(1, band.spare + 1 - weak)
            yield found, (need + 1) // 2 if band.loose else need
            if enough:
                break


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False)


def shingle_prints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, print_a, print_b): the size and a 128-bit hash of each row's shingle set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            n, a, b = [], [], []
            for own in shingle_sets(split_words(piece.column("text"), NOT_SPACE), size):
                n.append(len(own))
                a.append(mix(own).sum(dtype=np.uint64))
                b.append(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            prints = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n, pa.int64()), *prints], names=["doc_id", "n_shingles", "print_a", "print_b"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(read, "doc_id long, n_shingles long, print_a long, print_b long")


def _signature_rows(documents: DataFrame, size: int, percent: int, count: int) -> DataFrame:
    """(signature, doc_id, need) of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found, needs, rows = [], [], []
            for i, own in enumerate(shingle_sets(split_words(piece.column("text"), NOT_SPACE), size)):
                for some, need in signatures(own, percent, count) if len(own) else ():
                    found.append(some)
                    needs.append(np.full(len(some), need, dtype=np.int32))
                    rows.append(np.full(len(some), i))
            if found:
                ids = _ids(piece)[np.concatenate(rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(ids, pa.int64()), pa.array(np.concatenate(needs))],
                    names=["signature", "doc_id", "need"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "signature long, doc_id long, need int")


def similar_pairs(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts' shingle sets are similar enough, by whole sets."""
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    second = join_by_size(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), pairs, "b", written=True)
    hubs = pairs.select("a").distinct()
    first = join_by_size(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), hubs, "a")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_id, held = None, None
        for piece in slices(batches, "text_b"):
            keep = []
            a = piece.column("a").to_pylist()
            for i, own in enumerate(shingle_sets(split_words(piece.column("text_b"), NOT_SPACE), size)):
                text = piece.column("text_a").slice(i, 1)
                if (a[i], text[0]) != held_id:
                    held_id = (a[i], text[0])
                    held = next(shingle_sets(split_words(text, NOT_SPACE), size))
                both = len(np.intersect1d(own, held, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(own) + len(held) - both))
            yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = second.join(first, "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(check, "a long, b long")


def _shingle_loads(documents: DataFrame, size: int) -> np.ndarray:
    """How many shingles fall into each of ``LOAD_CELLS`` cells, in up to ``ORDER_SAMPLE`` of the ``documents``.

    The sample is the same for the same ids. Ids are chosen first, so only its texts are sent.
    """
    ids = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDER_SAMPLE)
    sample = join_by_size(documents, ids, "doc_id", how="left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(LOAD_CELLS, dtype=np.int64)
        for piece in slices(batches):
            for own in shingle_sets(split_words(piece.column("text"), NOT_SPACE), size):
                np.add.at(loads, own % LOAD_CELLS, 1)
        cells = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(loads[cells])], names=["cell", "held"])

    cells = sample.select("text").mapInArrow(count, "cell long, held long").groupBy("cell").agg(F.sum("held").alias("held"))
    found = cells.toArrow()
    loads = np.zeros(LOAD_CELLS, dtype=np.int64)
    loads[found.column("cell").to_numpy()] = found.column("held").to_numpy()
    return loads


def _able_rows(rows: DataFrame) -> DataFrame:
    """The ``rows`` (shingle, label, n, reach, ...) that may have a partner under their shingle.

    ``reach`` is the size of the largest set that a set can be similar to if this
    is the first shingle they share. A partner has another label, is within reach,
    and reaches as far as this set. Most sets that share a common shingle have the
    same label or share it too late, so few are left however many there are.
    """
    parts = rows.groupBy("shingle", "label").agg(F.min("n").alias("least"), F.max("reach").alias("farthest"))

    def best_other(column: str, order: Column) -> Column:
        """The best value among the shingle's other labels: the first in order or, for the first one, the second."""
        ordered = Window.partitionBy("shingle").orderBy(order)
        best = F.first(column).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(best, F.lead(column).over(ordered))

    parts = parts.select(
        "*", best_other("least", F.asc("least")).alias("other_least"), best_other("farthest", F.desc("farthest")).alias("other_farthest")
    )
    able = parts.where("other_least <= farthest and other_farthest >= least").drop("least", "farthest")
    met = join_by_size(rows, able, ["shingle", "label"]).where("other_least <= reach and other_farthest >= n")
    return met.select(*rows.columns)


def _rare_shingle_pairs(documents: DataFrame, labels: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (a, b) of ``documents`` with different labels that may be similar, by their rarest shingles.

    Of ``n`` shingles, a similar set holds all but a few. So the first few of
    both sets, in any order that is the same for all sets, have one in common.
    Shingles that are rare in a sample come first, so few unrelated sets meet;
    with a poor sample more sets meet, but none is missed. Under each shingle, only
    sets that may have a partner with another label are compared (:func:`_able_rows`).
    If they are still a crowd, they are cut into blocks, which meet in tasks of their own.

    Each set also has a parity map: a shingle flips one of its bits. Every bit in
    which two maps differ stands for at least one shingle that only one set
    holds, so pairs whose maps differ in too many bits are not similar.
    """
    loads = documents.sparkSession.sparkContext.broadcast(_shingle_loads(documents, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            first, places, held, maps = [], [], [], []
            for own in shingle_sets(split_words(piece.column("text"), NOT_SPACE), size):
                n = len(own)
                order = np.lexsort((own, loads.value[own % LOAD_CELLS]))
                first.append(own[order[: n + n * -percent // 100 + 1]])
                places.append(np.arange(1, len(first[-1]) + 1))
                held.append(n)
                odd = np.bincount((own >> np.uint64(32)) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) % 2
                maps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            kept = [len(some) for some in first]
            numbers = [np.concatenate(first).view(np.int64), np.repeat(_ids(piece), kept), np.repeat(held, kept), np.concatenate(places)]
            words = pa.array(np.repeat(np.array(maps), kept, axis=0).ravel(), pa.int64())
            starts = pa.array(np.arange(sum(kept) + 1) * PARITY_WORDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in numbers), pa.ListArray.from_arrays(starts, words)],
                names=["shingle", "doc_id", "n", "place", "map"],
            )

    rows = documents.select("doc_id", "text").mapInArrow(read, "shingle long, doc_id long, n long, place long, map array<long>")
    # From the first shingle that two sets share, enough of each must be left for what they have to share.
    reach = F.expr(f"(n - place + 1) * {(100 + percent) / percent} - n + 1e-6").alias("reach")
    rows = materialize(rows.join(labels, "doc_id").select("shingle", "doc_id", "n", "label", "map", reach), "rare-shingles")
    rows = materialize(_able_rows(rows), "open-shingles")
    share = f"(n + n_other) * {percent / (100 + percent)} - 1e-9"
    differ = " + ".join(f"bit_count(map[{i}] ^ map_other[{i}])" for i in range(PARITY_WORDS))
    near = "n_other <= reach and n <= reach_other"
    similar = F.expr(f"label < label_other and {near} and n + n_other - ({differ}) >= 2 * ({share})")

    def meet(rows: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
        others = others.withColumnsRenamed({name: f"{name}_other" for name in ("doc_id", "n", "label", "map", "reach")})
        a, b = F.least("doc_id", "doc_id_other").alias("a"), F.greatest("doc_id", "doc_id_other").alias("b")
        return rows.join(others, on).where(similar).select(a, b)

    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    crowds = materialize(rows.groupBy("shingle").agg(blocks).where("blocks > 1"), "crowded-shingles")
    few = join_by_size(rows, crowds, "shingle", how="left_anti", written=True)
    many = join_by_size(rows, crowds, "shingle", written=True)
    own = many.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).drop("blocks")
    every = many.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")
    return meet(few, few, ["shingle"]).unionByName(meet(own, every, ["shingle", "block"])).distinct()


def similar_documents(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, linked_to) of every row.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is
    the smallest id that links lead to, the own one included, and ``linked_to``
    a document whose link with this one was checked on whole texts, null if it
    has none. Not every link within a component is looked for. A text with fewer
    words is one shingle; null, empty and blank texts have none and no links.
    Rows with the same id are one document. A null id has no component.
    """
    prints = materialize(shingle_prints(documents, size), "shingle-prints")
    known = prints.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("class_id"), F.max("doc_id").alias("other_id"))
    classes = classes.where("class_id < other_id").drop("other_id")
    members = join_by_size(known.select("doc_id", "print_a", "print_b"), classes, ["print_a", "print_b"], how="left", spread="doc_id")
    members = members.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    members = materialize(members.distinct(), "shingle-classes")
    copies = members.groupBy("doc_id").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    copies = copies.where("least < doc_id and most < doc_id").select("doc_id")
    single = join_by_size(documents.where("doc_id is not null").select("doc_id", "text"), copies, "doc_id", how="left_anti")

    count = prints.count()
    scale = 1 << max(count, 1).bit_length()  # the plan need not change with every row
    rows = _signature_rows(single, size, percent, scale)
    stats = rows.selectExpr(
        "*", "min(doc_id) over (partition by signature) as hub", "max(doc_id) over (partition by signature) as top"
    )
    shared = materialize(stats.where("hub < top").drop("top"), "shared-signatures")
    enough = F.count(F.lit(1)) >= F.min("need")
    stars = shared.where("hub < doc_id").groupBy(F.col("hub").alias("a"), F.col("doc_id").alias("b")).agg(enough.alias("enough"))
    stars = materialize(stars.where("enough").select("a", "b"), "star-pairs")
    links = materialize(similar_pairs(stars, single, size, percent), "star-links")

    labels = components(links)
    placed = shared.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("label", F.coalesce("component_id", "doc_id")).select("signature", "doc_id", "need", "label")
    labelled = [F.min("label").alias("least"), F.max("label").alias("most")]
    mixed = placed.groupBy("signature").agg(*labelled).where("least < most").select("signature")
    placed = placed.join(mixed, "signature")
    # A set that meets others under fewer signatures than similar sets share has no partner left.
    able = placed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("met"), F.min("need").alias("least")).where("met >= least")
    placed = materialize(placed.join(able.select("doc_id"), "doc_id"), "open-signatures")
    mixed = placed.groupBy("signature").agg(*labelled, (F.count(F.lit(1)) > FEW).alias("crowded")).where("least < most")
    placed = materialize(placed.join(mixed.select("signature", "crowded"), "signature"), "open-signatures")
    crowd = materialize(placed.where("crowded").select("doc_id", "label").distinct(), "crowded-documents")
    few = placed.where("not crowded").drop("crowded").join(crowd.select("doc_id", F.lit(True).alias("in_crowd")), "doc_id", "left")
    few = few.select("signature", "doc_id", "need", "label", F.coalesce("in_crowd", F.lit(False)).alias("in_crowd"))
    other = few.toDF("signature", "b", "need_b", "label_b", "in_crowd_b")
    met = few.join(other, "signature").where("label <> label_b and doc_id < b and not (in_crowd and in_crowd_b)")
    enough = F.count(F.lit(1)) >= F.min(F.greatest("need", "need_b"))
    met = met.groupBy(F.col("doc_id").alias("a"), "b").agg(enough.alias("enough")).where("enough").select("a", "b")
    crowded = join_by_size(single, crowd.select("doc_id"), "doc_id", how="left_semi")
    met = met.unionByName(_rare_shingle_pairs(crowded, crowd, size, percent))
    open_pairs = materialize(met.join(stars, ["a", "b"], "left_anti"), "open-pairs")
    more = materialize(similar_pairs(open_pairs, single, size, percent), "open-links")

    same = members.where("class_id < doc_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
    labels = components(labels.toDF("a", "b").unionByName(more).unionByName(same))
    found = links.unionByName(more).unionByName(same)
    found = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = labels.join(found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("linked_to")), "node")
    result = prints.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "linked_to")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
