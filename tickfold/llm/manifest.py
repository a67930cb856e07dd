"""A Merkle manifest of a document table: one root hash, and a proof for every document.

Each source is a tree: its documents' digests in order of their ids are the
leaves, and every three neighbouring nodes are hashed into one until one is
left. The sources' roots are the leaves of a last tree, whose root stands for
the whole table.

Builders work side by side. Each takes a segment of neighbouring leaves that is
a complete subtree, and appends the nodes to a log in the order in which they
are complete: a node comes right after its last child. So a node's position in
the log follows from how many nodes end before it, and siblings are read from
the log by position, without links or a search. A segment's topmost node is a
leaf for the builders of the next tier, until each tree is one segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.joins import join_by_size, materialize

ARITY = 3

# A segment's height; it has three to the power of that many leaves.
SEGMENT_HEIGHT = 5

DIGEST_BYTES = 32

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEPS = "array<struct<left:string,right:string>>"


def document_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """The SHA-256 of a row's fields: each its length in bytes, a colon and its text; ``-`` for null."""
    parts = []
    for field in fields:
        text = F.col(field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(leaves: int, most: int) -> int:
    """How often a tree's nodes are hashed in threes until one is left; segments of larger trees have the full height."""
    height = 0
    while height < most and ARITY**height < leaves:
        height += 1
    return height


def completion_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of the subtree over ``leaves``, each one as soon as its last child is complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def append(node: str, level: int) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < height and len(open_runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        append(_hash(run), level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def log_position(level: int, number: int, leaves: int, height: int) -> int:
    """Where the log of a subtree over ``leaves`` has node ``number`` of a level.

    The node ends at one leaf. Before it stand all nodes that end at earlier
    leaves, and those below it that end at the same one.
    """
    last = min((number + 1) * ARITY**level, leaves) - 1
    return sum(last // ARITY**lower for lower in range(height + 1)) + level


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``index``, a row's place in its ``tree`` by ``order``, and ``n``, the rows of the tree.

    Rows are sorted over all tasks and counted per task and tree, so a tree
    that holds most rows is spread like any other. Equal rows count singly.
    """
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    keys = ["tree", *order, "_row"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    part, at = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")
    placed = materialize(placed.select("*", part, at), "sorted-leaves")
    runs = placed.groupBy("tree", "_part").agg(F.min("_at").alias("begin"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("begin")).alias("_shift"), F.sum("held").over(tree).alias("n"))
    joined = join_by_size(placed, runs, ["tree", "_part"])
    return joined.withColumn("index", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def _append(segment_height: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each segment's log."""
        for batch in batches:
            logs, tops = [], []
            for leaves, n in zip(batch.column("leaves"), batch.column("n").to_pylist(), strict=True):
                nodes = completion_log(leaves.values.field("digest").to_pylist(), _height(n, segment_height))
                logs.append(bytes.fromhex("".join(nodes)))
                tops.append(nodes[-1])
            columns = [*batch.columns, pa.array(logs, pa.binary()), pa.array(tops, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "log", "top"])

    return write


def build_tiers(leaves: DataFrame, segment_height: int = SEGMENT_HEIGHT) -> list[DataFrame]:
    """The logs of all segments, lowest tier first, of ``leaves`` (tree, index, n, digest, row).

    One row per segment: tree, block (its number in the tree's tier), n (leaves
    of the tree's tier), leaves, log and top. A tree's last segment is its root's.
    """
    tiers, size = [], ARITY**segment_height
    while True:
        block = F.floor(F.col("index") / size).alias("block")
        rows = F.sort_array(F.collect_list(F.struct("index", "digest", "row"))).alias("leaves")
        segments = leaves.groupBy("tree", block, "n").agg(rows)
        schema = f"tree string, block long, n long, leaves {segments.schema['leaves'].dataType.simpleString()}, log binary, top string"
        tiers.append(materialize(segments.mapInArrow(_append(segment_height), schema), "segment-logs"))
        leaves = tiers[-1].where(F.col("n") > size).select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("row")
        )
        if leaves.isEmpty():
            return tiers


def _extract(segment_height: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each leaf's siblings from the segment's log, and add the steps above the segment."""
        for batch in batches:
            for i in range(batch.num_rows):
                log = batch.column("log")[i].as_py()
                rows, height = batch.column("leaves")[i].values, _height(batch.column("n")[i].as_py(), segment_height)
                above = tuple((step["left"], step["right"]) for step in batch.column("above")[i].as_py() or ())
                count = len(rows)

                def node(level: int, number: int) -> str:
                    at = DIGEST_BYTES * log_position(level, number, count, height)
                    return log[at : at + DIGEST_BYTES].hex()

                @cache
                def steps(level: int, number: int) -> tuple:
                    if level == height:
                        return above
                    first, width = number - number % ARITY, -(-count // ARITY**level)
                    left = "".join(node(level, k) for k in range(first, number))
                    right = "".join(node(level, k) for k in range(number + 1, min(first + ARITY, width)))
                    return (left, right), *steps(level + 1, number // ARITY)

                paths = [steps(0, k) for k in range(count)]
                flat = [pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)]
                starts = [0]
                for path in paths:
                    starts.append(starts[-1] + len(path))
                found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(flat, ["left", "right"]))
                same = [batch.column(name).take(pa.array([i] * count)) for name in ("tree", "subroot")]
                columns = [*same, rows.field("index"), rows.field("digest"), rows.field("row"), found]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "subroot", "index", "digest", "row", "steps"])

    return read


def extract_proofs(tiers: list[DataFrame], roots: DataFrame, segment_height: int = SEGMENT_HEIGHT) -> DataFrame:
    """(tree, subroot, index, digest, row, steps) of every leaf of the lowest tier.

    ``steps`` has, from the leaf up, the digests left and right of the node
    among those it is hashed with. ``roots`` (tree, subroot, above) gives each
    tree's root and the steps above it.
    """
    found = None
    for segments in reversed(tiers):
        whole = segments.where(F.col("n") <= ARITY**segment_height).select("tree", "block")
        above = join_by_size(roots, whole, "tree").select("tree", "block", "subroot", "above")
        if found is not None:
            above = above.unionByName(found.select("tree", F.col("index").alias("block"), "subroot", F.col("steps").alias("above")))
        kind = segments.schema["leaves"].dataType.elementType["row"].dataType.simpleString()
        schema = f"tree string, subroot string, index long, digest string, row {kind}, steps {STEPS}"
        found = join_by_size(segments, above, ["tree", "block"]).mapInArrow(_extract(segment_height), schema)
    return found


def prove_documents(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    received: DataFrame | None = None,
    segment_height: int = SEGMENT_HEIGHT,
) -> DataFrame:
    """(doc_id, leaf, steps, subroot, root) of every row, and ``received_leaf`` if there are ``received`` rows.

    ``root`` is the same for all rows, ``subroot`` for those of a source. A null
    source is a source of its own and comes first. Rows with the same id are
    leaves of their own, ordered by digest. ``received`` are rows of the same
    fields as somebody else holds them; they are found by id, and of several
    with one id the smallest digest counts. An empty table has no root.
    """
    # A key that keeps the order of sources, null first, and is never null itself.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = documents.select("doc_id", tree.alias("tree"), document_digest(fields).alias("digest"))
    if received is None:
        leaves = leaves.withColumn("received_leaf", F.lit(None).cast("string"))
    else:
        digests = received.select("doc_id", document_digest(fields).alias("digest"))
        leaves = leaves.join(digests.groupBy("doc_id").agg(F.min("digest").alias("received_leaf")), "doc_id", "left")
    leaves = numbered(leaves, ["doc_id", "digest"])
    tiers = build_tiers(leaves.select("tree", "index", "n", "digest", F.struct("doc_id", "received_leaf").alias("row")), segment_height)

    whole = [tier.where(F.col("n") <= ARITY**segment_height).select("tree", "top") for tier in tiers]
    subroots = whole[0]
    for more in whole[1:]:
        subroots = subroots.unionByName(more)
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("digest")), ["row"])
    upper = build_tiers(sources, segment_height)
    top = upper[-1].select("tree", F.col("top").alias("subroot"), F.lit(None).cast(STEPS).alias("above"))
    root = top.first()
    above = extract_proofs(upper, top, segment_height).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("above"))
    found = extract_proofs(tiers, materialize(above, "source-proofs"), segment_height)
    names = ["doc_id", "leaf", "steps", "subroot", "root"] + ["received_leaf"] * (received is not None)
    return found.select(
        "row.*", F.col("digest").alias("leaf"), "steps", "subroot", F.lit(root.subroot if root else None).cast("string").alias("root")
    ).select(*names)


def audit_documents(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Check ``received`` documents against the manifest of ``documents``, each by its own proof.

    Returns doc_id, leaf, subroot, root, proof_sha256 (a digest of the proof's
    siblings), folded_root (what the received document and the proof lead to)
    and verified, for every row of ``documents``. One that was not received, or
    has no id, has no folded_root and is not verified.
    """
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("steps", F.col("received_leaf"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    proven = prove_documents(documents, received=received).withColumn("folded_root", folded)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
