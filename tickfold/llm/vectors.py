"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosines.

Vectors are scaled to length 1, so a cosine is a Euclidean distance. A table
projects them on a few random normal directions and cuts each projection into
equal steps; near vectors mostly fall into the same cell. Several tables with
directions of their own make it unlikely that a pair misses all of them. Pairs
that share a cell are checked by their exact cosine in double precision.

Equal vectors are one point with a weight. Small cells are compared together;
a crowded cell's points are cut into blocks of bounded size, and blocks meet in
pairs, so it is spread over many tasks and no task holds it whole. A pair is counted in the first table
that brings it together. What leaves a task is each point's number of links
and one link to a smaller point that connects it, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.graph import components
from tickfold.operators.joins import materialize

LEAST_COSINE = 0.95

# At the distance of cosine 0.95, a table brings a pair together with a chance
# of 0.31, and all tables together with 0.99.
TABLES = 14
DIRECTIONS = 4
STEP = 1.0

# Points in a block; two blocks of 768 dimensions take 24 MB in double precision.
BLOCK = 2000


def cells(unit: np.ndarray, tables: int = TABLES, seed: int = 11) -> np.ndarray:
    """Each unit vector's cell in every table, as one number per table."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(unit.shape[1], tables * DIRECTIONS))
    shift = random.uniform(0, STEP, tables * DIRECTIONS)
    steps = np.floor((unit @ directions + shift) / STEP).astype(np.int64).reshape(-1, tables, DIRECTIONS)
    factors = random.integers(1, 2**62, DIRECTIONS) | 1
    return (steps * factors).sum(axis=2)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for length, same in batch.groupby(batch.embedding.map(len)):
            yield same.assign(cells=list(cells(_unit(same.embedding)) + int(length)))


def _local_components(near: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The smallest point that links within a block lead to, for each of its points."""
    labels = points.copy()
    rows, columns = np.nonzero(near)
    while len(rows):
        before = labels.copy()
        np.minimum.at(labels, rows, before[columns])
        if (labels == before).all():
            break
    return labels


def _block_links(least: float):
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Each point's links within its cell and block, or between two blocks, and a point it is connected to."""
        table, _, own, other = key
        rows = rows.sort_values("point")
        unit, block = _unit(rows.embedding), rows.block.to_numpy()
        near = unit @ unit.T >= least
        if own != other:
            near &= block[:, None] != block[None, :]
        found = np.stack(rows.cells.to_list())
        near &= found[:, table, None] == found[None, :, table]
        for earlier in range(table):
            near &= found[:, earlier, None] != found[None, :, earlier]
        np.fill_diagonal(near, False)
        points = rows.point.to_numpy()
        result = pd.DataFrame({"point": points, "links": near @ rows.weight.to_numpy(), "to": _local_components(near, points)})
        return result[result.links > 0]

    return links


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows found with a cosine of ``least`` or more,
    equal vectors included; ``component_id`` is the smallest id that links lead
    to. Vectors that are null, empty or zero, or hold a null or non-finite
    component, and rows with a null id have no links. Only vectors of the same
    length are compared.
    """
    # Single precision travels as it is; cosines are taken in double precision either way.
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType(), vectors.schema["embedding"].dataType.containsNull)
    kind = "array<float>" if single else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    keys = [F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(5), "embedding").alias("key_b")]
    rows = rows.withColumn("usable", usable)
    points = rows.where("usable").groupBy(*keys).agg(
        F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("embedding")
    )
    schema = f"key_a long, key_b long, point long, weight long, embedding {kind}, cells array<long>"
    points = materialize(points.mapInPandas(_with_cells, schema), "vector-cells")

    # Ids find out which cells hold others; a vector then goes to those cells only.
    in_cell = points.select("point", F.posexplode("cells").alias("table", "cell"))
    crowds = in_cell.groupBy("table", "cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    shared = in_cell.join(crowds.where("n > 1").drop("n"), ["table", "cell"])
    shared = shared.groupBy("point").agg(F.collect_list(F.struct("table", "cell", "blocks")).alias("shared"))
    met = points.select("point", "weight", "embedding", "cells").join(shared, "point")
    met = met.select("point", "weight", "embedding", "cells", F.inline("shared"))
    met = met.withColumn("block", F.pmod(F.xxhash64("point"), "blocks").cast("int"))
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("own", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
    # Small cells share a group, as many as make about half a block; a crowded cell's blocks have groups of their own.
    groups = max(1, 2 * points.count() // block)
    met = met.withColumn("group", F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(groups))).otherwise(F.col("cell")))
    links = met.groupBy("table", "group", "own", "other").applyInPandas(_block_links(least), "point long, links long, to long")
    links = materialize(links, "vector-links")

    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    labels = components(links, "point", "to").withColumnRenamed("node", "point")
    classes = points.select("key_a", "key_b", "point", "weight").join(counts, "point", "left").join(labels, "point", "left")
    result = rows.select("vec_id", "usable", *keys).join(classes, ["key_a", "key_b"], "left")
    n_links = F.when(F.col("usable"), F.col("weight") - 1 + F.coalesce("links", F.lit(0))).otherwise(0)
    label = F.when(F.col("usable"), F.coalesce("component_id", "point")).otherwise(F.col("vec_id"))
    return result.select("vec_id", n_links.alias("n_links"), label.alias("component_id"))


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings (cosine 0.95 or more); the first of each group is kept."""
    found = similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
