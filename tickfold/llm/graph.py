"""Connected components of a link table, by shrinking it to stars on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.joins import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Each (u, v) with ``least``, the smallest v of its u; a hub's rows stay spread over tasks."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component_id) of every node that has a link; the id is the component's smallest node.

    Rounds of two steps link each node's larger neighbours, then its smaller
    ones, to the smallest node around it, until every component is a star.
    The number of rounds grows with the logarithm of a component's diameter,
    and each round's table is written to the shared checkpoint folder. Links
    with a null end, loops and repeated links change nothing.
    """
    def checksum(rows: DataFrame):
        return rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()

    rows = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    rows = materialize(rows.where("u > v").distinct(), "links")
    before = checksum(rows)
    while True:
        both = rows.unionByName(rows.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            _with_least(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
            .distinct()
        )
        near = _with_least(larger)
        smaller = near.select("u", F.col("least").alias("v")).unionByName(
            near.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        )
        rows = materialize(smaller.distinct(), "links")
        now = checksum(rows)
        if now == before:
            break
        before = now
    stars = rows.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    return stars.unionByName(stars.select("component_id", "component_id").distinct().toDF("node", "component_id"))
