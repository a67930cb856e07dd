"""Upserted tables of streams: one folder of changes per micro-batch, compacted now and then.

A micro-batch writes its latest row per key to ``<output>/batch=n``. Every
``COMPACT_EVERY`` batches, the batch writes the latest row of every key instead,
so the folders before it are no longer needed. They are removed one batch
later, when that batch cannot be replayed any more. A reader takes the latest
row per key of all folders, so older folders that still stand change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.session import remove_older

COMPACT_EVERY = 20


def last_whole_batch(batch_id: int, every: int = COMPACT_EVERY) -> int:
    """The last batch before this one that wrote all keys; -1 if there is none."""
    return batch_id // every * every - 1


def read_upserts(
    spark: SparkSession, output: str, batch_id: int, keys: Sequence[str], schema: T.StructType, every: int = COMPACT_EVERY
) -> DataFrame:
    """The latest row per key as of the batch before ``batch_id``."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])).parquet(output)
    rows = rows.where(F.col("batch").between(last_whole_batch(batch_id, every), batch_id - 1))
    values = [name for name in schema.names if name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return newest.select(*keys, "row.*").select(*schema.names)


def write_upserts(
    latest: DataFrame,
    output: str,
    batch_id: int,
    keys: Sequence[str],
    order: str,
    made: dict[int, str],
    every: int = COMPACT_EVERY,
) -> None:
    """Write a micro-batch's ``latest`` rows, one per key; the row with the largest ``order`` counts.

    ``order`` is a column of the rows, or ``batch``, the number of the batch.
    ``made`` starts empty with each run of the stream and holds the folders it
    wrote; only those are removed. Deletions stay as rows, so an older record
    that is delivered again cannot bring a key back.
    """
    spark = latest.sparkSession
    whole = last_whole_batch(batch_id, every)
    remove_older(spark, made, whole)
    if (batch_id + 1) % every == 0:
        held = spark.read.parquet(output).where(F.col("batch").between(whole, batch_id - 1))
        rows = latest.withColumn("batch", F.lit(batch_id)).unionByName(held)
        values = [c for c in latest.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("row"))
        latest = newest.select(*keys, "row.*")
    made[batch_id] = f"{output}/batch={batch_id}"
    latest.write.mode("overwrite").parquet(made[batch_id])
