"""Sinks: key/value bar records, dead letters and date-partitioned bar tables.

Batch writes are idempotent: a rerun on the same input leaves the same
files. Partitioned tables overwrite only the partitions a run touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.joins import materialize


def write_records(df: DataFrame, path: str) -> None:
    """Write key/value records (bars or dead letters) as Parquet to a new folder; one that exists is an error."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a table partitioned by one column, replacing only the partitions written.

    Rows are clustered by the partition column first, so each task writes few
    files per partition; a large partition is split over several tasks.
    """
    (
        df.hint("rebalance", F.col(partition_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def table_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_new_rows(df: DataFrame, path: str, keys: list[str], partition_column: str) -> int:
    """Append to a partitioned table only the rows whose keys it does not hold yet.

    A rerun on the same input appends nothing, and a run over more input adds
    only the new rows (for bars: the windows that closed since). Only the key
    columns of the existing table are read, for an anti-join. Returns the
    number of rows appended.
    """
    spark = df.sparkSession
    new = df
    if table_exists(spark, path):
        held = spark.read.parquet(path).select(*keys)
        new = df.join(held, on=keys, how="left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.repartition(partition_column).write.mode("append").partitionBy(partition_column).parquet(path)
        return n
    finally:
        new.unpersist()


def upsert_rows(new: DataFrame, path: str, keys: list[str], partition_column: str) -> None:
    """Merge ``new`` into a partitioned table: its rows replace those with the same keys, all others stay.

    Only the partitions of ``new`` are read, and only those in which a row is
    new or has other values are written again. Keys may be null; ``new`` has one
    row per key, and a key keeps its partition. The merged rows are written aside
    first, so a run that fails leaves the table as it was.
    """
    spark = new.sparkSession
    new = materialize(new, "upserted-rows")
    values = F.struct(*[c for c in new.columns if c not in keys and c != partition_column])
    rows = new.select(partition_column, *keys, values.alias("row"), F.lit(True).alias("fresh"))
    exists = table_exists(spark, path)
    if exists:
        touched = [r[0] for r in new.select(partition_column).distinct().collect()]
        held = spark.read.schema(new.schema).parquet(path).where(F.col(partition_column).isin(touched))
        rows = rows.unionByName(held.select(partition_column, *keys, values.alias("row"), F.lit(False).alias("fresh")))
    other = (F.count(F.lit(1)) == 1) | ~F.min("row").eqNullSafe(F.max("row"))
    merged = rows.groupBy(partition_column, *keys).agg(
        F.max_by("row", "fresh").alias("row"), (F.max("fresh") & other).alias("changed")
    )
    merged = materialize(merged, "merged-rows")
    changed = merged.where("changed").select(partition_column).distinct()
    result = merged.join(F.broadcast(changed), partition_column, "left_semi").select(*keys, "row.*", partition_column)
    if not exists or not changed.isEmpty():
        write_partitioned(result, path, partition_column)


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish key/value string records to a Kafka topic (needs the Kafka connector)."""
    (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
