"""Joining a derived table back to the rows it came from.

Derived tables (per-window bars, for instance) are usually small, but nothing
guarantees it: a table per series grows with the series, and its keys are text
of any width. So each one is written to the shared checkpoint folder, which
also cuts its lineage, its size in bytes is measured there, and it is broadcast
only within a limit. Beyond it the join is a shuffle join, whose keys can be spread
over several tasks each, so that one busy window does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.session import free_shuffles, scratch_path

# Largest derived table that is broadcast. Each executor and the driver hold one copy.
BROADCAST_BYTE_LIMIT = 64 << 20

# What a row's fixed-width value takes at most in a broadcast hash table, with its share of the row's header.
VALUE_BYTES = 24

# Tasks over which a shuffle join spreads the rows of one key.
SPREAD = 16


def materialize(df: DataFrame, name: str = "derived") -> DataFrame:
    """Write a derived table below the checkpoint folder and read it back.

    A single write pass (``DataFrame.checkpoint`` would compute an unpersisted
    input twice). The read-back table has no lineage, so a lost executor
    never recomputes the input, and Spark sees its real size. The shuffle files
    behind it are removed at once, so a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with free_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _fixed_bytes(kind: T.DataType) -> int | None:
    """What a value of a fixed width takes inside an array; None where the width differs by value."""
    if isinstance(kind, T.StructType):
        fields = [_fixed_bytes(field.dataType) for field in kind]
        return None if None in fields else 16 + sum(fields)
    return 8 if isinstance(kind, (T.IntegralType, T.FractionalType, T.DatetimeType, T.BooleanType)) and not isinstance(kind, T.DecimalType) else None


def table_bytes(df: DataFrame) -> int:
    """An upper estimate of a table's size in memory, from one pass over it."""
    fixed, measured = VALUE_BYTES, []
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        fixed += VALUE_BYTES
        if kind in ("string", "binary"):
            measured.append(F.octet_length(column))
        elif kind == "array" and _fixed_bytes(field.dataType.elementType):
            measured.append(F.size(column).cast("long") * _fixed_bytes(field.dataType.elementType))
        elif kind in ("array", "map", "struct"):
            # Text of a nested value has at least one character for each value in it.
            measured.append(F.length(F.to_json(F.struct(column))) * F.lit(8))
    width = sum((F.coalesce(m, F.lit(0)) for m in measured), F.lit(fixed))
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def join_by_size(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTE_LIMIT,
    written: bool = False,
    spread: str | None = None,
) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when its measured size is within ``max_bytes``.

    ``small`` is written by :func:`materialize` first, unless it was
    ``written`` before, so measuring it costs one pass over a small table.

    ``spread`` names a column of ``big`` by which a shuffle join deals out the
    rows of one key. Each part meets its own copy of the key's row, and an
    aggregation by key that follows sums the parts first. (Adaptive execution
    does not split a key whose aggregation reuses the join's partitioning.)
    """
    if not written:
        small = materialize(small)
    if table_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), on=on, how=how)
    if spread is None:
        return big.join(small, on=on, how=how)
    keys = [on] if isinstance(on, str) else list(on)
    big = big.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(SPREAD)).cast("int"))
    small = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return big.join(small, on=[*keys, "_part"], how=how).drop("_part")
