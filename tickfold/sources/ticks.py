"""Sources: the raw tick log, Kafka-shaped captured records and the bar log.

Every reader fixes its schema (no inference) and checks record times the way
the tick jobs require: a null or pre-1970 record time fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TICK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
RAW_TICK_COLUMNS = tuple(f.name for f in RAW_TICK_SCHEMA.fields)

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BAR_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the schema's columns, failing when one is missing or mistyped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"{what}: missing column {f.name!r}")
        if have[f.name] != f.dataType:
            raise ValueError(f"{what}: column {f.name!r} is {have[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    return df.select(*[f.name for f in schema.fields])


def valid_record_time(ts: Column | str) -> Column:
    """Filter condition that raises on a null or pre-1970 record time.

    Use it as the first filter after the scan: evaluated in a projection, it
    would be skipped for rows that a later filter removes.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(
        c.isNull() | (F.unix_micros(c) < 0),
        F.raise_error(F.concat(F.lit("invalid record time: "), F.coalesce(c.cast("string"), F.lit("null")))),
    ).otherwise(F.lit(True))


def raw_ticks(df: DataFrame) -> DataFrame:
    """Raw ticks (seq, key, value, ts) with the time check applied first."""
    return check_schema(df, RAW_TICK_SCHEMA, "tick records").where(valid_record_time("ts"))


def read_tick_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a tick log (Parquet) as raw ticks."""
    return raw_ticks(spark.read.parquet(path))


def feed_records(df: DataFrame) -> DataFrame:
    """Kafka-shaped records with the schema and time checks applied."""
    return check_schema(df, FEED_RECORD_SCHEMA, "feed records").where(valid_record_time("timestamp"))


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    return feed_records(spark.read.parquet(path))


def read_bar_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read the encoded-bar log as captured, copies included: enough where only the latest update counts."""
    return check_schema(spark.read.parquet(path), BAR_RECORD_SCHEMA, "bar records")


def read_bar_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the encoded-bar log; each (topic, partition, offset) counts once.

    Repeated captures of a record are identical in every column, so distinct
    rows are distinct records. Grouping on the whole row keeps the
    de-duplication a hash aggregation, and it drops copies on the map side
    first, so a record captured very many times reaches the shuffle once per
    task.
    """
    return read_bar_updates(spark, path).distinct()
