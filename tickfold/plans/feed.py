"""Kafka-shaped captured records as raw ticks, and the bar jobs over them.

A capture may hold a record twice (same topic, partition and offset, equal in
every column); such copies count once. Resends (a new offset with the same
content) are distinct records and stay. Kafka gives no order across
partitions, so the arrival order used by every feed job is (record time,
partition, offset), with the topic as a last tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.sources.ticks import RAW_TICK_COLUMNS

ARRIVAL_ORDER = ("timestamp", "partition", "offset", "topic")


def _in_arrival_order(distinct: DataFrame) -> DataFrame:
    """Distinct records decoded to text, numbered by one range shuffle on the arrival order."""
    ordered = distinct.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER)
    return ordered.select(
        "topic",
        "partition",
        "offset",
        F.monotonically_increasing_id().alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def feed_ticks(records: DataFrame) -> DataFrame:
    """Distinct records decoded to text, with a unique ascending ``seq``.

    Plan: copies are dropped first, by an aggregation that also drops them
    on the map side, so a record captured very many times reaches the
    shuffle once per task rather than once per copy; then one range shuffle
    on the arrival order over the distinct records. Rows are sorted within
    each partition, and ``monotonically_increasing_id`` (partition index in
    the high bits, position in the low bits) gives a seq that rises with the
    arrival order without a single-partition sort.

    The range boundaries are sampled anew by each Spark job that runs this
    plan, so the numbering is only stable within one job: a caller that uses
    ``seq`` in several jobs writes the result once and reads it back.
    """
    # Copies are identical in every column, so distinct rows are distinct
    # records; grouping on the whole row keeps this a hash aggregation.
    return _in_arrival_order(records.distinct())


def feed_as_ticks(records: DataFrame) -> DataFrame:
    """Feed ticks in the raw tick shape (seq, key, value, ts) for the bar jobs."""
    return feed_ticks(records).select(*RAW_TICK_COLUMNS)


def arrival_ticks(distinct: DataFrame) -> DataFrame:
    """Like :func:`feed_as_ticks`, for records without copies: saves the search for them."""
    return _in_arrival_order(distinct).select(*RAW_TICK_COLUMNS)


def partition_ticks(records: DataFrame) -> DataFrame:
    """Distinct records as ticks of their topic partition, whose offsets are their arrival order."""
    return records.select(
        "topic",
        "partition",
        F.col("offset").alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )
