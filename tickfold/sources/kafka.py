"""Kafka topics as tick sources (needs Spark's Kafka connector on the classpath).

The records come in the Kafka source's own shape (binary key and value,
topic, partition, offset, timestamp, timestampType), which is what
:func:`tickfold.plans.feed.feed_ticks` and the feed stream take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.sources.ticks import feed_records


def kafka_records(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a topic from the earliest offset, with the record-time check applied."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return feed_records(reader.load())
