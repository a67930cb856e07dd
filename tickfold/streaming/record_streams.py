"""Streams over Kafka-shaped records: the feed bar job and the bar-log upsert.

Both use ``foreachBatch`` with one output folder per micro-batch, written by
overwrite, so a replayed batch replaces its own output and nothing repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.bars import MINUTE
from tickfold.functions.prices import is_blank
from tickfold.operators.joins import materialize
from tickfold.plans.feed import arrival_ticks, partition_ticks
from tickfold.session import remove_older, temporary_tables
from tickfold.sources.ticks import feed_records
from tickfold.streaming.fold_stream import (
    FINAL,
    RUNNING,
    bar_records,
    fold_micro_batch,
    read_batch_state,
    read_final_bars,
    read_series_state,
    write_bars,
    write_series_state,
)
from tickfold.streaming.upserts import last_whole_batch, write_upserts

# Series that keep their partition's own order.
BY_PARTITION = ("topic", "partition", "key")

# Offsets of one topic partition that are looked up together.
OFFSET_STRETCH = 1 << 16

SEEN_OFFSETS = "topic string, partition int, first long, last long"


def _merged(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ranges that overlap or follow each other."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int")
    groups = ranges.withColumn("_starts", starts).withColumn("_group", F.sum("_starts").over(order))
    return groups.groupBy(*keys, "_group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_group")


def _by_stretch(ranges: DataFrame) -> DataFrame:
    """Ranges cut where a stretch ends, with the number of their ``stretch``."""
    stretches = F.sequence(F.floor(F.col("first") / OFFSET_STRETCH), F.floor(F.col("last") / OFFSET_STRETCH))
    start = F.col("stretch") * OFFSET_STRETCH
    cut = ranges.select("topic", "partition", "first", "last", F.explode(stretches).alias("stretch"))
    return cut.select(
        "topic",
        "partition",
        "stretch",
        F.greatest("first", start).alias("first"),
        F.least("last", start + (OFFSET_STRETCH - 1)).alias("last"),
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges per topic partition that end where a stretch ends."""
    keys = ["topic", "partition", "stretch"]
    stretch = F.floor(F.col("offset") / OFFSET_STRETCH).alias("stretch")
    each = records.where("offset is not null").select("topic", "partition", stretch, "offset")
    # Offsets that follow each other are all as far from their rank.
    run = (F.col("offset") - F.dense_rank().over(Window.partitionBy(*keys).orderBy("offset"))).alias("run")
    runs = each.select("*", run).groupBy(*keys, "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return runs.select("topic", "partition", "first", "last")


def merge_ranges(ranges: DataFrame, closed_after: int | None = None) -> DataFrame:
    """The same offsets in as few ranges as possible.

    A partition that is read without gaps has one range, however long it is.
    Ranges are merged within stretches first, so a busy partition is spread over
    tasks; only those that touch the end of a stretch can go on in the next one.
    With ``closed_after``, gaps that far below a partition's newest offset count
    as read: for topics written in transactions, whose markers leave one each.
    """
    within = _merged(_by_stretch(ranges), ["topic", "partition", "stretch"]).drop("stretch")
    open_end = (F.pmod("first", F.lit(OFFSET_STRETCH)) == 0) | (F.pmod("last", F.lit(OFFSET_STRETCH)) == OFFSET_STRETCH - 1)
    ranges = _merged(within.where(open_end), ["topic", "partition"]).unionByName(within.where(~open_end))
    if closed_after is None:
        return ranges
    newest = F.max("last").over(Window.partitionBy("topic", "partition"))
    closed = ranges.withColumn("old", F.col("last") < newest - closed_after)
    low = closed.where("old").groupBy("topic", "partition").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return _merged(closed.where("not old").drop("old").unionByName(low), ["topic", "partition"])


def merge_offsets(seen: DataFrame, records: DataFrame, closed_after: int | None = None) -> DataFrame:
    """The offsets ``seen`` and those of ``records``, as ranges per topic partition (see :func:`merge_ranges`)."""
    return merge_ranges(seen.unionByName(offset_ranges(records)), closed_after)


def read_seen_offsets(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The ranges that the batches before this one have read."""
    newest = read_batch_state(spark, root, batch_id, SEEN_OFFSETS)
    if batch_id == 0:
        return newest
    ranges = spark.read.schema(f"{SEEN_OFFSETS}, batch int").parquet(root)
    return ranges.where(F.col("batch").between(last_whole_batch(batch_id), batch_id - 1)).drop("batch")


def write_seen_offsets(
    seen: DataFrame, records: DataFrame, root: str, batch_id: int, made: dict[int, str], closed_after: int | None = None
) -> None:
    """Write the ranges of a micro-batch's new ``records``, now and then merged with all ``seen`` before.

    So a batch writes as much as it has read, not the whole past. ``made`` starts
    empty with each run of the stream and holds the folders it wrote.
    """
    whole = last_whole_batch(batch_id)
    remove_older(records.sparkSession, made, whole)
    ranges = offset_ranges(records)
    if closed_after is not None or last_whole_batch(batch_id + 1) == batch_id:
        ranges = merge_ranges(seen.unionByName(ranges), closed_after)
    made[batch_id] = f"{root}/batch={batch_id}"
    ranges.write.mode("overwrite").parquet(made[batch_id])


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct records whose offset lies in none of the ``seen`` ranges of their topic partition.

    Only ranges between the lowest and the highest offset of the records can hold
    one; mostly there are none, as a topic is read forwards. Else records and
    ranges are put in one order within each stretch of offsets. A record was seen if a range that
    starts at or before it reaches it. So the work grows with the number of
    both and not with their product: topics that were compacted have a range per record.
    """
    rows = records.distinct()
    if seen.isEmpty():
        return rows
    bounds = records.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = seen.join(F.broadcast(bounds), ["topic", "partition"]).where("first <= high and last >= low")
    near = near.select("topic", "partition", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
    near = materialize(_by_stretch(near), "near-offsets")
    if near.isEmpty():
        return rows
    placed = rows.withColumn("stretch", F.floor(F.col("offset") / OFFSET_STRETCH)).withColumn("_last", F.lit(None).cast("long"))
    starts = near.select("topic", "partition", "stretch", F.col("first").alias("offset"), F.col("last").alias("_last"))
    both = placed.unionByName(starts, allowMissingColumns=True)
    order = Window.partitionBy("topic", "partition", "stretch").orderBy("offset")
    reached = both.withColumn("_reach", F.max("_last").over(order))
    new = F.col("_last").isNull() & F.coalesce(F.col("_reach") < F.col("offset"), F.lit(True))
    return reached.where(new).select(*records.columns)


def start_feed_bar_stream(
    records: DataFrame,
    *,
    checkpoint: str,
    output: str,
    dead_letters: str | None = None,
    mode: str = FINAL,
    by: Sequence[str] = (),
    size_seconds: int = MINUTE,
    trigger: dict | None = None,
    publish: Callable[[DataFrame], None] | None = None,
    publish_dead_letters: Callable[[DataFrame], None] | None = None,
    closed_after: int | None = None,
) -> StreamingQuery:
    """A bar job over a stream of Kafka-shaped records.

    ``mode`` is ``FINAL`` for the shipped job (closed bars, blank records to
    ``dead_letters``) or ``RUNNING`` for the running job (every window that
    received a kept tick is upserted; read with
    :func:`tickfold.streaming.fold_stream.read_latest_bars`; blank records
    are dropped, so ``dead_letters`` must not be given).

    A record is new unless its (topic, partition, offset) was read before;
    the offsets seen are kept as merged ranges. So a repeated capture is
    dropped whenever it arrives, and a record of a slow partition is kept even
    if its time lies before those of earlier batches. (``closed_after``: see
    :func:`merge_ranges`.) Within a batch, records
    count in ascending (timestamp, partition, offset).

    Dead letters are the blank records with all their columns unchanged.
    ``by=("key",)`` makes each key a series of its own. With ``by=BY_PARTITION`` a
    series is a key within its partition, and its records count in ascending
    offset: then the result does not depend on how partitions interleave, as
    long as each arrives in its own order. ``publish`` and
    ``publish_dead_letters``, if given, are called with each micro-batch's
    written bars and dead letters, for instance to send them to topics with
    :func:`tickfold.sources.sinks.write_kafka`; a replayed batch publishes again.
    """
    if mode not in (FINAL, RUNNING):
        raise ValueError(f"mode must be {FINAL!r} or {RUNNING!r}")
    if mode == FINAL and dead_letters is None:
        raise ValueError("the shipped job needs a dead-letter destination")
    if mode == RUNNING and dead_letters is not None:
        raise ValueError("the running job drops blank records; it has no dead-letter destination")
    state_root = f"{checkpoint}/fold_state"
    seen_root = f"{checkpoint}/seen_offsets"
    states: dict[int, str] = {}
    offsets: dict[int, str] = {}
    tables: dict[int, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with temporary_tables(spark):
            seen = read_seen_offsets(spark, seen_root, batch_id)
            # Read by several jobs below, and the arrival seq is numbered anew by each: both are written once.
            fresh = materialize(unseen_records(feed_records(batch), seen), "feed_records")
            ordered = partition_ticks(fresh) if "partition" in by else materialize(arrival_ticks(fresh), "feed_ticks")
            state = read_series_state(spark, state_root, batch_id, by, ordered)
            bars, new_state = fold_micro_batch(ordered, state, mode=mode, by=by, size_seconds=size_seconds)
            written = write_bars(bar_records(bars, by), output, batch_id, mode, by, tables)
            if dead_letters is not None:
                blank = fresh.where(is_blank(F.col("value").cast("string")))
                blank.write.mode("overwrite").parquet(f"{dead_letters}/batch={batch_id}")
            write_series_state(new_state, state_root, batch_id, by, states)
            write_seen_offsets(seen, fresh, seen_root, batch_id, offsets, closed_after)
            if publish is not None:
                publish(written)
            if publish_dead_letters is not None and dead_letters is not None:
                publish_dead_letters(spark.read.parquet(f"{dead_letters}/batch={batch_id}"))

    return (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_topic_records(
    spark: SparkSession, bars: str, dead_letters: str, bar_topic: str, dead_letter_topic: str
) -> DataFrame:
    """What a final bar stream has written, as (topic, key, value) records for the two topics named.

    Bars have their text as UTF-8 bytes, dead letters the bytes of their source
    record. This is the shape that the Kafka sink takes.
    """
    encoded = read_final_bars(spark, bars).select(
        F.lit(bar_topic).alias("topic"), F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    blank = spark.read.parquet(dead_letters).select(F.lit(dead_letter_topic).alias("topic"), "key", "value")
    return encoded.unionByName(blank)


def start_changelog_upsert_stream(
    records: DataFrame, *, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the latest bar per window from a stream of bar-log records.

    Each micro-batch writes, per key, its latest record (offset, value and
    whether it deletes the key). The table is the latest of these per key
    (:func:`read_upserted_bars`); replays and repeated captures carry the
    same offsets, so they cannot change it.
    """
    tables: dict[int, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(
                F.max("offset").alias("offset"),
                F.max_by("value", "offset").alias("value"),
                F.max_by(F.col("value").isNull(), F.col("offset")).alias("deleted"),
            )
        )
        write_upserts(latest, output, batch_id, ["key"], "offset", tables)

    return (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_upserted_bars(spark: SparkSession, output: str) -> DataFrame:
    """The upserted bar table: latest value per key, deleted keys left out."""
    deltas = spark.read.parquet(output)
    return (
        deltas.groupBy("key")
        .agg(F.max_by("value", "offset").alias("value"), F.max_by("deleted", "offset").alias("deleted"))
        .where(~F.col("deleted"))
        .select("key", "value")
    )


def record_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Kafka-shaped records streamed from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)

