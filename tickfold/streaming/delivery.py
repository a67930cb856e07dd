"""The shipped bar job with one delivery guarantee for bars, dead letters and progress together.

A micro-batch writes its bars and dead letters into one folder, and the clock
and open window into another. Both count only once Spark has noted the batch as
done in the stream's checkpoint, which is a single file that appears at once.
So a crash at any point leaves the batch either as if it had never run, or
complete: a reader leaves out what an unfinished batch wrote, and the restarted
stream writes the batch again in the same place.

Every record has the number of the tick that caused it. It is unique per
destination, so where records are sent on to a system outside this guarantee,
its readers can tell a repeated record from a new one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.bars import MINUTE, encode_bar, window_label
from tickfold.operators.clean import dead_letter_ticks
from tickfold.operators.lateness import WINDOW_START
from tickfold.session import file_names, temporary_tables
from tickfold.sources.ticks import raw_ticks
from tickfold.streaming.fold_stream import FINAL, fold_micro_batch, read_series_state, write_series_state

DELIVERED = T.StructType(
    [
        T.StructField("source_seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def start_delivery_stream(
    ticks: DataFrame,
    *,
    checkpoint: str,
    output: str,
    bar_topic: str = "bars",
    dead_letter_topic: str = "dead_letters",
    size_seconds: int = MINUTE,
    trigger: dict | None = None,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the job over a stream of raw ticks; read the result with :func:`read_delivered`.

    A bar's ``source_seq`` is that of the tick that closed its window, a dead
    letter's its own. ``publish``, if given, gets each micro-batch's records
    before it counts as done. After a crash it gets them again, with the same
    ``source_seq``; :func:`without_repeats` drops these on the other side.
    """
    states: dict[int, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = raw_ticks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with temporary_tables(spark):
                state = read_series_state(spark, f"{checkpoint}/fold_state", batch_id, (), checked)
                bars, new_state = fold_micro_batch(checked, state, mode=FINAL, size_seconds=size_seconds)
                closed = bars.select(
                    F.col("closed_by").alias("source_seq"),
                    F.lit(bar_topic).alias("topic"),
                    window_label(WINDOW_START).alias("key"),
                    encode_bar("open", "high", "low", "close").alias("value"),
                )
                blank = dead_letter_ticks(checked).select(F.col("seq").alias("source_seq"), F.lit(dead_letter_topic).alias("topic"), "key", "value")
                closed.unionByName(blank).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
                write_series_state(new_state, f"{checkpoint}/fold_state", batch_id, (), states)
                if publish is not None:
                    publish(spark.read.schema(DELIVERED).parquet(f"{output}/batch={batch_id}"))
        finally:
            checked.unpersist()

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_delivered(spark: SparkSession, checkpoint: str, output: str) -> DataFrame:
    """The records (source_seq, topic, key, value) of all micro-batches that are done."""
    done = [int(name) for name in file_names(spark, f"{checkpoint}/progress/commits") if name.isdigit()]
    if not done:
        return spark.createDataFrame([], DELIVERED)
    rows = spark.read.schema(T.StructType([*DELIVERED.fields, T.StructField("batch", T.IntegerType())])).parquet(output)
    return rows.where(F.col("batch") <= max(done)).drop("batch")


def without_repeats(records: DataFrame) -> DataFrame:
    """Published records, each once: those of a replayed micro-batch have the same topic and source_seq."""
    return records.dropDuplicates(["topic", "source_seq"])
