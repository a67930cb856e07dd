"""Streams that need no custom state: dead letters and watermark-closed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.bars import MINUTE, encode_bar, window_label
from tickfold.operators.clean import dead_letter_ticks, positive_prices
from tickfold.operators.fold import finish_fold, fold_aggregates
from tickfold.sources.ticks import raw_ticks


def start_dead_letter_stream(
    ticks: DataFrame, *, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Copy null and blank ticks, unchanged, to their own Parquet destination.

    Stateless; the file sink and its own checkpoint make every dead letter
    appear exactly once across restarts.
    """
    return (
        dead_letter_ticks(raw_ticks(ticks))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start(output)
    )


def start_watermark_bar_stream(
    ticks: DataFrame,
    *,
    checkpoint: str,
    output: str,
    size_seconds: int = MINUTE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The shipped job with lateness left to Spark's global watermark (zero delay).

    Windows are emitted in append mode once the watermark passes their end.
    Spark moves the watermark between micro-batches, so which late ticks are
    dropped depends on batching; on time-ordered input it equals the per-tick
    rule. Open and close still follow seq.
    """
    valid = positive_prices(raw_ticks(ticks))
    bars = (
        valid.withWatermark("ts", "0 seconds")
        .groupBy(F.window("ts", f"{size_seconds} seconds").alias("w"))
        .agg(*fold_aggregates())
    )
    out = finish_fold(bars).select(
        F.col("w.start").alias("window_start"),
        window_label(F.col("w.start")).alias("key"),
        encode_bar("open", "high", "low", "close").alias("value"),
    )
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start(output)
    )
