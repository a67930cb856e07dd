"""Bar jobs as restartable streams with exact per-tick lateness.

Spark's event-time watermark moves between micro-batches, so results built on
it depend on how the input is cut into batches. These streams keep the
per-tick rule instead: each micro-batch is handled by ``foreachBatch`` with
the same distributed batch plan as the table jobs, seeded by a small state
table that holds, per series, everything the future can depend on:

* the clock (largest candidate ts so far), and
* the open bar: the partial fold of the one window the clock lies in. Every
  older window is closed, because the clock is at or past its end.

The clock enters the batch plan as one extra candidate per series that sorts
before every new tick; the open bar enters the fold as a partial aggregate
that sorts before every new tick. Ticks must arrive in ascending seq across
micro-batches; inside a batch the order is taken from seq.

Exactly-once output: micro-batch ``n`` writes its bars to ``<output>/batch=n``
and the state it changed to ``<checkpoint>/fold_state/batch=n``, both by overwrite, and
reads the state as of batch ``n - 1``. A batch replayed after a failure reads the
same input and the same prior state, and overwrites the same folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.bars import MINUTE, encode_bar, window_label, window_start
from tickfold.operators.clean import parsed_prices, positive_prices
from tickfold.operators.fold import finish_fold, fold_aggregates, merge_folds
from tickfold.operators.joins import materialize
from tickfold.operators.lateness import (
    SERIES_NULL,
    SERIES_TEXT,
    WINDOW_START,
    closing_table,
    mark_late,
    series_columns,
    with_series,
    with_window,
)
from tickfold.session import remove_older, temporary_tables
from tickfold.sources.ticks import FEED_RECORD_SCHEMA, RAW_TICK_SCHEMA, raw_ticks
from tickfold.streaming.upserts import read_upserts, write_upserts

FINAL = "final"
RUNNING = "running"
_EARLIEST = -(2**63)  # sorts before every seq of the current micro-batch

_PARTIAL = ("open", "close", "_hi", "_lo", "_zero", "open_seq", "close_seq_in_window", "zero_seq")


def state_schema(by: Sequence[str]) -> T.StructType:
    seg = [FEED_RECORD_SCHEMA[name] for name in by[:-1]]
    if by:
        seg += [T.StructField(SERIES_TEXT, T.StringType()), T.StructField(SERIES_NULL, T.BooleanType())]
    return T.StructType(
        seg
        + [
            T.StructField("clock", T.TimestampType()),
            T.StructField(WINDOW_START, T.TimestampType()),
            T.StructField("open", T.DoubleType()),
            T.StructField("close", T.DoubleType()),
            T.StructField("_hi", T.DoubleType()),
            T.StructField("_lo", T.DoubleType()),
            T.StructField("_zero", T.DoubleType()),
            T.StructField("open_seq", T.LongType()),
            T.StructField("close_seq_in_window", T.LongType()),
            T.StructField("zero_seq", T.LongType()),
        ]
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batch_state(spark: SparkSession, state_root: str, batch_id: int, schema: T.StructType | str) -> DataFrame:
    """What the batch before left for this one; empty for the first batch only.

    A stream whose state is gone must not go on as if it were new: its bars
    would be wrong without a sign. So missing state is an error.
    """
    if batch_id == 0:
        # An empty relation that the optimizer sees, so that no job looks for rows in it.
        return spark.range(1).where("false").select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    path = f"{state_root}/batch={batch_id - 1}"
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"the stream's state is missing: {path}")
    return spark.read.schema(schema).parquet(path)


def read_series_state(
    spark: SparkSession, state_root: str, batch_id: int, by: Sequence[str], ticks: DataFrame
) -> DataFrame:
    """The state of the series that a micro-batch has ``ticks`` of; others neither change nor emit anything."""
    schema, seg = state_schema(by), series_columns(by)
    before = read_batch_state(spark, state_root, batch_id, schema)
    if not seg or batch_id == 0:
        return before
    state = read_upserts(spark, state_root, batch_id, seg, schema)
    return state.join(with_series(ticks, by).select(*seg).distinct(), seg, "left_semi")


def write_series_state(state: DataFrame, state_root: str, batch_id: int, by: Sequence[str], made: dict[int, str]) -> None:
    """Write the state that a micro-batch has changed: of few series, however many there are.

    ``made`` starts empty with each run of the stream and holds the folders it wrote.
    """
    if by:
        write_upserts(materialize(state, "series-state"), state_root, batch_id, series_columns(by), "batch", made)
        return
    made[batch_id] = f"{state_root}/batch={batch_id}"
    state.write.mode("overwrite").parquet(made[batch_id])
    remove_older(state.sparkSession, made, batch_id - 1)


def fold_micro_batch(
    ticks: DataFrame,
    state: DataFrame,
    *,
    mode: str,
    by: Sequence[str] = (),
    size_seconds: int = MINUTE,
) -> tuple[DataFrame, DataFrame]:
    """One micro-batch of the bar rules: returns (bars to emit, new state).

    ``ticks`` are raw ticks (seq, key, value, ts) that all arrived after the
    ticks summarised in ``state``. Final mode emits the windows that closed in
    this batch; running mode emits every window that received a kept tick.
    Emitted rows: optional series, window_start, open, high, low, close,
    last_seq (highest folded seq of the window in this batch), closed_by (seq of
    the tick that closed the window, null while it is open).
    """
    seg = series_columns(by)
    rule = positive_prices if mode == FINAL else parsed_prices
    cand = with_window(with_series(rule(ticks), by), size_seconds).select(
        *seg, "seq", "ts", "price", WINDOW_START
    )
    clocks = state.select(
        *seg,
        F.lit(_EARLIEST).cast("long").alias("seq"),
        F.col("clock").alias("ts"),
        F.lit(None).cast("double").alias("price"),
        window_start("clock", size_seconds).alias(WINDOW_START),
    )
    everything = cand.withColumn("_fresh", F.lit(True)).unionByName(clocks.withColumn("_fresh", F.lit(False)))
    closing_rows = closing_table(everything, seg, size_seconds)
    marked = mark_late(everything, seg, size_seconds, closing=closing_rows)
    closing = closing_rows.table
    kept = marked.where(~F.col("late") & F.col("_fresh"))

    fresh = kept.groupBy(*seg, WINDOW_START).agg(*fold_aggregates())
    carried = state.select(
        *seg,
        WINDOW_START,
        "open",
        "close",
        "_hi",
        "_lo",
        "_zero",
        F.lit(_EARLIEST + 1).cast("long").alias("open_seq"),
        F.lit(_EARLIEST + 1).cast("long").alias("close_seq_in_window"),
        F.when(F.col("zero_seq").isNotNull(), F.lit(_EARLIEST + 1).cast("long")).alias("zero_seq"),
    )
    merged = (
        fresh.withColumn("_touched", F.lit(True))
        .unionByName(carried.withColumn("_touched", F.lit(False)))
        .groupBy(*seg, WINDOW_START)
        .agg(*merge_folds(), F.max("_touched").alias("_touched"))
    )
    flags = closing.select(*seg, WINDOW_START, F.col("close_seq").isNotNull().alias("closed"), F.col("close_seq").alias("closed_by"))
    merged = merged.join(flags, on=[*seg, WINDOW_START], how="left")
    merged = materialize(merged)

    if mode == FINAL:
        emit = merged.where("closed")
    else:
        emit = merged.where("_touched")
    bars = finish_fold(emit).select(
        *seg, WINDOW_START, "open", "high", "low", "close", F.col("close_seq_in_window").alias("last_seq"), "closed_by"
    )

    clock = closing.groupBy(*seg).agg(F.max("max_ts").alias("clock"))
    open_bar = merged.where(~F.col("closed")).select(*seg, WINDOW_START, *_PARTIAL)
    if seg:
        new_state = open_bar.join(clock, on=list(seg), how="inner")
    else:
        # Pooled: at most one open bar and exactly one clock row.
        one = F.lit(1).alias("_one")
        new_state = open_bar.select("*", one).join(F.broadcast(clock.select("*", one)), on="_one").drop("_one")
    return bars, new_state.select(*[f.name for f in state_schema(by).fields])


def bar_records(bars: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emitted bars as key/value records (series first when keyed by series)."""
    series = [*by[:-1], F.when(~F.col(SERIES_NULL), F.col(SERIES_TEXT)).alias("series")] if by else []
    return bars.select(
        *series,
        window_label(WINDOW_START).alias("key"),
        encode_bar("open", "high", "low", "close").alias("value"),
        "last_seq",
    )


def series_names(by: Sequence[str]) -> list[str]:
    """The columns that name a series in bar records."""
    return [*by[:-1], "series"] if by else []


def write_bars(
    records: DataFrame, output: str, batch_id: int, mode: str, by: Sequence[str], made: dict[int, str]
) -> DataFrame:
    """Append a micro-batch's bars (final mode) or upsert them (running mode); returns just these bars."""
    if mode == RUNNING:
        records = materialize(records, "bars")
        write_upserts(records, output, batch_id, [*series_names(by), "key"], "batch", made)
        return records
    records.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return records.sparkSession.read.schema(records.schema).parquet(f"{output}/batch={batch_id}")


def start_bar_stream(
    ticks: DataFrame,
    *,
    checkpoint: str,
    output: str,
    mode: str = FINAL,
    by: Sequence[str] = (),
    size_seconds: int = MINUTE,
    trigger: dict | None = None,
    query_name: str | None = None,
    publish=None,
) -> StreamingQuery:
    """Start the bar stream over a streaming DataFrame of raw ticks.

    Output rows (series, key, value, last_seq) go to ``output`` as Parquet,
    one folder per micro-batch. Read the result with :func:`read_final_bars`
    or :func:`read_latest_bars`. ``publish``, if given, is called with each
    micro-batch's written bar records (for instance to send them to a Kafka
    topic with :func:`tickfold.sources.sinks.write_kafka`); a replayed batch
    publishes again, so that path is at least once.
    """
    if mode not in (FINAL, RUNNING):
        raise ValueError(f"mode must be {FINAL!r} or {RUNNING!r}")
    state_root = f"{checkpoint}/fold_state"
    states: dict[int, str] = {}
    tables: dict[int, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = raw_ticks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with temporary_tables(spark):
                state = read_series_state(spark, state_root, batch_id, by, checked)
                bars, new_state = fold_micro_batch(checked, state, mode=mode, by=by, size_seconds=size_seconds)
                written = write_bars(bar_records(bars, by), output, batch_id, mode, by, tables)
                write_series_state(new_state, state_root, batch_id, by, states)
                if publish is not None:
                    publish(written)
        finally:
            checked.unpersist()

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/progress")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_final_bars(spark: SparkSession, output: str, by: Sequence[str] = ()) -> DataFrame:
    """All bars a final-mode stream has emitted (each closed window once)."""
    return spark.read.parquet(output).select(*series_names(by), "key", "value")


def read_latest_bars(spark: SparkSession, output: str, by: Sequence[str] = ()) -> DataFrame:
    """The upserted table of a running-mode stream: the latest update per window.

    A micro-batch writes at most one row per window, so the row of the
    latest batch is the latest update.
    """
    keys = [*series_names(by), "key"]
    updates = spark.read.parquet(output)
    return updates.groupBy(*keys).agg(F.max_by("value", "batch").alias("value"))


def tick_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Raw ticks streamed from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(RAW_TICK_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)

