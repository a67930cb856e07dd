"""A live price board: last price, high and low of the last 24 hours, and the change since a day ago.

Each micro-batch files its prices by the hour they belong to, and a summary per
instrument and hour. The board is made from the summaries. Only the hour that
the 24 hours begin in is read price by price, so a batch costs about one hour of
prices, not a day, and prices leave the board as time moves on, also for
instruments that are silent. Nothing depends on how ticks fall into batches.

Every batch writes to folders of its own number, so a replayed one replaces
what it wrote. Summaries are put together every ``COMPACT_EVERY`` batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.bars import HOUR, MICROS_PER_SECOND, window_index
from tickfold.operators.clean import positive_prices
from tickfold.operators.joins import materialize
from tickfold.session import file_names, remove_older, temporary_tables
from tickfold.sources.ticks import raw_ticks
from tickfold.streaming.upserts import COMPACT_EVERY, last_whole_batch

DAY = 24 * HOUR

_LATEST = "struct<ts: timestamp, seq: bigint, price: double>"
_PRICES = f"series string, latest {_LATEST}, batch int, hour bigint"
_HOURS = f"series string, hour bigint, latest {_LATEST}, high double, low double, batch int"
_BOARD = (
    "series string, last_ts timestamp, last_price double, day_high double, day_low double, "
    "day_ago_price double, change_pct double"
)


def _summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("series", "hour").agg(F.max("latest").alias("latest"), F.max("high").alias("high"), F.min("low").alias("low"))


def _hour(micros: int) -> int:
    return micros // (HOUR * MICROS_PER_SECOND)


def _board(hours: DataFrame, prices: DataFrame, since: int) -> DataFrame:
    """The board of the time after ``since`` (microseconds): from the hours' summaries, and prices of the hour it begins in."""
    single = prices.where(F.col("hour") == _hour(since)).select(
        "series", "latest", F.col("latest.price").alias("high"), F.col("latest.price").alias("low")
    )
    rows = hours.where(F.col("hour") != _hour(since)).select(*single.columns).unionByName(single)
    recent = F.unix_micros("latest.ts") > since
    board = rows.groupBy("series").agg(
        F.max("latest").alias("last"),
        F.max(F.when(recent, F.col("high"))).alias("day_high"),
        F.min(F.when(recent, F.col("low"))).alias("day_low"),
        F.max(F.when(~recent, F.col("latest"))).alias("day_ago"),
    )
    return board.select(
        "series",
        F.col("last.ts").alias("last_ts"),
        F.col("last.price").alias("last_price"),
        "day_high",
        "day_low",
        F.col("day_ago.price").alias("day_ago_price"),
        (100 * (F.col("last.price") / F.col("day_ago.price") - 1)).alias("change_pct"),
    )


def start_market_board(
    ticks: DataFrame, *, checkpoint: str, output: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep the board of a stream of raw ticks; read it with :func:`read_market_board`.

    Valid finite prices with a key count, late ones too. Of several prices at
    one time the last to arrive is the newest.
    """
    hours_made: dict[int, str] = {}
    boards_made: dict[int, str] = {}
    prices_made: dict[int, str] = {}
    price_hours: dict[int, int] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        finite = ~F.isnan("price") & (F.col("price") < F.lit(float("inf")))
        usable = positive_prices(raw_ticks(batch)).where(F.col("key").isNotNull() & finite)
        latest, hour = F.struct("ts", "seq", "price").alias("latest"), window_index("ts", HOUR).alias("hour")
        usable = usable.select(F.col("key").alias("series"), hour, latest).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            prices_made[batch_id] = f"{checkpoint}/prices/batch={batch_id}"
            usable.write.mode("overwrite").partitionBy("hour").parquet(prices_made[batch_id])
            fresh = _summary(usable.select("*", F.col("latest.price").alias("high"), F.col("latest.price").alias("low")))
            hours_made[batch_id] = f"{checkpoint}/hours/batch={batch_id}"
            fresh.write.mode("overwrite").parquet(hours_made[batch_id])
        finally:
            usable.unpersist()

        whole = last_whole_batch(batch_id, compact_every)
        hours = spark.read.schema(_HOURS).parquet(f"{checkpoint}/hours").where(F.col("batch").between(whole, batch_id))
        in_batch = F.when(F.col("batch") == batch_id, F.col("hour"))
        newest, price_hours[batch_id] = hours.agg(F.unix_micros(F.max("latest.ts")), F.max(in_batch)).first()
        since = (newest or 0) - DAY * MICROS_PER_SECOND
        prices = spark.read.schema(_PRICES).parquet(f"{checkpoint}/prices").where(F.col("batch") <= batch_id)
        boards_made[batch_id] = f"{output}/batch={batch_id}"
        _board(hours, prices, since).write.mode("overwrite").parquet(boards_made[batch_id])

        if (batch_id + 1) % compact_every == 0:
            # Of hours before the last 24, only the newest price of an instrument can still matter.
            merged = _summary(hours.withColumn("hour", F.greatest("hour", F.lit(_hour(since) - 1))))
            with temporary_tables(spark):
                materialize(merged, "board-hours").write.mode("overwrite").parquet(hours_made[batch_id])
        # Nothing older is read again, not even if this batch is replayed.
        remove_older(spark, hours_made, whole)
        remove_older(spark, boards_made, batch_id - 1)
        for done in [n for n in prices_made if (price_hours[n] or 0) < _hour(since) and n < batch_id]:
            remove_older(spark, {done: prices_made.pop(done)}, done + 1)

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_market_board(spark: SparkSession, checkpoint: str, output: str) -> DataFrame:
    """The board after the last micro-batch that is done; no rows before the first."""
    done = [int(name) for name in file_names(spark, f"{checkpoint}/progress/commits") if name.isdigit()]
    if not done:
        return spark.createDataFrame([], _BOARD)
    return spark.read.schema(_BOARD).parquet(f"{output}/batch={max(done)}")
