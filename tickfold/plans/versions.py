"""Versioned bars: what the bars per instrument said after each hourly load of ticks.

A tick that comes late changes a bar that was already there. The table keeps
the bar as it was, with the load that replaced it, so a backtest can read the
bars as they were known at any hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.bars import HOUR, utc_date, window_start
from tickfold.operators.clean import positive_prices
from tickfold.operators.fold import finish_fold, fold_aggregates, merge_folds
from tickfold.operators.joins import materialize
from tickfold.operators.lateness import WINDOW_START, with_window
from tickfold.operators.scan import Running, running_extremes
from tickfold.plans.charts import PRICES, time_order
from tickfold.sources.sinks import table_exists, write_partitioned

_FOLD = "struct<open:double,close:double,_hi:double,_lo:double,_zero:double,open_seq:decimal(38,0),close_seq_in_window:decimal(38,0),zero_seq:decimal(38,0)>"
VERSION_COLUMNS = ("series", WINDOW_START, "load_hour", *PRICES, "replaced_hour")
_STORED = (
    f"series string, {WINDOW_START} timestamp, load_hour timestamp, open double, high double, low double, close double, "
    f"replaced_hour timestamp, fold {_FOLD}, bar_date date"
)


def loaded_bars(ticks: DataFrame) -> DataFrame:
    """The ticks that each load brings, folded per series and minute in order of time, then arrival.

    A tick belongs to the load of the hour that the newest tick so far, of any
    series, falls in.
    """
    valid = with_window(positive_prices(ticks)).select(F.col("key").alias("series"), WINDOW_START, "ts", "seq", "price")
    timed = running_extremes(valid, [], "seq", [Running("newest", "max", "ts")], exclusive=False)
    rows = timed.withColumn("load_hour", window_start("newest", HOUR)).withColumn("_by_time", time_order())
    folds = rows.groupBy("series", WINDOW_START, "load_hour").agg(*fold_aggregates(order="_by_time"))
    fold = F.struct(*[c for c in folds.columns if c not in ("series", WINDOW_START, "load_hour")])
    return folds.select("series", WINDOW_START, "load_hour", fold.cast(_FOLD).alias("fold"), utc_date(WINDOW_START).alias("bar_date"))


def merge_loads(loads: DataFrame, path: str) -> None:
    """Merge one or more whole loads, made by :func:`loaded_bars`, into the table of versions that earlier ones left.

    Loads come in order of time. One that was merged before changes nothing,
    as its ticks are in the bars already. Only dates for which the loads have ticks
    are read and written. The newest version of a bar also keeps its fold,
    which later ticks continue.
    """
    spark = loads.sparkSession
    loads = materialize(loads, "loads")
    touched = [row[0] for row in loads.select("bar_date").distinct().collect()]
    if not touched:
        return
    steps = loads.withColumn("stored", F.lit(False))
    held = None
    if table_exists(spark, path):
        held = read_stored(spark, path).where(F.col("bar_date").isin(touched))
        newest = held.where("replaced_hour is null").withColumn("stored", F.lit(True))
        steps = steps.unionByName(newest.select(*steps.columns))

    bar = Window.partitionBy("series", WINDOW_START)
    # The stored version comes first: what is loaded again must find its own ticks in it.
    order = bar.orderBy(F.desc("stored"), "load_hour")
    so_far = merge_folds(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    folded = steps.select("series", WINDOW_START, "load_hour", "bar_date", "stored", "fold.*")
    folded = folded.select("series", WINDOW_START, "load_hour", "bar_date", "stored", F.struct(*so_far).cast(_FOLD).alias("fold"))
    prices = finish_fold(folded.select("*", "fold.*")).select(*folded.columns, F.struct(*PRICES).alias("bar"))
    compared = prices.select(
        "*",
        F.lag("bar").over(order).alias("before"),
        F.last("fold").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest"),
    )
    versions = compared.where(~F.col("bar").eqNullSafe(F.col("before")))
    replaced = F.lead("load_hour").over(order)
    rows = versions.select(
        "series", WINDOW_START, "load_hour", "bar.*", replaced.alias("replaced_hour"),
        F.when(replaced.isNull(), F.col("latest")).alias("fold"), "bar_date",
    )
    if held is not None:
        rows = rows.unionByName(held.where("replaced_hour is not null"))
    # Written aside first: the table cannot be read and overwritten at once.
    write_partitioned(materialize(rows, "versions"), path, "bar_date")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all bars; the current ones have no ``replaced_hour``."""
    return read_stored(spark, path).select(*VERSION_COLUMNS)
