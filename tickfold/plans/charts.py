"""Per-instrument series for charts and analysts, built on the closed one-minute bars."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.bars import HOUR, MICROS_PER_SECOND, MINUTE, encode_bar, window_index, window_start
from tickfold.operators.fold import finish_fold, fold_aggregates
from tickfold.operators.lateness import WINDOW_START
from tickfold.plans.shipped import run_rules, series_value

PRICES = ("open", "high", "low", "close")
DAY_MINUTES = 1440
TIMEFRAMES = MappingProxyType({"5m": 5 * MINUTE, "1h": HOUR, "1d": 24 * HOUR})


def closed_bars(ticks: DataFrame) -> DataFrame:
    """The shipped job's bars per key, as prices: series, window_start, open, high, low, close."""
    bars = run_rules(ticks, by=("key",)).bars.where("closed")
    return bars.select(series_value().alias("series"), WINDOW_START, *PRICES)


def continuous_bars(bars: DataFrame) -> DataFrame:
    """One row for every minute between a series' first and last bar.

    A minute without a bar has the last close in all four prices, and ``filled``
    is true. Each bar fills the gap up to the next one, so only the bars
    themselves are put in order. A gap is cut into days first: one of many years
    is never a single array.
    """
    minute = window_index(WINDOW_START)
    following = F.lead(minute).over(Window.partitionBy("series").orderBy(WINDOW_START))
    spans = bars.withColumn("_minute", minute).withColumn("_last", F.coalesce(following - 1, minute))
    days = F.sequence(F.floor(F.col("_minute") / DAY_MINUTES), F.floor(F.col("_last") / DAY_MINUTES))
    start = F.col("_day") * DAY_MINUTES
    minutes = F.sequence(F.greatest("_minute", start), F.least("_last", start + (DAY_MINUTES - 1)))
    rows = spans.withColumn("_day", F.explode(days)).withColumn("_at", F.explode(minutes))
    filled = F.col("_at") > F.col("_minute")
    return rows.select(
        "series",
        F.timestamp_micros(F.col("_at") * F.lit(MINUTE * MICROS_PER_SECOND)).alias(WINDOW_START),
        *[F.when(filled, F.col("close")).otherwise(F.col(p)).alias(p) for p in PRICES],
        filled.alias("filled"),
    )


def timeframe_bars(bars: DataFrame, timeframes: Mapping[str, int] = TIMEFRAMES) -> DataFrame:
    """Bars of longer windows, by name and seconds, with the number of ``minutes`` that each is made of.

    NaN highs and lows count only where a window has no others.
    """
    frames = [
        F.struct(F.lit(name).alias("timeframe"), window_start(WINDOW_START, seconds).alias("_start"))
        for name, seconds in timeframes.items()
    ]

    def extreme(pick, price: str):
        return F.coalesce(pick(F.when(~F.isnan(price), F.col(price))), F.lit(float("nan"))).alias(price)

    rolled = bars.select("*", F.inline(F.array(*frames))).groupBy("series", "timeframe", "_start").agg(
        F.min_by("open", WINDOW_START).alias("open"),
        extreme(F.max, "high"),
        extreme(F.min, "low"),
        F.max_by("close", WINDOW_START).alias("close"),
        F.count(F.lit(1)).alias("minutes"),
    )
    return rolled.withColumnRenamed("_start", WINDOW_START).select("series", "timeframe", WINDOW_START, *PRICES, "minutes")


def time_order() -> Column:
    """Order by time, then arrival, as one number, which keeps a fold in that order a hash aggregation."""
    return F.expr("cast(unix_micros(ts) as decimal(19, 0)) * cast('10000000000000000000' as decimal(20, 0)) + seq")


def restated_bars(ticks: DataFrame) -> DataFrame:
    """Bars per key in order of time, late ticks included, beside those published first.

    ``late_ticks`` counts the late ones, ``published`` is the text of the bar
    that the shipped job gave out (null if none), and ``changed`` tells
    whether the restated bar reads differently. One aggregation folds each
    window both ways.
    """
    r = run_rules(ticks, by=("key",))
    on_time = ~F.col("late")
    rows = r.marked.select(
        *r.seg,
        WINDOW_START,
        "closed",
        "late",
        "price",
        time_order().alias("_by_time"),
        F.when(on_time, F.col("price")).alias("_kept_price"),
        F.when(on_time, F.col("seq")).alias("_kept_seq"),
    )
    both = rows.groupBy(*r.seg, WINDOW_START, "closed").agg(
        *fold_aggregates(order="_by_time"),
        *fold_aggregates("_kept_price", "_kept_seq", prefix="first_"),
        F.count_if("late").alias("late_ticks"),
    )
    bars = finish_fold(finish_fold(both), prefix="first_")
    published = F.when(F.col("closed"), encode_bar(*[f"first_{p}" for p in PRICES]))
    return bars.withColumn("published", published).select(
        series_value().alias("series"),
        WINDOW_START,
        *PRICES,
        "late_ticks",
        "published",
        (~encode_bar(*PRICES).eqNullSafe(F.col("published"))).alias("changed"),
    )
