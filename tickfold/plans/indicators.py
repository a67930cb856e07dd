"""The usual chart indicators on one-minute bars: moving averages, average true range and relative strength."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.lateness import WINDOW_START
from tickfold.plans.charts import PRICES

AVERAGE_BARS = 20
SMOOTHED_BARS = 14


class _Smoothed:
    """The mean of the first values, then a running mean in which each new value counts for one of them."""

    def __init__(self, bars: int):
        self.bars, self.seen, self.value = bars, 0, 0.0

    def add(self, value: float) -> float | None:
        self.seen += 1
        if self.seen <= self.bars:
            self.value += value
            if self.seen < self.bars:
                return None
            self.value /= self.bars
        else:
            self.value = ((self.bars - 1) * self.value + value) / self.bars
        return self.value


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Indicators that build on their own last value, over rows that come series by series in order of time.

    Only the last values of one series are held, never its rows.
    """
    current = object()
    for batch in batches:
        found = []
        for series, close, span, change in zip(*[batch[c].tolist() for c in ("series", "close", "span", "change")], strict=True):
            if series != current:
                current, average = series, close
                ranges, rises, falls = (_Smoothed(SMOOTHED_BARS) for _ in range(3))
            else:
                average += (close - average) * 2 / (AVERAGE_BARS + 1)
            strength = None
            if ranges.seen:
                rise, fall = rises.add(max(change, 0.0)), falls.add(max(-change, 0.0))
                if rise is not None and rise + fall > 0:
                    strength = 100 * rise / (rise + fall)
            found.append((average, ranges.add(span), strength))
        smoothed = pd.DataFrame(found, columns=["ema_20", "atr_14", "rsi_14"], index=batch.index, dtype="float64")
        yield pd.concat([batch[["series", WINDOW_START, "close", "sma_20"]], smoothed], axis=1)


def bar_indicators(bars: DataFrame) -> DataFrame:
    """Indicators per series and bar; bars with a NaN or infinite price are left out, missing minutes not filled.

    * ``sma_20``: mean of the last 20 closes; ``ema_20``: exponential average that starts at the first close.
    * ``atr_14``: smoothed range of a bar, the previous close included.
    * ``rsi_14``: share of the rises in all smoothed changes, in percent; null where nothing moved.

    Null until there are enough bars. Each series is one sorted run, read batch by batch: it has at most one
    row per minute, however many ticks there were.
    """
    finite = F.greatest(*[F.abs(p) for p in PRICES]) < F.lit(float("inf"))
    ordered = bars.where(finite).repartition("series").sortWithinPartitions("series", WINDOW_START)
    line = Window.partitionBy("series").orderBy(WINDOW_START)
    last = line.rowsBetween(1 - AVERAGE_BARS, 0)
    before = F.lag("close").over(line)
    rows = ordered.select(
        "series",
        WINDOW_START,
        "close",
        F.when(F.count("close").over(last) == AVERAGE_BARS, F.avg("close").over(last)).alias("sma_20"),
        (F.greatest("high", before) - F.least("low", before)).alias("span"),
        (F.col("close") - before).alias("change"),
    )
    return rows.mapInPandas(
        _follow,
        f"series string, {WINDOW_START} timestamp, close double, sma_20 double, ema_20 double, atr_14 double, rsi_14 double",
    )
