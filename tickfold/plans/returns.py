"""How instruments move together: correlations of their one-minute returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.bars import window_index
from tickfold.operators.joins import materialize
from tickfold.operators.lateness import WINDOW_START
from tickfold.plans.charts import continuous_bars

# A task compares two tiles of about this many instruments over one span of minutes, so it holds at most
# 2 x 128 x 1,440 returns, however many instruments and years there are.
TILE_INSTRUMENTS = 128
SPAN_MINUTES = 1440

_MOMENTS = (
    "instrument_a string, instrument_b string, n long, mean_a double, mean_b double, var_a double, var_b double, "
    "cov double, low_a double, high_a double, low_b double, high_b double"
)


def minute_returns(bars: DataFrame) -> DataFrame:
    """(series, minute, change) from gap-free bars: the logarithm of the close minus that of the minute before.

    A series' first minute has none, nor has a minute next to a NaN or infinite close.
    """
    before = F.lag("close").over(Window.partitionBy("series").orderBy(WINDOW_START))
    change = F.ln("close") - F.ln(before)
    rows = bars.select("series", window_index(WINDOW_START).alias("minute"), change.alias("change"))
    return rows.where(F.abs("change") < F.lit(float("inf")))


def _pair_moments(rows: pd.DataFrame) -> pd.DataFrame:
    """Moments of each pair's common minutes in one span, about the pair's own means, so that nothing cancels out."""
    names = sorted(rows["series"].unique())
    at = rows["series"].map({name: i for i, name in enumerate(names)}).to_numpy()
    minutes, when = np.unique(rows["minute"].to_numpy(), return_inverse=True)
    table = np.full((len(minutes), len(names)), np.nan)
    table[when, at] = rows["change"].to_numpy()
    tile = np.zeros(len(names), dtype=np.int64)
    tile[at] = rows["tile"].to_numpy()
    within = rows["tile_a"].iat[0] == rows["tile_b"].iat[0]

    found = []
    for i, name in enumerate(names):
        others = np.arange(i + 1, len(names))
        if not within:
            others = others[tile[others] != tile[i]]
        mine = ~np.isnan(table[:, i])
        b = table[np.ix_(mine, others)]
        both = ~np.isnan(b)
        met = both.any(axis=0)
        others, b, both = others[met], b[:, met], both[:, met]
        if not len(others):
            continue
        a = np.where(both, table[mine, i][:, None], np.nan)
        n = both.sum(axis=0)
        mean_a, mean_b = np.nansum(a, axis=0) / n, np.nansum(b, axis=0) / n
        off_a, off_b = a - mean_a, b - mean_b
        found.append(
            pd.DataFrame(
                {
                    "instrument_a": name,
                    "instrument_b": [names[j] for j in others],
                    "n": n,
                    "mean_a": mean_a,
                    "mean_b": mean_b,
                    "var_a": np.nansum(off_a * off_a, axis=0),
                    "var_b": np.nansum(off_b * off_b, axis=0),
                    "cov": np.nansum(off_a * off_b, axis=0),
                    "low_a": np.nanmin(a, axis=0),
                    "high_a": np.nanmax(a, axis=0),
                    "low_b": np.nanmin(b, axis=0),
                    "high_b": np.nanmax(b, axis=0),
                }
            )
        )
    columns = [field.split()[0] for field in _MOMENTS.split(", ")]
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def return_correlations(bars: DataFrame, tile_instruments: int = TILE_INSTRUMENTS) -> DataFrame:
    """Pearson correlation of the one-minute returns of every two series with a common minute.

    ``bars`` are closed one-minute bars (series, window_start, prices). Minutes
    without a bar repeat the last close, so their return is zero. The
    correlation has six decimals and is null where either's returns in the
    common minutes are all equal.

    The table of returns is cut into tiles of instruments and spans of minutes.
    Each task compares two tiles as arrays and gives one row per pair, not one per
    pair and minute. The spans of a pair are then put together.
    """
    bars = materialize(bars, "minute-bars")
    tiles = -(-bars.select("series").distinct().count() // tile_instruments) or 1
    own, other = F.col("tile"), F.col("other")
    dealt = (
        minute_returns(continuous_bars(bars))
        .withColumn("tile", F.pmod(F.xxhash64("series"), F.lit(tiles)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .select(
            "series", "minute", "change", "tile",
            F.least(own, other).alias("tile_a"),
            F.greatest(own, other).alias("tile_b"),
            F.floor(F.col("minute") / SPAN_MINUTES).alias("span"),
        )
    )
    parts = dealt.groupBy("span", "tile_a", "tile_b").applyInPandas(_pair_moments, _MOMENTS)

    pair = Window.partitionBy("instrument_a", "instrument_b")
    count = F.sum("n").over(pair)
    parts = parts.select(
        "*",
        (F.col("mean_a") - F.sum(F.col("n") * F.col("mean_a")).over(pair) / count).alias("off_a"),
        (F.col("mean_b") - F.sum(F.col("n") * F.col("mean_b")).over(pair) / count).alias("off_b"),
    )

    def whole(moment: str, off_a: str, off_b: str):
        return F.sum(F.col(moment) + F.col("n") * F.col(off_a) * F.col(off_b))

    ratio = whole("cov", "off_a", "off_b") / F.sqrt(whole("var_a", "off_a", "off_a")) / F.sqrt(whole("var_b", "off_b", "off_b"))
    moving = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    bounded = F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0))
    return parts.groupBy("instrument_a", "instrument_b").agg(
        F.sum("n").alias("minutes"), F.when(moving, F.round(bounded, 6)).alias("correlation")
    )
