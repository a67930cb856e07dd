"""The open/high/low/close fold, as an aggregate and as a running value.

The fold over a window's ticks in ascending seq: open is the first price,
close the last; high starts at open and is replaced by each strictly greater
price, low likewise by each strictly smaller one. Comparisons with NaN are
false, so a NaN open keeps high and low NaN, and a later NaN can only become
the close. Because only a strictly greater price replaces high, high is the
first tick that reaches the maximum; that only shows for signed zeros, where
0.0 and -0.0 compare equal but print differently.

As an aggregate this is ``min_by``/``max_by`` on seq plus ``max``/``min`` of the
non-NaN prices, all of which aggregate partially on the map side, so a hot
window does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickfold.functions.bars import round6
from tickfold.operators.scan import Running, running_extremes


def _not_nan(price: str) -> Column:
    return F.when(~F.isnan(price), F.col(price))


def fold_aggregates(price: str = "price", order: str = "seq", prefix: str = "") -> list[Column]:
    """Aggregate expressions of the fold; finish with :func:`finish_fold`.

    The parts of a window, however its ticks are dealt out, merge by :func:`merge_folds`.
    """
    p = F.col(price)
    # The first tick equal to zero, so that a zero high or low keeps the sign
    # of the zero that reached it first.
    zero_seq = F.when(p == F.lit(0.0), F.col(order))
    columns = {
        "open": F.min_by(p, F.col(order)),
        "close": F.max_by(p, F.col(order)),
        "_hi": F.max(_not_nan(price)),
        "_lo": F.min(_not_nan(price)),
        "_zero": F.min_by(p, zero_seq),
        "open_seq": F.min(order),
        "close_seq_in_window": F.max(order),
        "zero_seq": F.min(zero_seq),
    }
    return [column.alias(f"{prefix}{name}") for name, column in columns.items()]


def merge_folds(over: WindowSpec | None = None) -> list[Column]:
    """Aggregate expressions that fold the parts of a window, made by :func:`fold_aggregates`, into one.

    With ``over``, each row gets the fold of the parts in its frame.
    """
    columns = {
        "open": F.min_by("open", "open_seq"),
        "close": F.max_by("close", "close_seq_in_window"),
        "_hi": F.max("_hi"),
        "_lo": F.min("_lo"),
        "_zero": F.min_by("_zero", "zero_seq"),
        "open_seq": F.min("open_seq"),
        "close_seq_in_window": F.max("close_seq_in_window"),
        "zero_seq": F.min("zero_seq"),
    }
    return [(column.over(over) if over is not None else column).alias(name) for name, column in columns.items()]


def _finish(open_: Column, extreme: Column, zero: Column) -> Column:
    return F.when(F.isnan(open_), F.lit(float("nan"))).when(extreme == F.lit(0.0), zero).otherwise(extreme)


def finish_fold(df: DataFrame, prefix: str = "") -> DataFrame:
    """Turn the raw aggregate columns into open, high, low, close."""
    open_, hi, lo, zero = (F.col(f"{prefix}{c}") for c in ("open", "_hi", "_lo", "_zero"))
    return (
        df.withColumn(f"{prefix}high", _finish(open_, hi, zero))
        .withColumn(f"{prefix}low", _finish(open_, lo, zero))
        .drop(*[f"{prefix}{c}" for c in ("_hi", "_lo", "_zero")])
    )


def fold_bars(ticks: DataFrame, keys: Sequence[str], price: str = "price", order: str = "seq") -> DataFrame:
    """One bar per group of ``keys``: open, high, low, close and the seq bounds."""
    return finish_fold(ticks.groupBy(*keys).agg(*fold_aggregates(price, order)))


def running_fold(
    ticks: DataFrame,
    window_keys: Sequence[str],
    price: str = "price",
    order: str = "seq",
) -> DataFrame:
    """The bar of each tick's window right after folding that tick.

    Adds ``open``, ``high``, ``low``, ``close`` (the tick's own price),
    ``new_high`` and ``new_low``. The flags compare the price with the high and
    low so far as the bar text holds them, rounded to six decimals; a window's
    first tick and a NaN price set neither, and after a NaN open no tick sets
    one.

    Each tick comes with its window's ``first_seq``, ``first_price`` and
    ``first_zero`` (:func:`tickfold.operators.lateness.closing_table`), which give
    the open and the sign of a zero: when the high or low so far is zero, the
    window's first zero is the one that reached it. What is left is one blocked
    scan of two numbers, the high and low of the earlier ticks. It counts
    positions from the window's start, so a quiet window is a single block and
    a hot one is spread over many tasks.
    """
    counted = ticks.withColumn("_p", _not_nan(price)).withColumn("_position", F.col(order) - F.col("first_seq"))
    j = running_extremes(
        counted,
        window_keys,
        "_position",
        [Running("_prev_hi", "max", "_p"), Running("_prev_lo", "min", "_p")],
        exclusive=True,
    ).withColumn("open", F.col("first_price"))
    hi_incl = F.greatest(F.col("_prev_hi"), F.col("_p"))
    lo_incl = F.least(F.col("_prev_lo"), F.col("_p"))
    can_flag = (F.col("_position") > 0) & ~F.isnan("open") & ~F.isnan(price)
    return (
        j.withColumn("high", _finish(F.col("open"), hi_incl, F.col("first_zero")))
        .withColumn("low", _finish(F.col("open"), lo_incl, F.col("first_zero")))
        .withColumn("close", F.col(price))
        .withColumn("new_high", F.coalesce(can_flag & (F.col(price) > round6("_prev_hi")), F.lit(False)))
        .withColumn("new_low", F.coalesce(can_flag & (F.col(price) < round6("_prev_lo")), F.lit(False)))
        .drop("_p", "_position", "_prev_hi", "_prev_lo")
    )
