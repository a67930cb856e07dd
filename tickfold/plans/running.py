"""The running bar job: every kept tick yields the updated bar of its window.

Differences from the shipped job: zero and negative prices are kept (all
parsed prices are candidates, so they also move the clock), null and blank
values are dropped rather than dead-lettered, and nothing waits for a window
to close. Lateness is the same per-tick rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.bars import MINUTE, encode_bar, utc_date, window_label
from tickfold.operators.clean import parsed_prices
from tickfold.operators.fold import running_fold
from tickfold.operators.lateness import WINDOW_START
from tickfold.plans.shipped import series_output, run_rules


def running_rules(ticks: DataFrame, by: Sequence[str] = (), size_seconds: int = MINUTE):
    """Lateness, closing and per-window bars under the running job's candidates."""
    return run_rules(ticks, by, size_seconds, candidate_rule=parsed_prices)


def running_bars(ticks: DataFrame, size_seconds: int = MINUTE, by: Sequence[str] = ()) -> DataFrame:
    """One row per kept tick: seq, key, value, new_high, new_low.

    Pooled series by default; with ``by=("key",)`` each key is its own series
    (its own clock and its own bars) and a ``series`` column comes first.
    """
    r = run_rules(ticks, by, size_seconds, parsed_prices, opening_prices=True)
    kept = r.marked.where(~F.col("late"))
    rolled = running_fold(kept, [*r.seg, WINDOW_START])
    return rolled.select(
        *series_output(by),
        "seq",
        window_label(WINDOW_START).alias("key"),
        encode_bar("open", "high", "low", "close").alias("value"),
        "new_high",
        "new_low",
    )


def new_extreme_ticks(ticks: DataFrame, size_seconds: int = MINUTE) -> DataFrame:
    """Ticks that set a new high or a new low within their window."""
    r = run_rules(ticks, (), size_seconds, parsed_prices, opening_prices=True)
    kept = r.marked.where(~F.col("late"))
    rolled = running_fold(kept, [WINDOW_START])
    return rolled.where(F.col("new_high") | F.col("new_low")).select(
        "seq", window_label(WINDOW_START).alias("key"), "price", "new_high", "new_low"
    )


def latest_running_bars(
    ticks: DataFrame, by: Sequence[str] = (), size_seconds: int = MINUTE, with_date: bool = False
) -> DataFrame:
    """The last update per series and window, which is the fold of all its kept ticks.

    The running job's final state per window needs no per-tick values: it is
    the same partial aggregation as the shipped job's bars, newest windows
    included. ``with_date`` adds ``bar_date``, the UTC date of the window, for a partitioned table.
    """
    r = running_rules(ticks, by, size_seconds)
    return r.bars.select(
        *series_output(by),
        window_label(WINDOW_START).alias("key"),
        encode_bar("open", "high", "low", "close").alias("value"),
        *[utc_date(WINDOW_START).alias("bar_date")] * with_date,
    )

