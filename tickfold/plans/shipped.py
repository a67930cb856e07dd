"""The shipped bar job: raw ticks to final open/high/low/close bars.

Rules, in order: blank values go to the dead-letter output; other values are
parsed and dropped when unparseable or at or below zero (NaN and +Infinity
stay); the rest are judged late per tick in arrival order with zero grace;
the kept ticks of each window are folded; a window is output once it is
closed, so the newest window of a series is held back.

By default every tick belongs to one pooled series (the record key is
ignored); ``by=("key",)`` makes each key value, exactly as stored, its own
series with its own clock. The plan is: one pass of column expressions, a
per-window table (partial aggregation plus a suffix minimum), a broadcast
join of that table when its size allows, and a partial aggregation of the
kept ticks. No step sorts or shuffles the ticks themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.bars import MINUTE, encode_bar, utc_date, window_end, window_label
from tickfold.operators.clean import positive_prices, reject_reason, with_price
from tickfold.operators.fold import fold_bars
from tickfold.operators.joins import join_by_size
from tickfold.operators.lateness import (
    SERIES_NULL,
    SERIES_TEXT,
    WINDOW_START,
    closing_table,
    late_condition,
    mark_late,
    series_columns,
    with_series,
    with_window,
)

DAY_SECONDS = 86_400


def series_value() -> F.Column:
    """The series key back from its non-null stand-ins (null for the null series)."""
    return F.when(~F.col(SERIES_NULL), F.col(SERIES_TEXT))


@dataclass
class FoldResult:
    """Intermediate tables of one run of the bar rules."""

    marked: DataFrame  # candidate ticks with window_start, late, closed
    closing: DataFrame  # one row per series and window, over written per-window rows
    bars: DataFrame  # one row per series and window with a kept tick
    seg: list[str]


def candidates(ticks: DataFrame, by: Sequence[str], size_seconds: int, candidate_rule) -> DataFrame:
    return with_window(with_series(candidate_rule(ticks), by), size_seconds)


def run_rules(
    ticks: DataFrame,
    by: Sequence[str] = (),
    size_seconds: int = MINUTE,
    candidate_rule=positive_prices,
    opening_prices: bool = False,
) -> FoldResult:
    """Apply lateness and closing to the candidates and fold the kept ticks.

    ``candidate_rule`` picks the ticks that take part in the clock: the shipped
    job uses :func:`positive_prices`, the running job all parsed prices.
    ``opening_prices`` adds what a running fold needs to ``marked``.
    """
    seg = series_columns(by)
    cand = candidates(ticks, by, size_seconds, candidate_rule)
    closing = closing_table(cand, seg, size_seconds, opening_prices)
    marked = mark_late(cand, seg, size_seconds, closing=closing)
    kept = marked.where(~F.col("late"))
    bars = fold_bars(kept, [*seg, WINDOW_START, "closed"])
    return FoldResult(marked=marked, closing=closing.table, bars=bars, seg=seg)


def series_output(by: Sequence[str]) -> list:
    return [series_value().alias("series")] if by else []


def final_bars(ticks: DataFrame, by: Sequence[str] = (), size_seconds: int = MINUTE) -> DataFrame:
    """Closed bars as key/value records: key is the window start label."""
    r = run_rules(ticks, by, size_seconds)
    return r.bars.where("closed").select(
        *series_output(by),
        window_label(WINDOW_START).alias("key"),
        encode_bar("open", "high", "low", "close").alias("value"),
    )


def final_bar_table(ticks: DataFrame, size_seconds: int = MINUTE) -> DataFrame:
    """Closed bars as a typed table with the UTC date for partitioning."""
    r = run_rules(ticks, (), size_seconds)
    return r.bars.where("closed").select(
        F.col(WINDOW_START),
        window_end(WINDOW_START, size_seconds).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        utc_date(WINDOW_START).alias("bar_date"),
    )


def pending_bars(ticks: DataFrame, by: Sequence[str] = ("key",), size_seconds: int = MINUTE) -> DataFrame:
    """Per series, the bar of the newest window, which is not closed yet."""
    r = run_rules(ticks, by, size_seconds)
    return r.bars.where(~F.col("closed")).select(
        *series_output(by), F.col(WINDOW_START), "open", "high", "low", "close"
    )


def newest_candidate(ticks: DataFrame, reach_seconds: int = DAY_SECONDS) -> int | None:
    """The time of the newest valid tick, in microseconds since 1970.

    Searches backwards from the newest record: prices are parsed only within a
    stretch of time, which is doubled as long as it holds no valid tick.
    Of older ticks, no more than the record time is read.
    """
    newest = ticks.agg(F.unix_micros(F.max("ts"))).first()[0]
    if newest is None:
        return None
    reach = reach_seconds * 1_000_000
    while True:
        recent = ticks.where(F.col("ts") >= F.timestamp_micros(F.lit(max(newest - reach, 0))))
        found = positive_prices(recent).agg(F.unix_micros(F.max("ts"))).first()[0]
        if found is not None or reach > newest:
            return found
        reach *= 2


def retained_bars(
    ticks: DataFrame, retention_seconds: int = DAY_SECONDS, size_seconds: int = MINUTE
) -> DataFrame:
    """Bars whose window starts within the retention period before the newest kept tick.

    The newest candidate is never late, and whether a tick is late depends on
    later windows only. So nothing older than the retention period is needed:
    its end is a plain value, by which both passes over the ticks skip older row groups.
    """
    newest = newest_candidate(ticks, retention_seconds)
    cutoff = F.timestamp_micros(F.lit((newest or 0) - retention_seconds * 1_000_000))
    recent = candidates(ticks.where(F.col("ts") > cutoff), (), size_seconds, positive_prices)
    kept = mark_late(recent, [], size_seconds).where(~F.col("late"))
    bars = fold_bars(kept, [WINDOW_START, "closed"])
    return bars.where(F.col(WINDOW_START) > cutoff).select(
        F.col(WINDOW_START), "open", "high", "low", "close", (~F.col("closed")).alias("is_open")
    )


def late_tick_counts(ticks: DataFrame, size_seconds: int = MINUTE) -> DataFrame:
    """Per window with late ticks: how many, and whether the window has a bar.

    A window has a bar when its first candidate was kept, that is when its
    first seq is below its closing seq.
    """
    r = run_rules(ticks, (), size_seconds)
    counts = r.marked.where("late").groupBy(WINDOW_START).agg(F.count(F.lit(1)).alias("late_ticks"))
    flags = r.closing.select(
        WINDOW_START, F.coalesce(F.col("first_seq") < F.col("close_seq"), F.lit(False)).alias("has_bar")
    )
    return counts.join(flags, on=WINDOW_START, how="inner").select(WINDOW_START, "late_ticks", "has_bar")


OUTCOME_LATE = "late"
OUTCOME_ACCEPTED = "accepted"


def tick_outcomes(ticks: DataFrame, by: Sequence[str] = (), size_seconds: int = MINUTE) -> DataFrame:
    """The fate of every tick: its reject reason, 'late' or 'accepted'.

    Columns: seq, key, outcome, window_start (null for rejected ticks).
    Lateness is judged on the pooled series by default; with ``by=("key",)``
    each key is its own series with its own clock, as in the per-instrument
    bar job.

    Each tick is parsed once. The valid ticks (no reject reason) build the
    per-window closing table; then every tick is left-joined to it, so one
    more pass gives all outcomes.
    """
    seg = series_columns(by)
    priced = with_window(with_series(with_price(ticks), by), size_seconds).withColumn("reason", reject_reason())
    closing = closing_table(priced.where(F.col("reason").isNull()), seg, size_seconds)
    table = closing.table.select(*seg, WINDOW_START, "close_seq")
    joined = join_by_size(priced, table, on=[*seg, WINDOW_START], how="left", written=True, spread="seq")
    valid = F.col("reason").isNull()
    judged = F.when(late_condition(), F.lit(OUTCOME_LATE)).otherwise(F.lit(OUTCOME_ACCEPTED))
    return joined.select(
        "seq",
        "key",
        F.coalesce(F.col("reason"), judged).alias("outcome"),
        F.when(valid, F.col(WINDOW_START)).alias(WINDOW_START),
    )


def tick_outcome_counts(ticks: DataFrame, by: Sequence[str] = (), size_seconds: int = MINUTE) -> DataFrame:
    """Ticks per key and outcome (lateness judged on the pooled series unless ``by`` is given).

    A partial aggregation: each task counts its own rows per (key, outcome)
    first, so a key holding a large share of the ticks adds one row per task
    to the shuffle, not one per tick.
    """
    return (
        tick_outcomes(ticks, by, size_seconds)
        .groupBy("key", "outcome")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )
