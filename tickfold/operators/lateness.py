"""Per-tick lateness with zero grace, and window closing, in arrival order.

The rule: go through a series' candidate ticks in ascending seq; a candidate
is late when the end of its window is at or before the largest ts of the
earlier candidates (the stream time). A window is closed once a kept tick
lies at or after its end.

Two plans compute it, both without a global sort:

* :func:`mark_late` works on a per-window table. A tick in window w is late
  exactly when some earlier candidate lies in a later window, that is when
  ``close_seq(w)``, the smallest first-seq over the series' later windows, is
  below its seq. The lowest-seq candidate of the later windows is never late
  itself, so ``close_seq`` is also the closing tick: w is closed exactly when
  ``close_seq`` is set. The table has one row per series and window; it is
  joined back with a size-checked broadcast, so the ticks are not shuffled.
* :func:`with_stream_time` computes the stream time itself for every tick with
  the blocked running maximum of :mod:`tickfold.operators.scan`; it is used
  where the stream time is part of the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions.bars import MINUTE, window_end, window_index, window_start
from tickfold.operators.joins import join_by_size, materialize
from tickfold.operators.scan import BLOCK_BITS, SERIES_BLOCK_BITS, Running, running_extremes

# Non-null stand-ins for a nullable series key: the text (empty for null)
# and a null flag, so that a null key forms its own series in joins too.
SERIES_TEXT = "_series_text"
SERIES_NULL = "_series_null"
WINDOW_START = "window_start"


def series_columns(by: Sequence[str]) -> list[str]:
    """Internal non-null segment columns for a series key (none when pooled).

    Only the last column of ``by`` may hold nulls.
    """
    return [*by[:-1], SERIES_TEXT, SERIES_NULL] if by else []


def with_series(df: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        return df
    key = by[-1]
    return df.withColumn(SERIES_TEXT, F.coalesce(F.col(key), F.lit(""))).withColumn(
        SERIES_NULL, F.col(key).isNull()
    )


def with_window(df: DataFrame, size_seconds: int = MINUTE) -> DataFrame:
    return df.withColumn(WINDOW_START, window_start("ts", size_seconds))


@dataclass(frozen=True)
class ClosingTable:
    """The per-window closing table and its row count (known without another job)."""

    table: DataFrame
    rows: int


# What a running fold needs of a window before its first tick is read (see operators.fold.running_fold).
OPENING_PRICES = ("first_price", "first_zero")


def closing_table(
    cand: DataFrame, seg: Sequence[str], size_seconds: int = MINUTE, opening_prices: bool = False
) -> ClosingTable:
    """One row per series and window holding a candidate.

    Columns: the segment columns, ``window_start``, ``first_seq`` (lowest seq
    of the window's candidates), ``max_ts`` (largest candidate ts) and
    ``close_seq`` (lowest first_seq of the series' later windows, null for the
    newest window). Built by a partial aggregation and a suffix minimum over
    windows in descending order. With ``opening_prices`` it also has the price of
    the window's first candidate, and of the first one that equals zero.

    The per-window rows are written once (the only pass over the ticks); one
    aggregate over them gives both the row count, which decides the join
    strategy, and the window range, which decides the scan depth. The suffix
    minimum is left as a plan over the written rows: it is cheap to rerun
    where the table is used more than once.
    """
    zero_seq = F.when(F.col("price") == F.lit(0.0), F.col("seq")) if opening_prices else None
    prices = [F.min_by("price", "seq"), F.min_by("price", zero_seq)] if opening_prices else []
    per_window = cand.groupBy(*seg, WINDOW_START).agg(
        F.min("seq").alias("first_seq"),
        F.max("ts").alias("max_ts"),
        *[price.alias(name) for price, name in zip(prices, OPENING_PRICES)],
    )
    per_window = materialize(per_window.withColumn("_desc", -window_index(WINDOW_START, size_seconds)))
    rows, lo, hi = per_window.agg(F.count(F.lit(1)), F.min("_desc"), F.max("_desc")).first()
    out = running_extremes(
        per_window,
        seg,
        "_desc",
        [Running("close_seq", "min", "first_seq")],
        exclusive=True,
        order_bits=0 if lo is None else int(hi - lo).bit_length(),
    )
    return ClosingTable(out.drop("_desc"), int(rows))


def late_condition(seq: Column | str = "seq", close_seq: Column | str = "close_seq") -> Column:
    s = F.col(seq) if isinstance(seq, str) else seq
    c = F.col(close_seq) if isinstance(close_seq, str) else close_seq
    return c.isNotNull() & (c < s)


def mark_late(
    cand: DataFrame, seg: Sequence[str], size_seconds: int = MINUTE, closing: ClosingTable | None = None
) -> DataFrame:
    """Add ``window_start``, ``first_seq``, ``close_seq``, ``late`` and ``closed``.

    ``cand`` holds the candidate ticks (seq, ts, the segment columns); the
    result has one row per candidate. ``closing`` is :func:`closing_table`
    over the same candidates, computed when not given.
    """
    cand = cand if WINDOW_START in cand.columns else with_window(cand, size_seconds)
    if closing is None:
        closing = closing_table(cand, seg, size_seconds)
    prices = [c for c in OPENING_PRICES if c in closing.table.columns]
    table = closing.table.select(*seg, WINDOW_START, "first_seq", "close_seq", *prices)
    joined = join_by_size(cand, table, on=[*seg, WINDOW_START], written=True, spread="seq")
    return joined.withColumn("late", late_condition()).withColumn("closed", F.col("close_seq").isNotNull())


def with_stream_time(cand: DataFrame, seg: Sequence[str], size_seconds: int = MINUTE) -> DataFrame:
    """Add ``window_start``, ``stream_time`` (largest ts of earlier candidates) and ``late``."""
    cand = cand if WINDOW_START in cand.columns else with_window(cand, size_seconds)
    bits = SERIES_BLOCK_BITS if seg else BLOCK_BITS
    out = running_extremes(cand, seg, "seq", [Running("stream_time", "max", "ts")], exclusive=True, block_bits=bits)
    return out.withColumn(
        "late",
        F.coalesce(window_end(WINDOW_START, size_seconds) <= F.col("stream_time"), F.lit(False)),
    )
