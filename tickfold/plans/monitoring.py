"""Late-data reports: which candidate ticks were dropped as late, and why.

The stream time of a tick (largest ts of the earlier candidates of its
series) is computed for every candidate with the blocked running maximum, so
a hot series is spread over many tasks; only the late rows are returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.bars import HOUR, MICROS_PER_SECOND, MINUTE, encode_bar, window_end, window_start
from tickfold.operators.clean import positive_prices
from tickfold.operators.fold import finish_fold, fold_aggregates, merge_folds
from tickfold.operators.joins import join_by_size, materialize
from tickfold.operators.lateness import WINDOW_START, series_columns, with_series, with_stream_time, with_window
from tickfold.operators.scan import SERIES_BLOCK_BITS, Running, running_extremes

# Grace periods to compare, in seconds: none, up to a day.
GRACE_SECONDS = (0, 1, 10, 60, 600, 3600, 86_400)

# A price this many times above or below the usual one is a spike.
SPIKE_FACTOR = 10.0


def late_ticks(
    ticks: DataFrame,
    candidate_rule=positive_prices,
    by: Sequence[str] = (),
    size_seconds: int = MINUTE,
) -> DataFrame:
    """Candidates dropped as late, with window_start and stream_time added.

    ``candidate_rule`` is :func:`positive_prices` for the shipped job and
    :func:`parsed_prices` for the running job, whose zero and negative prices
    also move the clock.
    """
    cand = with_window(with_series(candidate_rule(ticks), by), size_seconds)
    timed = with_stream_time(cand, series_columns(by), size_seconds)
    return timed.where("late")


def late_tick_causes(ticks: DataFrame, size_seconds: int = MINUTE) -> DataFrame:
    """Ticks through which alone others are late on the pooled series, and how many.

    A tick is late through the newest of the earlier ticks. That one alone is
    the cause if neither the newest tick before it nor any tick since would
    have closed the window too. Columns: seq, key, value, ts, ``previous_time`` (the newest
    time before the tick came) and ``lost_ticks``.
    """
    cand = with_window(positive_prices(ticks), size_seconds).withColumn("_time", F.struct("ts", "seq"))
    newest = [Running("_newest", "max", "_time")]
    timed = materialize(running_extremes(cand, [], "seq", newest, exclusive=True).drop("_time"), "newest-ticks")
    after = timed.where("_newest is not null").select("seq", "ts", WINDOW_START, "_newest", F.col("_newest.seq").alias("_cause"))
    since = running_extremes(after, ["_cause"], "seq", [Running("_since", "max", "ts")], exclusive=True, block_bits=SERIES_BLOCK_BITS)
    end = window_end(WINDOW_START, size_seconds)
    alone = since.where((F.col("_newest.ts") >= end) & (F.col("_since").isNull() | (F.col("_since") < end)))
    counts = alone.groupBy(F.col("_cause").alias("seq"), end.alias("_end")).agg(F.count(F.lit(1)).alias("_lost"))
    causes = join_by_size(timed.drop(WINDOW_START), counts, "seq").withColumn("previous_time", F.col("_newest.ts"))
    causes = causes.where(F.col("previous_time").isNull() | (F.col("previous_time") < F.col("_end")))
    return causes.groupBy("seq", "key", "value", "ts", "previous_time").agg(F.sum("_lost").alias("lost_ticks"))


def price_spikes(ticks: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Valid ticks whose price is more than ``factor`` times off the median of their key and hour.

    The median is the lower middle price. It is exact: ticks are counted per
    price first, which shrinks a busy hour to its different prices, and the
    counts are added up in order of price. Ticks without a key and NaN prices
    are left out.
    """
    group = ["key", "_hour"]
    judged = positive_prices(ticks).where(F.col("key").isNotNull() & ~F.isnan("price"))
    judged = judged.withColumn("_hour", window_start("ts", HOUR))
    counts = judged.groupBy(*group, "price").agg(F.count(F.lit(1)).alias("_ticks"))
    whole = Window.partitionBy(*group)
    up_to = F.sum("_ticks").over(whole.orderBy("price"))
    ranked = counts.select(*group, "price", up_to.alias("_up_to"), F.sum("_ticks").over(whole).alias("_all"))
    medians = ranked.where("2 * _up_to >= _all").groupBy(*group).agg(F.min("price").alias("median_price"))
    price, median = F.col("price"), F.col("median_price")
    off = (price > F.lit(factor) * median) | (F.lit(factor) * price < median)
    joined = join_by_size(judged, medians, group, spread="seq")
    return joined.where(off).select("seq", "key", "value", "ts", "price", "median_price")


def grace_periods(
    ticks: DataFrame, graces: Sequence[int] = GRACE_SECONDS, size_seconds: int = MINUTE
) -> DataFrame:
    """What waiting longer for late ticks would bring, on the pooled series.

    Per grace period in seconds: ``late_ticks``, how many valid ticks would
    still come too late, and ``wrong_bars``, how many windows would have no bar
    or another one than with all their ticks.

    A tick that is late for a grace period is late for all shorter ones. So
    each window is folded once in parts, by the number of grace periods a tick
    misses, and the parts are merged for each grace period.
    """
    graces = sorted(graces)
    every = len(graces)
    timed = with_stream_time(with_window(positive_prices(ticks), size_seconds), [], size_seconds)
    delay = F.unix_micros("stream_time") - F.unix_micros(window_end(WINDOW_START, size_seconds))
    missed = F.lit(0)
    for grace in graces:
        missed = missed + F.coalesce((delay >= F.lit(grace * MICROS_PER_SECOND)).cast("int"), F.lit(0))
    parts = timed.withColumn("_missed", missed).groupBy(WINDOW_START, "_missed")
    parts = parts.agg(*fold_aggregates(), F.count(F.lit(1)).alias("_ticks"))
    # Under the grace period at position i count the ticks that miss at most i; at the last position, all.
    parts = parts.withColumn("_at", F.explode(F.sequence("_missed", F.lit(every))))
    bars = finish_fold(parts.groupBy(WINDOW_START, "_at").agg(*merge_folds(), F.sum("_ticks").alias("_ticks")))
    bars = bars.select(WINDOW_START, "_at", "_ticks", encode_bar("open", "high", "low", "close").alias("_value"))
    complete = F.max(F.when(F.col("_at") == every, F.col("_value"))).over(Window.partitionBy(WINDOW_START))
    right = bars.select("_at", "_ticks", (F.col("_value") == complete).cast("long").alias("_right"))

    def total(column: str, at: int):
        return F.coalesce(F.sum(F.when(F.col("_at") == at, F.col(column))), F.lit(0))

    rows = [
        F.struct(
            F.lit(grace).cast("long").alias("grace_seconds"),
            (total("_ticks", every) - total("_ticks", at)).alias("late_ticks"),
            (total("_right", every) - total("_right", at)).alias("wrong_bars"),
        )
        for at, grace in enumerate(graces)
    ]
    return right.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
