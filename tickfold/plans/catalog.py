"""Ready-to-run jobs over a folder of tables, one function per job.

Each function takes a SparkSession and the folder that holds the input tables
(``tick_log.parquet``, ``feed_records.parquet``, ``bar_records.parquet``) and
returns a DataFrame. Jobs whose output is a destination (bar records, dead
letters, partitioned tables) write it to the folders that the caller names, or
to new ones below the session's checkpoint folder, and return what was written,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.bars import HOUR, encode_bar, utc_date, window_label
from tickfold.functions.prices import is_blank
from tickfold.operators import clean
from tickfold.operators.clean import parsed_prices, positive_prices
from tickfold.operators.fold import fold_bars
from tickfold.operators.joins import materialize
from tickfold.operators.lateness import WINDOW_START, with_window
from tickfold.plans import barlog, charts, indicators, instruments, monitoring, returns, running, shipped, versions
from tickfold.plans.feed import feed_as_ticks, partition_ticks
from tickfold.plans.feed import feed_ticks as decode_feed
from tickfold.session import scratch_path, temporary_tables
from tickfold.sources.sinks import append_new_rows, upsert_rows, write_partitioned, write_records
from tickfold.sources.ticks import read_bar_records, read_bar_updates, read_feed_records, read_tick_log


def _ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_tick_log(spark, f"{base}/tick_log.parquet")


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed_records(spark, f"{base}/feed_records.parquet")


def _bar_log(spark: SparkSession, base: str) -> DataFrame:
    return read_bar_records(spark, f"{base}/bar_records.parquet")


# -- sources and cleaning ---------------------------------------------------


def raw_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The tick log with the raw tick schema; fails on a null or pre-1970 time."""
    return _ticks(spark, base)


def nonblank_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Ticks whose value has a character above U+0020."""
    return clean.nonblank_ticks(_ticks(spark, base))


def dead_letter_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Null and blank ticks, written unchanged to a dead-letter destination."""
    out = scratch_path(spark, "dead_letters")
    write_records(clean.dead_letter_ticks(_ticks(spark, base)), out)
    return spark.read.parquet(out)


def parsed_prices_table(spark: SparkSession, base: str) -> DataFrame:
    """Ticks whose value parses as a price, any sign, with the price."""
    return parsed_prices(_ticks(spark, base))


def positive_prices_table(spark: SparkSession, base: str) -> DataFrame:
    """The shipped job's valid ticks: prices not at or below zero."""
    return positive_prices(_ticks(spark, base))


def rejected_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Ticks refused before windowing, with reason blank, unparseable or non_positive."""
    return clean.rejected_ticks(_ticks(spark, base))


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Refused ticks per reason."""
    return clean.reject_counts(_ticks(spark, base))


# -- the shipped job ----------------------------------------------------------


def ohlc_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars of all valid ticks in arrival order; no lateness rule, newest included."""
    valid = with_window(positive_prices(_ticks(spark, base)))
    bars = fold_bars(valid, [WINDOW_START])
    return bars.select(
        WINDOW_START,
        "open",
        "high",
        "low",
        "close",
        window_label(WINDOW_START).alias("key"),
        encode_bar("open", "high", "low", "close").alias("value"),
    )


def _destinations(spark: SparkSession, name: str, output: str | None, dead_letters: str | None) -> tuple[str, str]:
    """The folders that a job writes bars and dead letters to: those named by the caller, or new ones."""
    new = scratch_path(spark, name)
    return output or f"{new}/bars", dead_letters or f"{new}/dead_letters"


def final_bars(
    spark: SparkSession, base: str, output: str | None = None, dead_letters: str | None = None
) -> DataFrame:
    """The shipped job: final one-minute bars as key/value records, blank ticks dead-lettered."""
    ticks = _ticks(spark, base)
    output, dead_letters = _destinations(spark, "final_bars", output, dead_letters)
    with temporary_tables(spark):
        write_records(clean.dead_letter_ticks(ticks), dead_letters)
        write_records(shipped.final_bars(ticks), output)
    return spark.read.parquet(output)


def final_bar_table(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Closed bars as a typed table partitioned by UTC date.

    Where ``output`` holds the table already, only windows it lacks are added.
    """
    out = output or scratch_path(spark, "final_bar_table")
    with temporary_tables(spark):
        append_new_rows(shipped.final_bar_table(_ticks(spark, base)), out, ["window_start"], "bar_date")
    return spark.read.parquet(out).select(
        "window_start", "window_end", "open", "high", "low", "close", F.col("bar_date").cast("date")
    )


def hourly_bars(spark: SparkSession, base: str) -> DataFrame:
    """The shipped job with one-hour windows."""
    return shipped.final_bars(_ticks(spark, base), size_seconds=HOUR)


def pending_bars(spark: SparkSession, base: str) -> DataFrame:
    """Per instrument, the newest window's bar, not yet closed at the end of input."""
    return shipped.pending_bars(_ticks(spark, base), by=("key",))


def retained_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars of the 24 hours before the newest kept tick, open window flagged."""
    out = scratch_path(spark, "retained_bars")
    with temporary_tables(spark):
        bars = shipped.retained_bars(_ticks(spark, base))
        write_partitioned(bars.withColumn("bar_date", utc_date("window_start")), out, "bar_date")
    return spark.read.parquet(out).select("window_start", "open", "high", "low", "close", "is_open")


def final_bars_by_symbol(
    spark: SparkSession, base: str, output: str | None = None, dead_letters: str | None = None
) -> DataFrame:
    """Final bars per instrument key, each key its own series and clock."""
    ticks = _ticks(spark, base)
    output, dead_letters = _destinations(spark, "final_bars_by_symbol", output, dead_letters)
    with temporary_tables(spark):
        write_records(clean.dead_letter_ticks(ticks), dead_letters)
        write_records(shipped.final_bars(ticks, by=("key",)), output)
    return spark.read.parquet(output)


def late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid ticks dropped as late by the shipped job, with their stream time."""
    late = monitoring.late_ticks(_ticks(spark, base), positive_prices)
    return late.select("seq", "key", "value", "ts", "price", "window_start", "stream_time")


def running_late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Ticks the running job drops as late (all parsed prices are candidates)."""
    late = monitoring.late_ticks(_ticks(spark, base), parsed_prices)
    return late.select("seq", "key", "value", "ts", "price", "window_start", "stream_time")


def symbol_late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid ticks dropped as late when each key is its own series."""
    late = monitoring.late_ticks(_ticks(spark, base), positive_prices, by=("key",))
    return late.select(
        "seq", F.col("key").alias("series"), "ts", "price", "window_start", "stream_time"
    )


def late_tick_counts(spark: SparkSession, base: str) -> DataFrame:
    """Late ticks per window, and whether the window has a bar."""
    return shipped.late_tick_counts(_ticks(spark, base))


def tick_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The fate of every tick under the shipped job's rules."""
    return shipped.tick_outcomes(_ticks(spark, base)).select("seq", "outcome", "window_start")


def tick_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ticks per key and outcome."""
    return shipped.tick_outcome_counts(_ticks(spark, base))


def symbol_tick_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The fate of every tick when each key is its own series (the per-instrument job)."""
    outcomes = shipped.tick_outcomes(_ticks(spark, base), by=("key",))
    return outcomes.select("seq", F.col("key").alias("series"), "outcome", "window_start")


def symbol_tick_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ticks per key and outcome, lateness judged per key as in the per-instrument job."""
    return shipped.tick_outcome_counts(_ticks(spark, base), by=("key",))


# -- charts and reviews -------------------------------------------------------


def continuous_bars(spark: SparkSession, base: str) -> DataFrame:
    """Closed one-minute bars per instrument without gaps: the last close is carried forward."""
    return charts.continuous_bars(charts.closed_bars(_ticks(spark, base)))


def timeframe_bars(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute, hourly and daily bars per instrument, from its closed one-minute bars."""
    return charts.timeframe_bars(charts.closed_bars(_ticks(spark, base)))


def restated_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars per instrument in order of time with late ticks, beside those published first."""
    return charts.restated_bars(_ticks(spark, base))


def grace_periods(spark: SparkSession, base: str) -> DataFrame:
    """Late ticks and wrong bars that would remain under each of several grace periods."""
    return monitoring.grace_periods(_ticks(spark, base))


def price_spikes(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Ticks far off their instrument's usual price, written to a quarantine folder."""
    out = quarantine or scratch_path(spark, "price_spikes")
    with temporary_tables(spark):
        write_records(monitoring.price_spikes(_ticks(spark, base)), out)
    return spark.read.parquet(out)


# -- the running job ----------------------------------------------------------


def running_bars(spark: SparkSession, base: str) -> DataFrame:
    """Every kept tick's updated bar with new-high and new-low flags."""
    ticks = _ticks(spark, base)
    out = scratch_path(spark, "running_bars")
    with temporary_tables(spark):
        write_records(running.running_bars(ticks), out)
    return spark.read.parquet(out)


def running_bars_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The running job with one-hour windows: every kept tick's updated hourly bar."""
    ticks = _ticks(spark, base)
    out = scratch_path(spark, "running_bars_hourly")
    with temporary_tables(spark):
        write_records(running.running_bars(ticks, size_seconds=HOUR), out)
    return spark.read.parquet(out)


def symbol_running_bars(spark: SparkSession, base: str) -> DataFrame:
    """Every kept tick's updated bar when each key is its own series, with the flags."""
    ticks = _ticks(spark, base)
    out = scratch_path(spark, "symbol_running_bars")
    with temporary_tables(spark):
        write_records(running.running_bars(ticks, by=("key",)), out)
    return spark.read.parquet(out)


def new_extreme_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Ticks that set a new high or low within their minute."""
    return running.new_extreme_ticks(_ticks(spark, base))


def running_bars_by_symbol(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The current bar per instrument and minute under the running rules, upserted into a table partitioned by UTC date.

    Where ``output`` holds the table already, bars of windows that the tick log
    has replace the stored ones, all others stay, and dates without a changed
    bar are not written again.
    """
    out = output or scratch_path(spark, "running_bars_by_symbol")
    with temporary_tables(spark):
        bars = running.latest_running_bars(_ticks(spark, base), by=("key",), with_date=True)
        upsert_rows(bars, out, ["series", "key"], "bar_date")
    return spark.read.schema("series string, key string, value string, bar_date date").parquet(out).drop("bar_date")


def latest_running_bars(spark: SparkSession, base: str) -> DataFrame:
    """The latest running bar per minute (pooled series)."""
    return running.latest_running_bars(_ticks(spark, base))


def instrument_bars(spark: SparkSession, base: str, names: str | None = None) -> DataFrame:
    """Final bars per instrument, whatever the spelling of its key; the instrument of each key is written to ``names``."""
    ticks, path = _ticks(spark, base), names or scratch_path(spark, "instruments")
    write_records(instruments.instrument_names(ticks), path)
    return instruments.instrument_bars(ticks, spark.read.parquet(path))


def return_correlations(spark: SparkSession, base: str) -> DataFrame:
    """For every two instruments, how closely their one-minute returns move together."""
    ticks = _ticks(spark, base)
    named = instruments.instrument_ticks(ticks, instruments.instrument_names(ticks))
    return returns.return_correlations(charts.closed_bars(named))


def bar_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Moving averages, average true range and relative strength on each key's closed one-minute bars."""
    return indicators.bar_indicators(charts.closed_bars(_ticks(spark, base)))


def bar_versions(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Bars per instrument after each hourly load, with every earlier version, in a table partitioned by UTC date.

    The loads are merged one day's after the other, each day into the table that
    the days before left; where ``output`` holds a table already, into that one.
    """
    out = output or scratch_path(spark, "bar_versions")
    with temporary_tables(spark):
        loads = materialize(versions.loaded_bars(_ticks(spark, base)).withColumn("load_date", utc_date("load_hour")), "loads")
        for (day,) in loads.select("load_date").distinct().orderBy("load_date").collect():
            versions.merge_loads(loads.where(F.col("load_date") == F.lit(day)).drop("load_date"), out)
    return versions.read_versions(spark, out)


def late_tick_causes(spark: SparkSession, base: str) -> DataFrame:
    """Ticks dated ahead that alone made others late, and how many each one cost."""
    return monitoring.late_tick_causes(_ticks(spark, base))


def feed_cross_check(spark: SparkSession, base: str) -> DataFrame:
    """Each captured feed price beside the tick log's latest price of the same key at that time."""
    feed = partition_ticks(_feed(spark, base).distinct())
    feed = feed.withColumn("offset", F.col("seq"))
    return instruments.feed_cross_check(feed, _ticks(spark, base))


# -- Kafka-shaped capture -----------------------------------------------------


def feed_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Captured records decoded to ticks, each record once, with an arrival seq."""
    return decode_feed(_feed(spark, base))


def feed_final_bars(
    spark: SparkSession, base: str, output: str | None = None, dead_letters: str | None = None
) -> DataFrame:
    """The shipped job over the captured records.

    The decoded, ordered records are written once: the arrival seq comes from
    a range sort whose boundaries are sampled per Spark job, so every job of
    the rules must read the same numbering, and the sort then runs once.
    """
    output, dead_letters = _destinations(spark, "feed_final_bars", output, dead_letters)
    with temporary_tables(spark):
        ticks = materialize(feed_as_ticks(_feed(spark, base)), "feed_ticks")
        write_records(_feed(spark, base).distinct().where(is_blank(F.col("value").cast("string"))), dead_letters)
        write_records(shipped.final_bars(ticks), output)
    return spark.read.parquet(output)


def feed_final_bars_by_symbol(
    spark: SparkSession, base: str, output: str | None = None, dead_letters: str | None = None
) -> DataFrame:
    """The per-instrument shipped job over the captured records, in the merged arrival order.

    Each key is its own series with its own clock; blank records go to the
    dead-letter output as in the pooled job.
    """
    output, dead_letters = _destinations(spark, "feed_final_bars_by_symbol", output, dead_letters)
    with temporary_tables(spark):
        ticks = materialize(feed_as_ticks(_feed(spark, base)), "feed_ticks")
        write_records(_feed(spark, base).distinct().where(is_blank(F.col("value").cast("string"))), dead_letters)
        write_records(shipped.final_bars(ticks, by=("key",)), output)
    return spark.read.parquet(output)


def feed_late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid captured records the shipped job drops as late, in the merged arrival order.

    Records are identified by (topic, partition, offset); the stream time is
    the largest record time of the earlier valid records. The ordered records
    are written once, since the arrival seq is used by several Spark jobs.
    """
    ticks = materialize(decode_feed(_feed(spark, base)), "feed_ticks")
    late = monitoring.late_ticks(ticks, positive_prices)
    return late.select(
        "topic", "partition", "offset", "key", "value", "ts", "price", "window_start", "stream_time"
    )


def feed_running_bars(spark: SparkSession, base: str) -> DataFrame:
    """The latest running bar per minute over the captured records.

    The arrival seq comes from a range sort whose boundaries are sampled per
    Spark job, and the rules use it in several jobs (the per-window table, the
    join back), so the ordered records are written once and read back.
    """
    ticks = materialize(feed_as_ticks(_feed(spark, base)), "feed_ticks")
    return running.latest_running_bars(ticks)


# -- the bar log --------------------------------------------------------------


def decoded_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bar records loaded as typed bars; undecodable values give null bars."""
    return barlog.decoded_bars(_bar_log(spark, base))


def decoded_bars_failfast(spark: SparkSession, base: str) -> DataFrame:
    """Bar records loaded strictly: a short or unparseable record fails the job."""
    return barlog.decoded_bars_failfast(_bar_log(spark, base))


def reencoded_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bar values normalised to the canonical six-decimal text."""
    return barlog.reencoded_bars(_bar_log(spark, base))


def compacted_bar_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The latest bar per window of the update log, deletions applied."""
    return barlog.compacted_bar_changelog(read_bar_updates(spark, f"{base}/bar_records.parquet"))


def bar_store_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The published bar store with recomputed bars merged in, written as a table."""
    out = scratch_path(spark, "bar_store")
    with temporary_tables(spark):
        store = barlog.compacted_bar_changelog(read_bar_updates(spark, f"{base}/bar_records.parquet")).select("key", "value")
        updates = running.latest_running_bars(_ticks(spark, base))
        write_records(barlog.upsert_bars(store, updates), out)
    return spark.read.parquet(out)


def published_bar_audit(spark: SparkSession, base: str) -> DataFrame:
    """Published bars compared with bars recomputed from the tick log."""
    published = barlog.compacted_bar_changelog(read_bar_updates(spark, f"{base}/bar_records.parquet")).select("key", "value")
    recomputed = running.latest_running_bars(_ticks(spark, base))
    return barlog.audit_bars(published, recomputed)


def takeover_bar_store(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The bars saved in another application's update log, continued with new ticks, written as a table."""
    out = output or scratch_path(spark, "takeover_bar_store")
    with temporary_tables(spark):
        saved = barlog.compacted_bar_changelog(read_bar_updates(spark, f"{base}/bar_records.parquet"))
        write_records(barlog.continued_bars(saved, _ticks(spark, base)), out)
    return spark.read.parquet(out)
