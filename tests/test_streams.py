"""Streams against the table jobs: any split into micro-batches, stops and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

from conftest import data_dir
from pyspark.sql import functions as F

from tickfold.operators import clean
from tickfold.operators.joins import materialize
from tickfold.plans import running, shipped
from tickfold.plans.feed import feed_as_ticks
from tickfold.sources.ticks import (
    FEED_RECORD_SCHEMA,
    RAW_TICK_SCHEMA,
    read_feed_records,
    read_tick_log,
)
from tickfold.streaming import fold_stream, record_streams, simple_streams

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _folder():
    return tempfile.mkdtemp(prefix="tickfold-stream-", dir="/tmp")


def _run(spark, chunks, start, landing):
    """Land each chunk as one file and run the stream once per chunk, then once more."""
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{landing}/chunk={i:04d}")
        start().awaitTermination()
    start().awaitTermination()


def _hand(spark, items):
    rows = [(i + 1, "A", v, T0 + timedelta(seconds=s)) for i, (s, v) in enumerate(items)]
    return spark.createDataFrame(rows, RAW_TICK_SCHEMA)


def _by_seq(df, cuts):
    bounds = [None, *cuts, None]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        c = F.lit(True)
        if a is not None:
            c = c & (F.col("seq") > a)
        if b is not None:
            c = c & (F.col("seq") <= b)
        out.append(df.where(c))
    return out


def _final_stream(spark, chunks, mode=fold_stream.FINAL, by=()):
    root = _folder()
    landing, out = f"{root}/landing", f"{root}/out"

    def start():
        src = fold_stream.tick_stream(spark, landing, max_files=1)
        return fold_stream.start_bar_stream(src, checkpoint=f"{root}/ck", output=out, mode=mode, by=by)

    _run(spark, chunks, start, landing)
    return out


def test_late_ticks_split_across_batches(spark):
    # One tick per micro-batch: lateness is still decided per tick.
    items = [(30, "10"), (10, "12"), (60, "20"), (50, "99"), (55, "1"), (120, "30")]
    t = _hand(spark, items)
    out = _final_stream(spark, _by_seq(t, [2, 3, 4, 5]))
    got = {r.key: r.value for r in fold_stream.read_final_bars(spark, out).collect()}
    assert got == {r.key: r.value for r in shipped.final_bars(t).collect()}
    assert got == {"2024-01-01T00:00": "10.000000,12.000000,10.000000,12.000000",
                   "2024-01-01T00:01": "20.000000,20.000000,20.000000,20.000000"}


def test_restart_emits_each_bar_once(spark):
    items = [(1, "150.25"), (2, "151.30"), (3, "149.80"), (4, "152.00"), (60, "153.00")]
    t = _hand(spark, items)
    out = _final_stream(spark, _by_seq(t, [2]))
    rows = fold_stream.read_final_bars(spark, out).collect()
    assert [(r.key, r.value) for r in rows] == [("2024-01-01T00:00", "150.250000,152.000000,149.800000,152.000000")]


def test_streams_match_tables_on_tick_log(spark):
    base = data_dir("sf0.001")
    ticks = read_tick_log(spark, f"{base}/tick_log.parquet")
    raw = spark.read.parquet(f"{base}/tick_log.parquet")
    chunks = _by_seq(raw, [900_000, 2_000_000, 2_000_100, 5_000_000])

    out = _final_stream(spark, chunks)
    got = {(r.key, r.value) for r in fold_stream.read_final_bars(spark, out).collect()}
    assert got == {(r.key, r.value) for r in shipped.final_bars(ticks).collect()}
    assert fold_stream.read_final_bars(spark, out).count() == len(got)

    out = _final_stream(spark, chunks, by=("key",))
    got = {(r.series, r.key, r.value) for r in fold_stream.read_final_bars(spark, out, by=("key",)).collect()}
    assert got == {(r.series, r.key, r.value) for r in shipped.final_bars(ticks, by=("key",)).collect()}

    out = _final_stream(spark, chunks, mode=fold_stream.RUNNING)
    got = {(r.key, r.value) for r in fold_stream.read_latest_bars(spark, out).collect()}
    assert got == {(r.key, r.value) for r in running.latest_running_bars(ticks).collect()}


def test_dead_letter_stream_writes_each_once(spark):
    base = data_dir("sf0.001")
    raw = spark.read.parquet(f"{base}/tick_log.parquet")
    root = _folder()
    landing, out = f"{root}/landing", f"{root}/dead"

    def start():
        src = fold_stream.tick_stream(spark, landing, max_files=1)
        return simple_streams.start_dead_letter_stream(src, checkpoint=f"{root}/ck", output=out)

    _run(spark, _by_seq(raw, [1_000_000, 3_000_000]), start, landing)
    got = sorted(r.seq for r in spark.read.parquet(out).collect())
    want = sorted(r.seq for r in clean.dead_letter_ticks(read_tick_log(spark, f"{base}/tick_log.parquet")).collect())
    assert got == want


def _feed_stream(spark, chunks, mode):
    root = _folder()
    landing, out, dead = f"{root}/landing", f"{root}/bars", f"{root}/dead"

    def start():
        src = record_streams.record_stream(spark, landing, FEED_RECORD_SCHEMA, max_files=1)
        return record_streams.start_feed_bar_stream(
            src, checkpoint=f"{root}/ck", output=out, mode=mode,
            dead_letters=dead if mode == fold_stream.FINAL else None,
        )

    _run(spark, chunks, start, landing)
    return out, dead


def test_feed_streams_match_tables(spark):
    base = data_dir("sf0.001")
    raw = spark.read.parquet(f"{base}/feed_records.parquet").select(*[f.name for f in FEED_RECORD_SCHEMA])
    lo, hi = raw.agg(F.min("timestamp"), F.max("timestamp")).first()
    cut = lo + (hi - lo) / 2
    first, second = raw.where(F.col("timestamp") <= cut), raw.where(F.col("timestamp") > cut)
    # Records of the first chunk are captured again and arrive with the second.
    chunks = [first, second.unionByName(first)]
    ticks = materialize(feed_as_ticks(read_feed_records(spark, f"{base}/feed_records.parquet")), "feed_ticks")

    out, dead = _feed_stream(spark, chunks, fold_stream.FINAL)
    got = [(r.key, r.value) for r in fold_stream.read_final_bars(spark, out).collect()]
    assert sorted(got) == sorted((r.key, r.value) for r in shipped.final_bars(ticks).collect())
    blank = spark.read.parquet(dead).selectExpr("string(key) as key", "string(value) as value", "timestamp as ts")
    got_dead = sorted(((r.key, r.value, r.ts) for r in blank.collect()), key=repr)
    want_dead = sorted(((r.key, r.value, r.ts) for r in clean.dead_letter_ticks(ticks).collect()), key=repr)
    assert got_dead == want_dead

    out, _ = _feed_stream(spark, chunks, fold_stream.RUNNING)
    got = {(r.key, r.value) for r in fold_stream.read_latest_bars(spark, out).collect()}
    assert got == {(r.key, r.value) for r in running.latest_running_bars(ticks).collect()}
